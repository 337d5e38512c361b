"""Test the non-ensemble models for optimality where it is defined, otherwise held-out accuracy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from slotcast.config import LEAK_FREE_FEATURE_OPTIONS
from slotcast.dataset import Dataset
from slotcast.models.clusters import cluster_profiles, build_hourly_profiles
from slotcast.models.experiments import backtest_by_week
from slotcast.models.flight_delay import flight_delay_model
from slotcast.models.intervals import predict_intervals
from slotcast.models.pooled import cross_validate_pooled
from slotcast.models.regressions import (
    COEFFICIENTS,
    fit_poisson,
)
from slotcast.schemas import COUNTS, LABEL
from slotcast.session import materialize
from tests.support import (
    assert_same_table,
    report,
    collect_sorted_rows,
    make_toy_training_set,
)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rmse_by_airport(pdf: pd.DataFrame, column: str) -> pd.Series:
    return ((pdf[column] - pdf[LABEL]) ** 2).groupby(pdf.airport).mean() ** 0.5


def inflate_labels(df, condition: str):
    return df.selectExpr(
        f"* EXCEPT ({LABEL})", f"{LABEL} + if({condition}, 50, 0) AS {LABEL}"
    )


def assert_poisson_optimum(fits: pd.DataFrame, training_set: pd.DataFrame) -> None:
    assert sorted(fits.airport) == sorted(set(training_set.airport))
    for airport, group in training_set.groupby("airport"):
        fit = fits.set_index("airport").loc[airport]
        weights = fit[list(COEFFICIENTS)].to_numpy()
        design = np.column_stack([np.ones(len(group)), np.log1p(group[list(COUNTS)])])
        expected = np.exp(design @ weights)
        objective = (
            expected - group[LABEL] * np.log(expected)
        ).sum() + weights @ weights / 2
        np.testing.assert_allclose(
            design.T @ (expected - group[LABEL]) + weights, 0, atol=1e-5
        )
        assert (fit.n_rows, fit.objective) == (len(group), pytest.approx(objective))


def test_poisson_fit_converges_on_extreme_labels(spark):
    train_df = make_toy_training_set(spark, "none", "huge").selectExpr(
        "airport",
        "combined_arrivals * 1000 AS tfm_arrivals",
        "0 AS tbfm_arrivals",
        "combined_arrivals * 1000 AS combined_arrivals",
        f"if(airport = 'none', 0, {LABEL} * 1000) AS {LABEL}",
    )
    fits = to_pandas(fit_poisson(train_df))
    assert_poisson_optimum(fits, to_pandas(train_df))
    assert (fits.tbfm_weight == 0).all()


def test_backtest_ignores_labels_from_current_and_later_weeks(spark, small):
    features_df = materialize(Dataset(spark, small).features(LEAK_FREE_FEATURE_OPTIONS))
    inflated_df = inflate_labels(features_df, "bucket_start >= '2024-03-01'")
    results = [
        backtest_by_week(df)
        .selectExpr(
            "*", "min(bucket_start) OVER (PARTITION BY airport, week_no) AS week_start"
        )
        .where("week_start < '2024-03-01'")
        .drop(LABEL)
        for df in (features_df, inflated_df)
    ]
    assert_same_table(*results)


def test_intervals_ignore_labels_from_held_out_fold(spark):
    train_df = make_toy_training_set(spark, "KAAA", rows=60)
    bounds = [
        predict_intervals(df).where("fold = 2").drop(LABEL)
        for df in (train_df, inflate_labels(train_df, "fold = 2"))
    ]
    assert_same_table(*bounds)


def test_pooled_model_reloads_and_ignores_held_out_fold(spark, tmp_path):
    train_df = materialize(
        make_toy_training_set(spark, "KAAA", "KBBB").replace(0, None, ["tbfm_arrivals"])
    )
    predicted_df = cross_validate_pooled(train_df, str(tmp_path / "first"))
    cross_validate_pooled(
        inflate_labels(train_df, "fold = 1"), str(tmp_path / "second")
    )
    reloaded_df = PipelineModel.load(str(tmp_path / "second/pooled_fold_1")).transform(
        train_df
    )
    reloaded_df = reloaded_df.select(predicted_df.columns)
    assert_same_table(reloaded_df.where("fold = 1"), predicted_df.where("fold = 1"))


def test_pooled_prediction_is_null_with_single_fold(spark, tmp_path):
    train_df = make_toy_training_set(spark, "KAAA", rows=8).where("fold = 1")
    assert (
        collect_sorted_rows(
            cross_validate_pooled(train_df, str(tmp_path)), "prediction"
        )
        == [(None,)] * 2
    )


def test_delay_model_outperforms_zero_delay_baseline(spark, medium):
    pdf = to_pandas(flight_delay_model(spark, medium))
    mae = (pdf.predicted_delay - pdf.delay_seconds).abs().mean()
    assert mae < 0.95 * pdf.delay_seconds.abs().mean()


def test_cluster_count_does_not_exceed_distinct_profiles(dataset):
    times = {"KAAA": "01:00", "KBBB": "01:30", "KCCC": "09:00"}
    data = dataset(
        runway_reports=[report("A", time, airport=name) for name, time in times.items()]
    )
    assert collect_sorted_rows(
        cluster_profiles(build_hourly_profiles(data.reports()))
    ) == [
        ("KAAA", 1, "KAAA", 0),
        ("KBBB", 1, "KAAA", 0),
        ("KCCC", 1, "KCCC", 0),
    ]
