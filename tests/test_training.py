"""Tests for per-airport ensemble training: accuracy estimates and consistency across reports."""

import numpy as np
import pytest
from slotcast.config import Boosting
from slotcast.dataset import Dataset
from slotcast.models.experiments import measure_optimism
from slotcast.plans import training
from slotcast.plans.features import TRAIN_FEATURES, write_features
from slotcast.schemas import LABEL
from tests.support import collect_sorted_rows, make_toy_training_set


def test_optimism_detects_label_leakage(spark):
    clean_df = make_toy_training_set(spark, "KAAA", "KBBB").selectExpr(
        "* EXCEPT (bucket_start, fold)",
        "bucket_start + INTERVAL 7 DAYS * fold AS bucket_start",
    )
    leaky_df = clean_df.selectExpr(
        "* EXCEPT (tfm_arrivals)",
        f"if(airport = 'KAAA', {LABEL}, tfm_arrivals) AS tfm_arrivals",
    )
    optimism = dict(
        collect_sorted_rows(measure_optimism(leaky_df, clean_df), "airport", "optimism")
    )
    assert optimism["KAAA"] > 0.3 and optimism["KBBB"] == 0


def test_training_stage_reports_trained_and_skipped_airports(spark, small, tmp_path):
    work_dir = str(tmp_path)
    masked_label = f"if(airport = 'XHUB', NULL, {LABEL}) AS {LABEL}"
    features_df = (
        Dataset(spark, small).features().selectExpr(f"* EXCEPT ({LABEL})", masked_label)
    )
    write_features(features_df, work_dir)
    training.run_training_stage(spark, work_dir, work_dir, Boosting(max_rounds=2))

    def read_airports(table):
        return set(collect_sorted_rows(table.read(spark, work_dir), "airport"))

    trained = read_airports(training.MODELS)
    skipped = read_airports(training.SKIPPED_AIRPORTS)
    assert ("XHUB",) in skipped and skipped == read_airports(TRAIN_FEATURES) - trained
    assert (
        read_airports(training.MEAN_METRICS)
        == read_airports(training.importance_table())
        == trained
    )
