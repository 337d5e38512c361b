"""Tests that sketch-based reports match exact results within their error bounds."""

import numpy as np
import pandas as pd

from slotcast.reports.sketches import (
    approx_chatty_flights,
    approx_distinct_flights,
    estimate_flights_per_period,
    sketch_heavy_hitters,
    sketch_flights_per_day,
)
from tests.support import collect_sorted_rows, run_sql


def test_distinct_flights_per_period(spark, any_folder):
    pdf = run_sql("landed_cells", any_folder).to_pandas().query("gufi != ''")
    period_starts = {
        "day": pdf.file_date,
        "week": pdf.file_date.map(lambda day: day - pd.Timedelta(days=day.weekday())),
        "all": pdf.groupby(["feed", "airport"]).file_date.transform("min"),
    }
    exact = {
        (feed, airport, grain, start): (len(group), group.nunique())
        for grain, starts in period_starts.items()
        for (feed, airport, start), group in pdf.gufi.groupby(
            [pdf.feed, pdf.airport, starts]
        )
    }
    estimated = {
        row[:4]: row[4:] for row in approx_distinct_flights(spark, any_folder).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, (n_rows, n_flights) in exact.items():
        assert estimated[key][0] == n_rows
        assert abs(estimated[key][1] - n_flights) <= max(2, 0.05 * n_flights)


def test_merged_daily_sketches_do_not_double_count_flights(spark):
    df = spark.range(600_000).selectExpr(
        "'tfm' AS feed",
        "'KAAA' AS airport",
        "DATE '2024-01-01' + int(id % 3) AS file_date",
        "string(id DIV 3) AS gufi",
    )
    estimates = collect_sorted_rows(
        estimate_flights_per_period(sketch_flights_per_day(df)), "flights"
    )
    np.testing.assert_allclose(estimates, [[200_000]] * 5, rtol=0.03)


def test_detects_heavy_hitter_flights(spark, any_folder):
    pdf = run_sql("landed_cells", any_folder).to_pandas().query("feed == 'tfm'")
    airport_totals = pdf.airport.value_counts()
    heavy_hitters = {
        row[:2]: row[2:] for row in approx_chatty_flights(spark, any_folder).collect()
    }
    for (airport, gufi), exact_count in pdf.value_counts(["airport", "gufi"]).items():
        total = airport_totals[airport]
        if (airport, gufi) in heavy_hitters:
            reported_total, approx_count = heavy_hitters.pop((airport, gufi))
            assert exact_count >= 0.004 * total and reported_total == total
            assert abs(approx_count - exact_count) <= 0.001 * total
        else:
            assert exact_count <= 0.005 * total
    assert not heavy_hitters


def test_detects_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    gufi_expr = "CASE WHEN id % 196 = 0 THEN '' WHEN id % 256 = 1 THEN 'almost' ELSE string(id) END"
    df = spark.range(1_000_000).selectExpr("'KAAA' AS airport", f"{gufi_expr} AS gufi")
    (row,) = sketch_heavy_hitters(df).collect()
    assert row.gufi == "" and abs(row.messages - 1_000_000 / 196) <= 1000
