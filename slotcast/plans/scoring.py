"""Score a submission against actual landings.

The ground truth is in the archives' date-range runway files, which ingestion never lands. Only
those members are extracted here, and their data never leaks into features, models or forecasts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.dataset import Dataset
from slotcast.functions import exprs
from slotcast.functions.cycles import floor_to_bucket
from slotcast.functions.file_names import file_day, file_last_day
from slotcast.functions.times import calendar_date, parse_timestamp
from slotcast.operators.joins import join_lookup_table
from slotcast.operators.landing import parse_file_paths, landed_rows
from slotcast.operators.metrics import ERROR_MEASURES
from slotcast.operators.requests import IS_ON_GRID, parse_requests
from slotcast.plans.end_to_end import run_on_exported_inputs
from slotcast.plans.forecast import ANSWERS, SUBMISSION_FILE
from slotcast.schemas import BUCKET_KEY, RUNWAYS
from slotcast.session import materialize, run_concurrently
from slotcast.sources.archives import list_members
from slotcast.sources.csv_files import IS_FILE_SUMMARY
from slotcast.sources.csv_ranges import as_whole_pieces
from slotcast.sources.daily_files import ChunkCatalog
from slotcast.sources.folders import find_files
from slotcast.sources.tables import Table
from slotcast.sources.template import read_template

SCORES = Table(
    "scores",
    {
        **dict.fromkeys(("airport", "origin"), "string"),
        **dict.fromkeys(("n_rows", "actual_arrivals"), "bigint"),
        **dict.fromkeys(("predicted_arrivals", "rmse", "mae", "r2"), "double"),
    },
)
UNSCORED_REQUESTS = Table(
    "unscored_requests",
    {
        "row_no": "bigint",
        "request_id": "string",
        "forecast_value": "double",
        "reason": "string",
    },
)


def answer_files(spark: SparkSession, archive_folder: str) -> ChunkCatalog:
    """Return a catalog of the date-range runway files in all readable archives."""
    members = parse_file_paths(list_members(find_files(spark, archive_folder)))
    ground_truth_files = members.filter(
        f"file_type = 'date_range' AND feed = '{RUNWAYS.name}'"
    )
    return ChunkCatalog.of(as_whole_pieces(ground_truth_files))


def compute_ground_truth(catalog: ChunkCatalog) -> DataFrame:
    """Count distinct landings per non-empty bucket across each airport's files, as ``answer``.

    Readable records from corrupt files are included.
    """
    lines = materialize(
        catalog.lines().select("piece_id", "feed", "airport", "record_no", "cells")
    )
    headers = lines.filter(IS_FILE_SUMMARY).selectExpr("piece_id", "cells AS header")
    return (
        landed_rows(join_lookup_table(lines, headers, ["piece_id"], "inner"), RUNWAYS)
        .selectExpr(
            "airport",
            "nvl(gufi, '')",
            f"{parse_timestamp(RUNWAYS.arrival)} AS landed_at",
        )
        .filter("landed_at IS NOT NULL")
        .distinct()
        .groupBy("airport", F.expr(f"{floor_to_bucket('landed_at')} AS bucket_start"))
        .agg(F.expr("count(*) AS answer"))
    )


def join_ground_truth(submission: DataFrame, catalog: ChunkCatalog) -> DataFrame:
    """Add each request's bucket and ``answer``, and the ``reason`` if it cannot be scored."""
    requests = parse_requests(submission).selectExpr(
        "*", f"{calendar_date('bucket_start')} AS day"
    )
    date_ranges = catalog.pieces.selectExpr(
        "airport AS owner",
        f"{file_day('file_path')} AS first_day",
        f"{file_last_day('file_path')} AS last_day",
    )
    in_range = F.expr("airport = owner AND day BETWEEN first_day AND last_day")
    covered_days = (
        requests.select("airport", "day")
        .distinct()
        .join(date_ranges.distinct(), in_range, "semi")
    )
    with_coverage = join_lookup_table(
        requests,
        covered_days.selectExpr("*", "true AS covered"),
        ["airport", "day"],
        "left",
    )
    return join_lookup_table(
        with_coverage, compute_ground_truth(catalog), BUCKET_KEY, "left"
    ).selectExpr(
        *submission.columns,
        *BUCKET_KEY,
        "nvl(answer, 0) AS answer",
        f"""CASE WHEN base_time IS NULL THEN 'invalid_id'
                 WHEN NOT nvl(abs(forecast_value) < double('Infinity'), false) THEN 'no_number'
                 WHEN NOT {IS_ON_GRID} THEN 'off_grid'
                 WHEN covered IS NULL THEN 'no_answer_file' END AS reason""",
    )


def summarize_scores(with_ground_truth: DataFrame) -> DataFrame:
    """Compute error metrics per airport and origin, plus an overall row keyed ``('', 'all')``."""
    totals = (
        "sum(label) AS actual_arrivals",
        "sum(forecast_value) AS predicted_arrivals",
    )
    return (
        with_ground_truth.filter("reason IS NULL")
        .selectExpr(
            "stack(2, airport, origin, '', 'all') AS (scope, kind)",
            "forecast_value",
            "answer AS label",
            "forecast_value - answer AS error",
        )
        .groupBy(*exprs("scope AS airport", "kind AS origin"))
        .agg(*exprs(*ERROR_MEASURES, *totals))
    )


def score_submission_file(
    spark: SparkSession,
    submission_path: str,
    archive_folder: str,
    output: str,
    forecast_folder: str | None = None,
) -> None:
    """Score any ``ID,Value`` file and write the ``scores`` and ``unscored_requests`` tables.

    Given the ``forecast_folder`` that produced the file, scores are broken down by origin: model
    predictions, forced zeros and presets. Otherwise every origin is 'submitted'.
    """
    submission, catalog = run_concurrently(
        spark,
        partial(read_template, spark, submission_path, strict=False),
        partial(answer_files, spark, archive_folder),
    )
    submission = submission.withColumnRenamed("preset_value", "forecast_value")
    origin_expr = "NULL"
    if forecast_folder:
        origins = ANSWERS.read(spark, forecast_folder).selectExpr(
            "row_no", "origin AS known"
        )
        submission = submission.join(origins, "row_no", "left")
        origin_expr = "known"
    submission = submission.selectExpr(
        "*", f"nvl({origin_expr}, 'submitted') AS origin"
    )
    with_ground_truth = materialize(join_ground_truth(submission, catalog))
    run_concurrently(
        spark,
        partial(SCORES.write, summarize_scores(with_ground_truth), output),
        partial(
            UNSCORED_REQUESTS.write,
            with_ground_truth.filter("reason IS NOT NULL"),
            output,
        ),
    )


def score_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages on a data folder's archives and score the resulting submission."""
    pipeline = run_on_exported_inputs(Dataset(spark, data_dir))
    pipeline.run()
    forecast_folder = pipeline.folder("forecast")
    output = pipeline.folder("scores")
    submission_path = f"{forecast_folder}/{SUBMISSION_FILE}"
    score_submission_file(
        spark, submission_path, pipeline.archive_folder, output, forecast_folder
    )
    return SCORES.read(spark, output)
