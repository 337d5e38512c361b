"""Live forecasts as an operator would see them: published at each cycle's anchor, never revised.

The job reads rows in receipt order, and its output depends on receipt times, never on micro-batch
boundaries. A cycle is published once its anchor is reached, using the rows known as of the anchor.
Each airport's model is fitted after its first day and then weekly, on the served features and the
labels known at that time. A batch that spans multiple anchors and refits processes all of them, in
one stage each.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotcast.config import DEFAULT_BOOSTING_CONFIG, Boosting
from slotcast.dataset import RECEIPTS
from slotcast.functions import exprs
from slotcast.functions.cycles import CYCLE_SECONDS, cycle_anchor, floor_to_bucket
from slotcast.functions.times import DAY, WEEK, calendar_date, period_index
from slotcast.functions.values import clip_at_zero
from slotcast.models.fitting import (
    MODEL_COLUMNS,
    apply_models,
    fit_expanding_window_models,
)
from slotcast.operators.estimates import ANCHORED_FLIGHT_KEY
from slotcast.operators.serving import (
    MOVEMENT_KEY,
    anchor_of_cycle,
    generate_cycle_buckets,
    filter_received_before_anchor,
    build_live_features,
    next_cycle_no,
    get_received_estimates,
    get_received_movements,
)
from slotcast.schemas import BUCKET_KEY, LABEL, UNLABELLED_COLUMNS
from slotcast.session import run_concurrently, work_folder
from slotcast.sources.batch_tables import BatchTable, partition_by_day
from slotcast.sources.tables import Table
from slotcast.streaming.backfill import backfill
from slotcast.streaming.estimates import ANCHORED_FLIGHTS
from slotcast.streaming.job import Inbox, StreamJob, part, union_tagged_streams

FIRST_FIT_CYCLES = DAY // CYCLE_SECONDS
REFIT_CYCLES = WEEK // CYCLE_SECONDS
# Every Nth cycle is held out for early stopping. The held-out cycles cover all times of day.
HOLDOUT_INTERVAL_CYCLES = 5

_TIMESTAMP_TYPE = "timestamp_ntz"
AIRPORTS = Table("airports", {"airport": "string", "first_cycle": "bigint"})
CLOCK = Table("clock", {"name": "string", "next_cycle": "bigint"})
MOVEMENTS = Table(
    "movements",
    {
        **dict.fromkeys(MOVEMENT_KEY, "string"),
        "moved_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
    },
)
SERVED_FEATURES = Table("served_features", UNLABELLED_COLUMNS)
LIVE_MODELS = Table(
    "live_models", {"airport": "string", "step": "int", **MODEL_COLUMNS}
)
PUBLISHED = Table(
    "published_forecasts",
    {
        "airport": "string",
        **dict.fromkeys(
            ("anchor", "bucket_start", "published_at", "trained_until"), _TIMESTAMP_TYPE
        ),
        "combined_arrivals": "bigint",
        "prediction": "double",
    },
)
_PARTITION_BY_WEEK = f"int({period_index('bucket_start', WEEK)})"


def _fit_count_expr(cycle_no: str) -> str:
    """Build SQL for the number of times an airport's model was fitted as of a cycle's anchor."""
    elapsed_cycles = f"({cycle_no} - first_cycle)"
    return f"int(if({elapsed_cycles} < {FIRST_FIT_CYCLES}, 0, {elapsed_cycles} DIV {REFIT_CYCLES} + 1))"


_FITTED_AT = anchor_of_cycle(
    f"first_cycle + greatest({FIRST_FIT_CYCLES}, (step - 1) * {REFIT_CYCLES})"
)


def build_label_versions(
    served_df: DataFrame, movements_df: DataFrame, refits_df: DataFrame
) -> DataFrame:
    """Join served features to point-in-time labels per refit, for ``fit_expanding_window_models``.

    A bucket is labelled once its cycle has ended and any movement on its day is known, which keeps
    outages out of the training data. A late report creates a new label version, valid from the
    next refit.
    """
    known_from_expr = (
        f"{_fit_count_expr(next_cycle_no('received_at') + ' - 1')} + 1 AS known_from"
    )
    known_movements_df = movements_df.join(refits_df, "airport").selectExpr(
        "*", known_from_expr
    )
    days = known_movements_df.groupBy(
        "airport", *exprs(f"{calendar_date('moved_at')} AS day")
    )
    days = days.agg(*exprs("min(known_from) AS day_known_from"))
    landings_df = (
        known_movements_df.filter("direction = 'arrival'")
        .groupBy(
            "airport",
            *exprs(f"{floor_to_bucket('moved_at')} AS bucket_start"),
            "known_from",
        )
        .count()
        .groupBy(*BUCKET_KEY)
        .agg(*exprs("sort_array(collect_list(struct(known_from, count))) AS landings"))
    )
    cycle_no = period_index("bucket_start", CYCLE_SECONDS)
    later_steps_expr = "filter(nvl(landings.known_from, array()), step -> step > start)"
    known_counts_expr = "filter(landings, part -> part.known_from <= valid_from).count"
    return (
        served_df.selectExpr("*", f"{calendar_date('bucket_start')} AS day")
        .join(refits_df, "airport")
        .join(days, ["airport", "day"])
        .join(landings_df, BUCKET_KEY, "left")
        .selectExpr(
            "*", f"greatest({_fit_count_expr(cycle_no)} + 1, day_known_from) AS start"
        )
        .selectExpr("*", f"array_prepend({later_steps_expr}, start) AS starts")
        .selectExpr("*", "posexplode(starts) AS (version, valid_from)")
        .selectExpr(
            "*",
            "nvl(get(starts, version + 1) - 1, last_step) AS valid_until",
            f"if({cycle_no} % {HOLDOUT_INTERVAL_CYCLES} = 0, last_step, 0) AS held_out_until",
            f"nvl(reduce({known_counts_expr}, 0L, (total, count) -> total + count), 0) AS {LABEL}",
        )
    )


class DeadlineForecastStream(StreamJob):
    """Appends twelve forecasts per airport and cycle.

    Until an airport has a model, its forecast falls back to the combined count and
    ``trained_until`` is null. Between refits, a batch reads only the day partitions of the cycles
    that are due.
    """

    arrival_order = period_index("received_at", 1)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        config: Boosting = DEFAULT_BOOSTING_CONFIG,
    ) -> None:
        super().__init__(spark, folder)
        make_table = partial(BatchTable, spark, folder)
        self._settings = config
        self._estimates = make_table(
            ANCHORED_FLIGHTS, ANCHORED_FLIGHT_KEY, partition_by_day("anchor")
        )
        self._movements = make_table(
            MOVEMENTS, MOVEMENT_KEY, partition_by_day("moved_at")
        )
        self._airports = make_table(AIRPORTS, ["airport"])
        self._clock = make_table(CLOCK, ["name"])
        self._models = make_table(LIVE_MODELS, ["airport"])
        self._published = make_table(PUBLISHED, section=_PARTITION_BY_WEEK)
        self.served = make_table(SERVED_FEATURES, section=_PARTITION_BY_WEEK)

    def inputs(self) -> list[Table]:
        return [RECEIPTS]

    def changes(self, inbox: Inbox) -> DataFrame:
        receipts_df = inbox.table(RECEIPTS)
        cycles_df = receipts_df.selectExpr(
            "*", f"{next_cycle_no('received_at')} AS next_cycle"
        )
        cycle_groups = cycles_df.groupBy("airport", "next_cycle")
        return union_tagged_streams(
            estimates=get_received_estimates(receipts_df, in_time=True),
            movements=get_received_movements(receipts_df),
            ticks=cycle_groups.agg(*exprs("min(received_at) AS received_at")),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = self.stage(batch_df)
        ticks_df = part(changes_df, "ticks")
        airports_df = ticks_df.groupBy("airport").agg(
            *exprs("min(next_cycle) AS first_cycle")
        )
        new_airports_df = airports_df.join(
            self._airports.read(before=batch_id), "airport", "anti"
        )
        (start_cycle, end_cycle), *_ = run_concurrently(
            self.spark,
            partial(self._advance_clock, ticks_df, batch_id),
            partial(self._airports.write, batch_id, new_airports_df),
            partial(self._estimates.write, batch_id, part(changes_df, "estimates")),
            partial(self._movements.write, batch_id, part(changes_df, "movements")),
        )
        self.served.write(batch_id, self._features(start_cycle, end_cycle))
        self._models.write(batch_id, self._refit(start_cycle, end_cycle))
        self._published.write(batch_id, self._forecast(ticks_df, start_cycle, batch_id))

    def result(self) -> DataFrame:
        return self._published.read()

    def _advance_clock(self, ticks_df: DataFrame, batch_id: int) -> tuple[int, int]:
        """Advance the stored clock and return the half-open range of cycles due in this batch."""
        previous_clock_df = self._clock.read(before=batch_id).selectExpr(
            "*", "next_cycle AS earlier"
        )
        cycles_df = previous_clock_df.unionByName(ticks_df, allowMissingColumns=True)
        bounds_df = cycles_df.selectExpr(
            "nvl(min(earlier), min(next_cycle))", "max(next_cycle)"
        )
        start_cycle, end_cycle = bounds_df.first()
        new_clock_df = cycles_df.selectExpr(
            "'received' AS name", "max(next_cycle) AS next_cycle"
        )
        self._clock.write(batch_id, new_clock_df)
        return start_cycle or 0, end_cycle or 0

    def _features(self, start_cycle: int, end_cycle: int) -> DataFrame:
        anchors_df = self.spark.range(start_cycle, end_cycle).selectExpr(
            f"{anchor_of_cycle('id')} AS anchor"
        )
        day_partitions = self._estimates.sections_of(anchors_df)
        return build_live_features(
            generate_cycle_buckets(self._airports.read(), start_cycle, end_cycle),
            self._estimates.read(sections=day_partitions),
            filter_received_before_anchor(
                self._movements.read(sections=day_partitions), "moved_at"
            ),
        )

    def _refit(self, start_cycle: int, end_cycle: int) -> DataFrame:
        steps_df = self._airports.read().selectExpr(
            "*",
            f"{_fit_count_expr(str(start_cycle - 1))} + 1 AS first_step",
            f"{_fit_count_expr(str(end_cycle - 1))} AS last_step",
        )
        refits_df = steps_df.filter("first_step <= last_step")
        if refits_df.isEmpty():
            return self._models.read(sections=[])
        training_df = build_label_versions(
            self.served.read(), self._movements.read(), refits_df
        )
        # Fit on residuals so that a model with only a few days of data stays near the baseline count.
        residuals_df = training_df.selectExpr(
            f"* EXCEPT ({LABEL})", f"{LABEL} - combined_arrivals {LABEL}"
        )
        return fit_expanding_window_models(residuals_df, self._settings)

    def _forecast(
        self, ticks_df: DataFrame, start_cycle: int, batch_id: int
    ) -> DataFrame:
        # This unpartitioned window has one row per cycle, so the batch's time span bounds its size.
        first_due_expr = (
            f"lag(next_cycle, 1, {start_cycle}L) OVER (ORDER BY next_cycle)"
        )
        deadlines_df = (
            ticks_df.filter(f"next_cycle > {start_cycle}")
            .groupBy("next_cycle")
            .agg(*exprs("min(received_at) AS published_at"))
            .selectExpr(
                "published_at", f"sequence({first_due_expr}, next_cycle - 1) AS cycles"
            )
            .selectExpr("published_at", "explode(cycles) AS cycle_no")
        )
        models_df = self._models.batch(batch_id).drop("removed")
        models_df = models_df.unionByName(self._models.read(before=batch_id))
        join_keys = ["airport", "step"]
        features_df = self.stage(
            self.served.batch(batch_id)
            .selectExpr(
                "*", f"{period_index('bucket_start', CYCLE_SECONDS)} AS cycle_no"
            )
            .join(deadlines_df, "cycle_no")
            .join(self._airports.read(), "airport")
            .selectExpr("*", f"{cycle_anchor('bucket_start')} AS anchor")
            .selectExpr("*", f"{_fit_count_expr('cycle_no')} AS step"),
            "due",
        )
        prediction_expr = clip_at_zero("(combined_arrivals + outputs[0])")
        scored_df = apply_models(
            features_df, models_df, join_keys, order="step"
        ).selectExpr(
            "*", f"{_FITTED_AT} AS trained_until", f"{prediction_expr} AS prediction"
        )
        fallback_df = features_df.join(models_df, join_keys, "anti")
        fallback_df = fallback_df.selectExpr(
            "*", "double(combined_arrivals) AS prediction"
        )
        return scored_df.unionByName(fallback_df, allowMissingColumns=True)


def stream_deadline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feeds in receipt order and return all forecasts as published."""
    return backfill(
        DeadlineForecastStream(spark, work_folder(spark, "stream")), data_dir
    )
