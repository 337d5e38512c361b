"""Predict each flight's delay relative to its tfm estimate, using data available at the anchor.

The training set grows with the number of flights, so this uses a single-pass MLlib model.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.config import DEFAULT_FOLDS
from slotcast.dataset import Dataset
from slotcast.functions.cycles import in_forecast_window
from slotcast.functions.times import HOUR, WEEK, period_index, seconds_between
from slotcast.operators.estimates import anchored_estimates
from slotcast.operators.joins import join_lookup_table
from slotcast.operators.movements import get_first_landings
from slotcast.schemas import FLIGHT_KEY
from slotcast.session import materialize

# Landings and tbfm estimates further than this from the tfm estimate are treated as data errors.
MAX_DELAY = 3 * HOUR

# Shrink each airport's mean delay towards 0 as if it had this many additional on-time flights.
PRIOR_FLIGHTS = 20
RIDGE_PENALTY = 0.01

EXAMPLE_COLUMNS = [*FLIGHT_KEY, "anchor", "tfm_arrival", "delay_seconds"]

# The gap between the tbfm and tfm estimates explains most of the delay. Without a tbfm estimate,
# the airport and the remaining flight time are the main predictors.
FEATURE_EXPRS = {
    "tbfm_gap": "coalesce(gap, 0)",
    "lacks_tbfm": "int(gap IS NULL)",
    "hours_ahead": f"seconds_ahead / {HOUR}",
    "hours_ahead_without_tbfm": f"if(gap IS NULL, seconds_ahead / {HOUR}, 0)",
    "airport_delay": "coalesce(usual_delay, 0)",
    "airport_delay_without_tbfm": "if(gap IS NULL, coalesce(usual_delay, 0), 0)",
}


def build_delay_examples(estimates: DataFrame, reports: DataFrame) -> DataFrame:
    """Build examples from flights with an in-cycle tfm estimate and a train-split landing."""
    gap = seconds_between("tfm_arrival", "tbfm_arrival")
    in_cycle = estimates.filter(in_forecast_window("tfm_arrival", "anchor"))
    return (
        join_lookup_table(
            in_cycle,
            get_first_landings(reports.filter("split = 'train'")),
            FLIGHT_KEY,
            "inner",
        )
        .selectExpr(
            "*", f"{seconds_between('tfm_arrival', 'landed_at')} AS delay_seconds"
        )
        .filter(f"abs(delay_seconds) <= {MAX_DELAY}")
        .selectExpr(
            *EXAMPLE_COLUMNS,
            f"if(abs({gap}) <= {MAX_DELAY}, {gap}, NULL) AS gap",
            f"{seconds_between('tfm_timestamp', 'tfm_arrival')} AS seconds_ahead",
        )
    )


def predict_delays(examples: DataFrame) -> DataFrame:
    """Hold out every fourth week and predict its delays with a model trained on the other weeks."""
    examples = materialize(examples)
    anchor_second = period_index("anchor", 1)
    (first_second,) = examples.selectExpr(f"min({anchor_second})").first()
    if first_second is None:
        return examples.selectExpr(*EXAMPLE_COLUMNS, "0D AS predicted_delay")
    week_no = f"({anchor_second} - {first_second}) DIV {WEEK}"
    is_held_out = f"{week_no} % {DEFAULT_FOLDS} = {DEFAULT_FOLDS - 1}"

    airport_delays = (
        examples.filter(f"NOT ({is_held_out})")
        .groupBy("airport")
        .agg(
            F.expr(f"sum(delay_seconds) / (count(*) + {PRIOR_FLIGHTS}) AS usual_delay")
        )
    )
    features = join_lookup_table(
        examples, airport_delays, ["airport"], "left"
    ).selectExpr(
        *EXAMPLE_COLUMNS, *(f"{expr} AS {name}" for name, expr in FEATURE_EXPRS.items())
    )
    assembled = VectorAssembler(
        inputCols=list(FEATURE_EXPRS), outputCol="features"
    ).transform(features)
    model = LinearRegression(
        labelCol="delay_seconds",
        predictionCol="predicted_delay",
        regParam=RIDGE_PENALTY,
        solver="normal",
    ).fit(assembled.filter(f"NOT ({is_held_out})"))
    return model.transform(assembled.filter(is_held_out)).select(
        *EXAMPLE_COLUMNS, "predicted_delay"
    )


def flight_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted delays relative to tfm for flights in the held-out weeks."""
    dataset = Dataset(spark, data_dir)
    return predict_delays(
        build_delay_examples(anchored_estimates(dataset.messages()), dataset.reports())
    )
