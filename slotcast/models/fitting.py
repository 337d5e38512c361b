"""Train and score many gradient-boosted tree models in parallel, one model per DataFrame row.

Each airport has 72 forecast buckets a day, so its training set does not grow with traffic. The
workload scales with the number of models: one per airport, fold and config. Spark therefore groups
the rows by model and fits all models in one stage, instead of running thousands of small jobs per
model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotcast.config import Boosting
from slotcast.models.boosting import fit_boosted_trees
from slotcast.models.examples import (
    TrainingExamples,
    matrix_to_list_array,
    value_matrix,
)
from slotcast.schemas import LABEL, to_ddl
from slotcast.session import get_parallelism

MODEL_COLUMNS = {
    "features": "array<string>",
    "base": "double",
    "trees": "array<struct<feature_nos: array<bigint>, thresholds: array<double>,"
    " gains: array<double>, leaves: array<double>>>",
    "errors": "array<struct<train_rmse: double, held_out_rmse: double>>",
}

# Training cost varies by model, so run several tasks per core to balance the load.
FITTING_WAVES = 4
# Number of consecutive expanding-window models fitted per task.
STEPS_PER_TASK = 13
# Number of (tree, row) pairs evaluated per batch.
PAIRS_AT_ONCE = 1 << 16


def deduplicate_with_weights(
    rows: DataFrame, keys: Sequence[str], *configs: Boosting
) -> DataFrame:
    """Deduplicate rows on keys, features and label, recording the row count as ``weight``.

    Periods without traffic, however long, collapse to one row per weekday and time of day.
    """
    return rows.groupBy(*keys, LABEL, *_distinct_feature_names(configs)).agg(
        F.expr("count(*) AS weight")
    )


def _distinct_feature_names(configs: Sequence[Boosting]) -> list[str]:
    return list(dict.fromkeys(name for config in configs for name in config.features))


def fit_models(
    examples: DataFrame, keys: Sequence[str], *configs: Boosting
) -> DataFrame:
    """Fit one model per ``keys`` group and config.

    All configs share the same rows, which are shuffled, sorted and sent to Python only once.

    Args:
        examples: Rows with the keys, the features, the label, ``weight`` and ``held_out``.
            Held-out rows are used only for early stopping; every group needs a training row.

    Returns:
        The keys, the config index as ``variant``, and ``MODEL_COLUMNS``. The result is lazy;
        materialize it before reusing it.
    """
    spark = examples.sparkSession
    rows = examples.selectExpr(
        *keys, "weight", "held_out", LABEL, *_distinct_feature_names(configs)
    )
    columns = {**dict(rows.dtypes[: len(keys)]), "variant": "int", **MODEL_COLUMNS}
    schema = StructType.fromDDL(to_ddl(columns))
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        key = {name: group[name][0].as_py() for name in keys}
        models = [
            {
                **key,
                "variant": variant,
                **fit_boosted_trees(TrainingExamples(group, config), config),
            }
            for variant, config in enumerate(configs)
        ]
        return pa.Table.from_pylist(models, arrow_schema)

    repartitioned = rows.repartition(FITTING_WAVES * get_parallelism(spark), *keys)
    return repartitioned.groupBy(*keys).applyInArrow(fit_group, schema)


def fit_expanding_window_models(examples: DataFrame, config: Boosting) -> DataFrame:
    """Fit one model per airport and ``step`` on the rows that are valid at that step.

    Consecutive models share most of their rows, so an airport's rows are shuffled once per
    ``STEPS_PER_TASK`` steps and filtered for each model inside the task.

    Args:
        examples: Rows with the airport, the features, the label and the step bounds. Models are
            fitted from the airport's ``first_step`` to its ``last_step``, and a row is valid from
            ``valid_from`` to ``valid_until``. Through ``held_out_until`` the row is used only for
            early stopping, unless that would leave no training rows.

    Returns:
        The airport, the ``step`` and ``MODEL_COLUMNS``, for the steps that have valid rows.
    """
    step_columns = [
        "first_step",
        "last_step",
        "valid_from",
        "valid_until",
        "held_out_until",
    ]
    first = "greatest(first_step, valid_from)"
    last = "least(last_step, valid_until)"
    blocks = f"sequence(first DIV {STEPS_PER_TASK}, last DIV {STEPS_PER_TASK})"
    rows = deduplicate_with_weights(
        examples.where(f"{first} <= {last}"), ["airport", *step_columns], config
    )
    rows = rows.selectExpr("*", f"{first} AS first", f"{last} AS last")
    rows = rows.selectExpr("*", f"explode({blocks}) AS block")
    schema = StructType.fromDDL(
        to_ddl({"airport": "string", "step": "int", **MODEL_COLUMNS})
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_block(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        airport, block = (part.as_py() for part in key)
        first_steps = group["first"].to_numpy()
        last_steps = group["last"].to_numpy()
        models = []
        for step in range(block * STEPS_PER_TASK, (block + 1) * STEPS_PER_TASK):
            is_valid = (first_steps <= step) & (step <= last_steps)
            if is_valid.any():
                held_out = step <= group["held_out_until"].to_numpy()[is_valid]
                step_rows = group.filter(is_valid).append_column(
                    "held_out", [held_out & ~held_out.all()]
                )
                model = fit_boosted_trees(TrainingExamples(step_rows, config), config)
                models.append({"airport": airport, "step": step, **model})
        return pa.Table.from_pylist(models, arrow_schema)

    repartitioned = rows.repartition(
        FITTING_WAVES * get_parallelism(rows.sparkSession), "airport", "block"
    )
    return repartitioned.groupBy("airport", "block").applyInArrow(fit_block, schema)


def deserialize_models(models: pa.Table) -> list[dict]:
    """Convert stored models to dicts, with numeric lists as NumPy arrays."""
    return models.to_pandas().to_dict("records")


class Forest:
    """A tree ensemble for vectorized evaluation on a features-by-rows matrix of ``values``.

    Trees share many (feature, threshold) splits, so each distinct split is evaluated only once.
    """

    def __init__(self, trees: Sequence[dict]) -> None:
        depth = max((len(tree["thresholds"]) for tree in trees), default=0)
        # Pad shallower trees with a split that is always false.
        split_ids = {(0, np.inf): 0}
        self._asked = np.zeros((len(trees), depth), np.intp)
        self._outputs = np.zeros((len(trees), 1 << depth))
        for padded_split_ids, leaf_values, tree in zip(
            self._asked, self._outputs, trees
        ):
            splits = zip(tree["feature_nos"].tolist(), tree["thresholds"].tolist())
            tree_split_ids = [
                split_ids.setdefault(split, len(split_ids)) for split in splits
            ]
            padded_split_ids[: len(tree_split_ids)] = tree_split_ids
            leaf_values[: len(tree["leaves"])] = tree["leaves"]
        self._features, self._thresholds = map(np.array, zip(*split_ids))
        self._leaf_type = np.min_scalar_type((1 << depth) - 1)

    def leaves(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of every row, one array per tree."""
        for _, leaf_indices in self._blocks(values):
            yield from leaf_indices

    def predict(self, values: np.ndarray, base: float = 0.0) -> np.ndarray:
        """Return ``base`` plus the sum of the tree outputs for each row."""
        predictions = np.full(values.shape[1], base)
        for leaf_values, leaf_indices in self._blocks(values):
            leaf_indices += np.arange(0, leaf_values.size, leaf_values.shape[1])[
                :, None
            ]
            for tree_output in leaf_values.take(leaf_indices):
                predictions += tree_output
        return predictions

    def _blocks(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the leaf values and a trees-by-rows matrix of leaf indices per batch of trees."""
        split_results = (values[self._features] > self._thresholds[:, None]).astype(
            self._leaf_type
        )
        batch_size = PAIRS_AT_ONCE // (values.shape[1] + 1) + 1
        for start in range(0, len(self._asked), batch_size):
            split_ids = self._asked[start : start + batch_size]
            leaf_indices = np.zeros((len(split_ids), values.shape[1]), self._leaf_type)
            for level_split_ids in split_ids.T[::-1]:
                leaf_indices += leaf_indices
                leaf_indices += split_results[level_split_ids]
            yield self._outputs[start : start + batch_size], leaf_indices.astype(
                np.intp
            )


def predict_per_model(models: Sequence[dict], rows: pa.Table) -> np.ndarray:
    """Return a rows-by-models prediction matrix, building each distinct feature matrix once."""
    feature_matrices = {
        names: np.ascontiguousarray(value_matrix(rows, names).T)
        for names in {tuple(model["features"]) for model in models}
    }
    return np.column_stack(
        [
            Forest(model["trees"]).predict(
                feature_matrices[tuple(model["features"])], model["base"]
            )
            for model in models
        ]
    )


def apply_models(
    rows: DataFrame, models: DataFrame, keys: Sequence[str], order: str = "variant"
) -> DataFrame:
    """Add ``outputs``, the predictions of the models matching a row's ``keys``, sorted by ``order``.

    Rows without a model are dropped. Models are cogrouped with their rows rather than broadcast,
    since their number grows with the airports. Each group is scored one calendar year at a time,
    which is at most 26,352 buckets for an airport.
    """
    group_keys = [*keys, "bucket_year"]
    rows_with_year = rows.selectExpr("*", "year(bucket_start) AS bucket_year")
    distinct_groups = rows_with_year.selectExpr(*group_keys).distinct()
    models_with_year = models.join(distinct_groups, list(keys)).selectExpr(
        *(f"{name} AS {name}" for name in group_keys),
        f"{order} AS place",
        "features",
        "base",
        "trees",
    )
    schema = StructType.fromDDL(
        to_ddl({**dict(rows.dtypes), "outputs": "array<double>"})
    )
    arrow_schema = to_arrow_schema(schema)

    def score_group(group_rows: pa.Table, group_models: pa.Table) -> pa.Table:
        if not group_rows.num_rows or not group_models.num_rows:
            return arrow_schema.empty_table()
        outputs = predict_per_model(
            deserialize_models(group_models.sort_by("place")), group_rows
        )
        return group_rows.drop_columns("bucket_year").append_column(
            "outputs", matrix_to_list_array(outputs)
        )

    n_partitions = get_parallelism(rows.sparkSession)
    grouped_rows = rows_with_year.repartition(n_partitions, *group_keys).groupBy(
        *group_keys
    )
    grouped_models = models_with_year.repartition(n_partitions, *group_keys).groupBy(
        *group_keys
    )
    return grouped_rows.cogroup(grouped_models).applyInArrow(score_group, schema)
