"""Explain fitted models with per-forecast Shapley values and held-out permutation importance.

Models are cogrouped with their rows and never refitted. Training rows are deduplicated first, so a
task receives at most 72 rows per day for an airport.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotcast.config import DEFAULT_BOOSTING_CONFIG, DEFAULT_FOLDS
from slotcast.functions import exprs
from slotcast.models.examples import matrix_to_list_array, value_matrix
from slotcast.models.fitting import Forest, deduplicate_with_weights, deserialize_models
from slotcast.schemas import BUCKET_KEY, FEATURES, LABEL, to_ddl
from slotcast.session import get_parallelism

MODEL_KEY = ["airport", "fold"]
NUM_PERMUTATIONS = 5
# Number of tree shapes whose leaf groups are cached. An entry takes up to 256 kB at depth 7.
SHAPE_CACHE_SIZE = 256


def compute_tree_shapley_values(
    tree: dict, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices used by a symmetric tree and their Shapley values per leaf.

    A coalition's value is the tree's mean output when its features are fixed to the row's values
    and the rest come from a training row. A leaf index encodes all split outcomes, so only the
    training rows' ``shares`` of the leaves are needed. Time and memory scale with ``4 ** depth``.
    """
    positions: dict[int, int] = {}
    shape = tuple(
        positions.setdefault(idx, len(positions))
        for idx in tree["feature_nos"].tolist()
    )
    coalition_groups, complement_groups = _leaf_groups(shape)

    def sum_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return the sum over the leaf's group for each coalition and leaf."""
        return np.bincount(groups.ravel(), values.ravel())[groups]

    probabilities = sum_by_group(
        shares[None].repeat(len(complement_groups), axis=0), complement_groups
    )
    coalition_values = sum_by_group(probabilities * tree["leaves"], coalition_groups)
    return (
        np.fromiter(positions, np.intp),
        _shapley_weights(len(positions)) @ coalition_values,
    )


@lru_cache(SHAPE_CACHE_SIZE)
def _leaf_groups(shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Group leaves by their split outcomes on each coalition, and separately on its complement.

    ``shape`` gives the split feature of each level, with features numbered in order of first use.
    """
    coalitions = np.arange(1 << len(set(shape)))[:, None]
    leaves = np.arange(1 << len(shape))
    in_coalition = coalitions >> np.array(shape, np.intp) & 1
    level_mask = (in_coalition << np.arange(len(shape))).sum(axis=1, keepdims=True)
    return coalitions * len(leaves) + (leaves & level_mask), coalitions * len(
        leaves
    ) + (leaves & ~level_mask)


@cache
def _shapley_weights(n: int) -> np.ndarray:
    """Return the matrix that maps coalition values to the Shapley values of ``n`` features."""
    in_coalition = np.arange(1 << n) >> np.arange(n)[:, None] & 1
    weight_by_size = np.array([1 / (n * comb(n - 1, size)) for size in range(n)])
    return (2 * in_coalition - 1) * weight_by_size[
        in_coalition.sum(axis=0) - in_coalition
    ]


def with_leaf_shares(
    models: DataFrame, training_set: DataFrame, folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Add ``shares``: the fraction of the model's training rows in each leaf of each tree.

    An airport's models use a single copy of its rows. The task returns the models along with their
    shares, which avoids joining two tables that are each as large as all the trees combined.
    """

    def compute_leaf_shares(rows: pa.Table, model: dict) -> list[np.ndarray]:
        rows = rows.filter(pc.not_equal(rows["fold"], model["fold"]))
        values, weights = (
            value_matrix(rows, model["features"]).T,
            rows["weight"].to_numpy(),
        )
        weights, total_weight = weights.astype(float), weights.sum()
        return [
            np.bincount(leaves, weights, len(tree["leaves"])) / total_weight
            for tree, leaves in zip(
                model["trees"], Forest(model["trees"]).leaves(values)
            )
        ]

    def append_shares(rows: pa.Table, group_models: pa.Table) -> pa.Table:
        present_folds = set(rows["fold"].unique().drop_null().to_pylist())
        has_train_rows = [
            bool(present_folds - {fold}) for fold in group_models["fold"].to_pylist()
        ]
        group_models = group_models.filter(has_train_rows)
        members = deserialize_models(group_models.select(["fold", "features", "trees"]))
        shares = [compute_leaf_shares(rows, model) for model in members]
        shares_type = pa.list_(pa.list_(pa.float64()))
        return group_models.append_column("shares", pa.array(shares, shares_type))

    deduplicated = deduplicate_with_weights(
        training_set, MODEL_KEY, DEFAULT_BOOSTING_CONFIG
    )
    models = models.where(f"fold BETWEEN 1 AND {folds}")
    schema_ddl = to_ddl({**dict(models.dtypes), "shares": "array<array<double>>"})
    return _apply_per_model_group_arrow(
        deduplicated, models, ["airport"], append_shares, schema_ddl
    )


def explain_forecasts(features: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the Shapley ``contribution`` per bucket and feature, averaged over the ensemble.

    ``models`` must come from ``with_leaf_shares``. The ``base_value`` and a bucket's contributions
    sum to its ``ensemble_mean``. Rows for airports without models are dropped.
    """

    def explain_group(rows: pa.Table, members: list[dict]) -> dict:
        contributions = np.zeros((len(FEATURES), len(rows)))
        predictions = []
        base_values = []
        for model in members:
            values = value_matrix(rows, model["features"]).T
            base_value = model["base"]
            feature_indices = np.array(
                [FEATURES.index(name) for name in model["features"]]
            )
            forest = Forest(model["trees"])
            for tree, shares, leaves in zip(
                model["trees"], model["shares"], forest.leaves(values)
            ):
                used_features, shapley_values = compute_tree_shapley_values(
                    tree, shares
                )
                contributions[feature_indices[used_features]] += shapley_values.take(
                    leaves, axis=1
                )
                base_value += shares @ tree["leaves"]
            base_values.append(base_value)
            predictions.append(forest.predict(values, model["base"]))
        return {
            **{name: rows[name] for name in (*BUCKET_KEY, "feature_values")},
            "contributions": matrix_to_list_array(contributions.T / len(members)),
            "base_value": np.full(len(rows), np.mean(base_values)),
            "ensemble_mean": np.mean(predictions, axis=0),
        }

    rows = features.selectExpr(
        *BUCKET_KEY,
        *FEATURES,
        f"array({', '.join(FEATURES)}) AS feature_values",
        "year(bucket_start) AS bucket_year",
    )
    group_keys = ["airport", "bucket_year"]
    models_by_year = models.join(rows.select(group_keys).distinct(), "airport")
    schema_ddl = """airport string, bucket_start timestamp_ntz, feature_values array<bigint>,
        contributions array<double>, base_value double, ensemble_mean double"""
    return _apply_per_model_group(
        rows, models_by_year, group_keys, explain_group, schema_ddl
    ).selectExpr(
        *BUCKET_KEY,
        f"""inline(arrays_zip(array{FEATURES}, feature_values, contributions))
            AS (feature, feature_value, contribution)""",
        "base_value",
        "ensemble_mean",
    )


def permute_weighted_column(
    values: np.ndarray, weights: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Permute a column with frequency ``weights`` without expanding the duplicate rows.

    Returns row indices, their assigned values and the count of each pair. Each value's copies fill
    slots sampled without replacement from those remaining, which equals a uniform permutation.
    """
    distinct, inverse = np.unique(values, return_inverse=True)
    remaining, assignments = weights.copy(), []
    for value, count in zip(distinct, np.bincount(inverse, weights).astype(np.int64)):
        sampled_counts = rng.multivariate_hypergeometric(remaining, count)
        remaining -= sampled_counts
        rows = np.flatnonzero(sampled_counts)
        assignments.append((rows, np.full(len(rows), value), sampled_counts[rows]))
    return tuple(map(np.concatenate, zip(*assignments)))


def _compute_model_permutation_errors(
    rows: pa.Table, model: dict, n_permutations: int, seed: int
) -> dict:
    """Compute one model's RMSE and its mean increase when each feature is permuted.

    Only the trees that use the permuted feature are re-evaluated.
    """
    feature_names = list(model["features"])
    matrix = value_matrix(rows, [*feature_names, LABEL, "weight"])
    *values, labels, weights = matrix[np.lexsort(matrix.T)].T
    values = np.array(values)
    weights = weights.astype(np.int64)
    errors = Forest(model["trees"]).predict(values, model["base"]) - labels
    rmse = np.sqrt(np.average(errors**2, weights=weights))
    increases = dict.fromkeys(FEATURES, 0.0)
    for feature_idx, name in enumerate(feature_names):
        trees = [
            tree
            for tree in model["trees"]
            if feature_idx in tree["feature_nos"].tolist()
        ]
        if not trees or values[feature_idx].min() == values[feature_idx].max():
            continue
        forest = Forest(trees)
        rng = np.random.default_rng([seed, feature_idx])
        partial_errors = errors - forest.predict(values)
        for _ in range(n_permutations):
            row_indices, permuted_column, counts = permute_weighted_column(
                values[feature_idx], weights, rng
            )
            permuted_values = values.take(row_indices, axis=1)
            permuted_values[feature_idx] = permuted_column
            squared_errors = (
                partial_errors[row_indices] + forest.predict(permuted_values)
            ) ** 2
            increases[name] += (
                np.sqrt(np.average(squared_errors, weights=counts)) - rmse
            ) / n_permutations
    constants = {name: model[name] for name in MODEL_KEY} | {
        "n_rows": weights.sum(),
        "rmse": rmse,
    }
    columns = {name: [value] * len(increases) for name, value in constants.items()}
    return columns | {"feature": list(increases), "increase": list(increases.values())}


def compute_permutation_errors(
    training_set: DataFrame,
    models: DataFrame,
    n_permutations: int = NUM_PERMUTATIONS,
    seed: int = DEFAULT_BOOSTING_CONFIG.seed,
) -> DataFrame:
    """Compute the mean held-out RMSE of each airport's models with each feature permuted.

    Permutations depend only on the seed and the model's own held-out rows, not on row order.
    """
    if n_permutations < 1:
        raise ValueError(f"at least one permutation is needed, not {n_permutations}")

    def compute_group_errors(rows: pa.Table, group_models: list[dict]) -> dict:
        return _compute_model_permutation_errors(
            rows, *group_models, n_permutations, seed
        )

    def ordered_mean_expr(field: str) -> str:
        return (
            f"aggregate(folds.{field}, 0D, (total, each) -> total + each) / size(folds)"
        )

    held_out = deduplicate_with_weights(
        training_set, MODEL_KEY, DEFAULT_BOOSTING_CONFIG
    )
    schema_ddl = """airport string, fold int, n_rows bigint, rmse double,
        feature string, increase double"""
    sorted_folds = "sort_array(collect_list(struct(fold, rmse, increase))) AS folds"
    return (
        _apply_per_model_group(
            held_out, models, MODEL_KEY, compute_group_errors, schema_ddl
        )
        .groupBy("airport", "feature")
        .agg(*exprs("sum(n_rows) AS n_rows", sorted_folds))
        .selectExpr(
            "airport",
            "feature",
            "n_rows",
            f"{ordered_mean_expr('rmse')} AS cv_rmse",
            f"{ordered_mean_expr('rmse')} + {ordered_mean_expr('increase')} AS permuted_rmse",
            f"{ordered_mean_expr('increase')} AS rmse_increase",
        )
    )


def _apply_per_model_group(
    rows: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, list[dict]], dict],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to each group with both rows and models."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_group(group_rows: pa.Table, group_models: pa.Table) -> pa.Table:
        return pa.table(
            func(group_rows, deserialize_models(group_models.sort_by("fold"))), schema
        )

    return _apply_per_model_group_arrow(
        rows, models.drop("errors"), keys, process_group, schema_ddl
    )


def _apply_per_model_group_arrow(
    rows: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema_ddl: str,
) -> DataFrame:
    """Like ``_apply_per_model_group``, but ``func`` takes and returns Arrow tables."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_group(group_rows: pa.Table, group_models: pa.Table) -> pa.Table:
        if not group_rows.num_rows or not group_models.num_rows:
            return schema.empty_table()
        return func(group_rows, group_models).cast(schema)

    n_partitions = get_parallelism(rows.sparkSession)
    # Re-alias the columns to avoid ambiguous references when both sides derive from one table.
    models = models.selectExpr(*(f"{name} AS {name}" for name in models.columns))
    left, right = (
        df.repartition(n_partitions, *keys).groupBy(*keys) for df in (rows, models)
    )
    return left.cogroup(right).applyInArrow(process_group, schema_ddl)
