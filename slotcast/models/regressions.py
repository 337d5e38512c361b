"""Small, interpretable regressions of actual arrivals on the three expected counts.

Spark aggregates the rows to sufficient statistics; tasks then solve for four coefficients. Both
models apply an L2 penalty to all four, which guarantees a unique solution for any input.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.dataset import Dataset
from slotcast.functions import exprs
from slotcast.schemas import COUNTS, LABEL, SOURCES

COEFFICIENTS = ("intercept", *(f"{source}_weight" for source in SOURCES))

MAX_NEWTON_STEPS = 200
NEWTON_TOLERANCE = 1e-10


def _solve_blends(moments: pd.Series) -> pd.DataFrame:
    """Compute ridge coefficients and RMSE from the cross-product sums of (1, counts, label)."""
    n_coefs = len(COEFFICIENTS)
    products = np.stack(moments).reshape(-1, n_coefs + 1, n_coefs + 1)
    xtx = products[:, :n_coefs, :n_coefs]
    xty = products[:, :n_coefs, n_coefs:]
    weights = np.linalg.solve(xtx + np.eye(n_coefs), xty)[..., 0]
    residual_coefs = np.column_stack([weights, -np.ones(len(weights))])
    squared_error = np.einsum("gi,gij,gj->g", residual_coefs, products, residual_coefs)
    rmse = np.sqrt(np.maximum(squared_error, 0) / products[:, 0, 0])
    return pd.DataFrame(weights, columns=COEFFICIENTS).assign(rmse=rmse)


def fit_blends(features: DataFrame) -> DataFrame:
    """Fit a ridge regression of the label on the unscaled counts per airport and horizon."""
    terms = ["1", *COUNTS, LABEL]
    products = ", ".join(
        f"sum(double({left}) * {right})" for left in terms for right in terms
    )
    result_schema = ", ".join(f"{name} double" for name in (*COEFFICIENTS, "rmse"))
    return (
        features.where(f"{LABEL} IS NOT NULL")
        .groupBy("airport", "horizon")
        .agg(*exprs("count(*) AS n_rows", f"array({products}) AS moments"))
        .withColumn("fit", F.pandas_udf(_solve_blends, result_schema)("moments"))
        .selectExpr("airport", "horizon", "n_rows", "fit.*")
    )


def _solve_poisson(cells: pd.DataFrame) -> pd.DataFrame:
    """Fit one airport by Newton's method, given row counts and label sums per count combination."""
    cells = cells.sort_values(list(COUNTS))
    design = np.column_stack([np.ones(len(cells)), np.log1p(cells[list(COUNTS)])])
    n_rows = cells["n_rows"].to_numpy()
    label_sums = cells["labels"].to_numpy()
    weights = np.zeros(len(COEFFICIENTS))
    for _ in range(MAX_NEWTON_STEPS):
        expected = n_rows * np.exp(design @ weights)
        gradient = design.T @ (expected - label_sums) + weights
        hessian = (design.T * expected) @ design + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        max_change = np.abs(design @ step).max()
        # Damp the step: changing expected counts by at most a factor of e guarantees descent.
        weights -= step / max(max_change, 1)
        if max_change < NEWTON_TOLERANCE:
            break
    else:
        raise ArithmeticError(f"no convergence for airport {cells['airport'].iloc[0]}")
    log_rate = design @ weights
    objective = (
        n_rows @ np.exp(log_rate) - label_sums @ log_rate + weights @ weights / 2
    )
    return pd.DataFrame([(cells["airport"].iloc[0], n_rows.sum(), *weights, objective)])


def fit_poisson(features: DataFrame) -> DataFrame:
    """Fit an L2-penalised Poisson regression of the label on ``ln(1 + count)`` per airport."""
    result_fields = ", ".join(f"{name} double" for name in (*COEFFICIENTS, "objective"))
    return (
        features.where(f"{LABEL} IS NOT NULL")
        .groupBy("airport", *COUNTS)
        .agg(*exprs("count(*) AS n_rows", f"sum({LABEL}) AS labels"))
        .groupBy("airport")
        .applyInPandas(
            _solve_poisson, f"airport string, n_rows bigint, {result_fields}"
        )
    )


def linear_feed_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blend weights of the three expected counts per airport and horizon."""
    return fit_blends(Dataset(spark, data_dir).features())


def poisson_arrival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Poisson regression per airport for non-negative, interpretable forecasts."""
    return fit_poisson(Dataset(spark, data_dir).features())
