"""Sparse ridge regression with weights stored as rows, so the feature count scales with the data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from coverline.scratch import materialize

_STATE_COLUMNS = (
    "observations",
    "diagonal",
    "weight",
    "residual",
    "direction",
    "direction_image",
)


def fit_ridge(
    design_df: DataFrame,
    observation_col: str,
    feature_key: Sequence[str],
    penalty: float,
    tolerance: float,
    max_iter: int = 500,
) -> DataFrame:
    """Fit the weights that minimise the squared errors plus ``penalty`` times the squared weights.

    ``design_df`` is a sparse design matrix: one row per observation and feature, with its ``value``
    and the observation's ``target``. The result gives each feature's number of ``observations`` and
    its ``weight``, which is guaranteed to be within ``tolerance`` of the exact one: no eigenvalue
    of the system is below ``penalty``, so the error is at most the residual norm divided by it.

    The solver is preconditioned conjugate gradients in the form of Chronopoulos and Gear (1989),
    which computes all inner products of an iteration together. They are collected as observed
    metrics while the state is materialized, so each iteration is one Spark query.
    """
    design_df = materialize(
        design_df.select(observation_col, *feature_key, "value", "target")
    )
    state = design_df.groupBy(*feature_key).agg(
        F.expr("count(*) AS observations"),
        F.expr(f"sum(value * value) + {penalty}D AS diagonal"),
        F.expr("double(sum(value * target)) AS residual"),
        *(
            F.expr(f"0D AS {name}")
            for name in ("weight", "direction", "direction_image")
        ),
    )
    prev_gamma = alpha = math.inf
    for _ in range(max_iter):
        state, inner_products = _apply_system_matrix(
            state, design_df, observation_col, feature_key, penalty
        )
        if math.sqrt(inner_products["error"]) <= tolerance * penalty:
            return state.select(*feature_key, "observations", "weight")
        gamma = inner_products["gain"]
        beta = gamma / prev_gamma
        alpha = gamma / (inner_products["curvature"] - beta * gamma / alpha)
        prev_gamma = gamma
        direction = f"(residual / diagonal + {beta}D * direction)"
        direction_image = f"(image + {beta}D * direction_image)"
        state = state.selectExpr(
            *feature_key,
            "observations",
            "diagonal",
            f"weight + {alpha}D * {direction} AS weight",
            f"residual - {alpha}D * {direction_image} AS residual",
            f"{direction} AS direction",
            f"{direction_image} AS direction_image",
        )
    raise ArithmeticError(f"The fit was not within {tolerance} after {max_iter} steps.")


def _apply_system_matrix(
    state: DataFrame,
    design_df: DataFrame,
    observation_col: str,
    feature_key: Sequence[str],
    penalty: float,
) -> tuple[DataFrame, dict[str, float]]:
    """Add ``image`` (system matrix times preconditioned residual) and compute inner products."""
    preconditioned = state.selectExpr(*feature_key, "residual / diagonal AS scaled")
    prediction = F.expr("sum(value * scaled)").over(Window.partitionBy(observation_col))
    gram_terms = (
        design_df.join(preconditioned, list(feature_key))
        .withColumn("prediction", prediction)
        .selectExpr(*feature_key, "value * prediction AS image")
    )
    inner_products = Observation()
    updated_state = (
        state.selectExpr("*", f"{penalty}D * residual / diagonal AS image")
        .unionByName(gram_terms, allowMissingColumns=True)
        .groupBy(*feature_key)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in (*_STATE_COLUMNS, "image")))
        .observe(
            inner_products,
            F.expr("coalesce(sum(residual * residual), 0) AS error"),
            F.expr("sum(residual * residual / diagonal) AS gain"),
            F.expr("sum(image * residual / diagonal) AS curvature"),
        )
    )
    return materialize(updated_state), inner_products.get
