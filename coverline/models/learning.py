"""Fit regressions as scoring expressions, with a constant fallback for degenerate training data."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverline.scratch import materialize

# Clip log-odds to this magnitude so that no probability is exactly 0 or 1.
_MAX_LOG_ODDS = 12.0

# Partition summation order affects a fit's last digits. Round to this many for reproducibility.
_ROUNDING_DIGITS = 8


def fit_logistic_regression(
    training: DataFrame, label: str, features: Sequence[str], shrinkage: float
) -> Column:
    """Fit a logistic regression on SQL ``features`` and return the prediction expression.

    Falls back to the smoothed positive rate unless ``training`` contains both classes.
    """
    examples = _assemble_features(training, label, features)
    n_rows, n_positive = examples.selectExpr("count(*)", "sum(label)").fillna(0).first()
    if n_positive in (0, n_rows):
        return F.lit((n_positive + 1) / (n_rows + 2))
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=shrinkage, tol=1e-3
    )
    model = estimator.fit(examples)
    log_odds = _linear_predictor_sql(model.intercept, model.coefficients, features)
    clipped_log_odds = (
        f"least(greatest({log_odds}, {-_MAX_LOG_ODDS}D), {_MAX_LOG_ODDS}D)"
    )
    return F.expr(f"round(1 / (1 + exp(-{clipped_log_odds})), {_ROUNDING_DIGITS})")


def fit_linear_regression(
    training: DataFrame, label: str, features: Sequence[str], shrinkage: float
) -> Column:
    """Fit a linear regression on SQL ``features`` and return the prediction expression.

    Falls back to the label's value if it is constant, or to 0 if ``training`` has no labels.
    """
    examples = _assemble_features(training, label, features)
    min_label, max_label = examples.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    model = LinearRegression(regParam=shrinkage, solver="normal").fit(examples)
    return F.round(
        F.expr(_linear_predictor_sql(model.intercept, model.coefficients, features)),
        _ROUNDING_DIGITS,
    )


def _assemble_features(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    features_sql = ", ".join(f"double({feature})" for feature in features)
    examples = df.selectExpr(
        f"double({label}) AS label", f"array({features_sql}) AS values"
    )
    return materialize(examples).withColumn(
        "features", array_to_vector(F.col("values"))
    )


def _linear_predictor_sql(
    intercept: float, weights: Sequence[float], features: Sequence[str]
) -> str:
    terms = (
        f"{weight}D * ({feature})"
        for weight, feature in zip(weights, features, strict=True)
    )
    return " + ".join([f"{intercept}D", *terms])
