"""Linear models fitted with MLlib and scored in plain SQL, without vectors or UDFs."""

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.session import cached


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight for each feature column."""

    intercept: float
    weights: dict[str, float]

    def prediction(self) -> str:
        """Return the linear predictor as a SQL expression."""
        terms = (f"{weight!r}D * {name}" for name, weight in self.weights.items())
        return f"({' + '.join([f'{self.intercept!r}D', *terms])})"

    def probability(self) -> str:
        """Return the sigmoid of the linear predictor as a SQL expression."""
        return f"(1 / (1 + exp(-{self.prediction()})))"


def clip_feature(expr: str, limit: float) -> str:
    """Clip a feature to ``[-limit, limit]`` so outliers cannot dominate; null and NaN become 0."""
    return f"greatest(least(nanvl(coalesce({expr}, 0D), 0D), {limit}D), -{limit}D)"


def with_feature_vector(df: DataFrame, features: list[str]) -> DataFrame:
    """Add the ``features`` vector column expected by MLlib estimators."""
    return df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(features)})"))
    )


def _to_linear_model(mllib_model, features: list[str]) -> LinearModel:
    weights = mllib_model.coefficients.toArray().tolist()
    return LinearModel(mllib_model.intercept, dict(zip(features, weights)))


def fit_least_squares(
    examples: DataFrame, features: list[str], label: str
) -> LinearModel:
    """Fit ridge regression in one pass using the normal equations.

    With no examples, the returned model always predicts 0.
    """
    if examples.isEmpty():
        return LinearModel(0.0, {})
    training = with_feature_vector(examples, features).selectExpr(
        "features", f"{label} AS label"
    )
    return _to_linear_model(
        LinearRegression(solver="normal", regParam=1e-6).fit(training), features
    )


def fit_logistic(
    examples: DataFrame,
    features: list[str],
    positive_rate: str,
    weight: str = "1",
    penalty: float = 1.0,
) -> LinearModel:
    """Fit logistic regression on rows that each represent ``weight`` examples.

    ``positive_rate`` is the fraction of a row's examples that are positive. Iteratively reweighted
    least squares (IRLS) takes a few passes where gradient methods take dozens. The ridge
    ``penalty`` weakens as the training set grows. If only one class is present, the model predicts
    the smoothed base rate for every row.
    """
    weighted_examples = with_feature_vector(examples, features).selectExpr(
        "features", f"double({positive_rate}) AS label", f"double({weight}) AS weight"
    )
    with cached(weighted_examples) as training:
        positives, negatives = training.selectExpr(
            "sum(label * weight)", "sum((1 - label) * weight)"
        ).collect()[0]
        if not positives or not negatives:
            return LinearModel(
                math.log(((positives or 0) + 1) / ((negatives or 0) + 1)), {}
            )
        estimator = GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            regParam=penalty * (1 / positives + 1 / negatives),
            tol=1e-3,
        )
        return _to_linear_model(estimator.fit(training), features)
