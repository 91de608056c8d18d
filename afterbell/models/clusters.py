"""K-means clustering of stocks."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from afterbell.functions.sql import summarize, with_columns
from afterbell.models.linear import with_feature_vector
from afterbell.operators.bars import select_plausible_returns
from afterbell.session import cached, run_concurrently
from afterbell.sources.scratch import materialize

# K-means converges to a local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)

# Weight of each standardized feature. Clusters are numbered in order of the first feature.
_STOCK_WEIGHTS = {"volatility": 1.0, "mean_return": 1.0, "liquidity": 1.0}


def _build_standardized_exprs(df: DataFrame, weights: dict[str, float]) -> list[str]:
    """Build a weighted z-score expression per column; nulls and constant columns map to 0."""
    moments = df.selectExpr(
        *(f"struct(avg({c}), stddev_pop({c}))" for c in weights)
    ).collect()[0]
    return [
        (
            f"coalesce(({column} - {mean!r}D) * {weight / stddev!r}D, 0D)"
            if stddev
            else "0D"
        )
        for (column, weight), (mean, stddev) in zip(weights.items(), moments)
    ]


def _fit_centroids(
    df: DataFrame, feature_exprs: list[str], num_clusters: int
) -> list[np.ndarray]:
    """Fit ``num_clusters`` centroids, or fewer if there are not enough distinct points."""
    if all(expr == "0D" for expr in feature_exprs):
        return [np.zeros(len(feature_exprs))]
    with cached(with_feature_vector(df, feature_exprs).select("features")) as points:
        estimators = [
            KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01) for seed in _SEEDS
        ]
        models = run_concurrently(
            df.sparkSession,
            *(partial(estimator.fit, points) for estimator in estimators),
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(best_model.clusterCenters(), key=tuple)


def _fit_cluster_expr(
    df: DataFrame, weights: dict[str, float], num_clusters: int
) -> str:
    """Fit k-means and return a SQL expression for the index of a row's nearest centroid."""
    feature_exprs = _build_standardized_exprs(df, weights)
    distances = (
        " + ".join(
            f"pow({x} - {coord!r}D, 2)"
            for x, coord in zip(feature_exprs, centroid.tolist())
        )
        for centroid in _fit_centroids(df, feature_exprs, num_clusters)
    )
    candidates = (
        f"struct({d} AS distance, {i} AS centre_no)" for i, d in enumerate(distances)
    )
    return f"array_min(array({', '.join(candidates)})).centre_no"


def cluster_stocks(
    priced: DataFrame, num_clusters: int = 4, min_returns: int = 60
) -> DataFrame:
    """Cluster stocks by mean return, volatility and liquidity.

    A higher ``cluster_no`` indicates a more volatile cluster.
    """
    stock_features = summarize(
        select_plausible_returns(priced),
        ["stock_id"],
        returns="count(*)",
        mean_return="avg(daily_return)",
        volatility="stddev_samp(daily_return)",
        liquidity="avg(log1p(greatest(amount, 0D)))",
    )
    stocks = materialize(
        stock_features.where(f"returns >= {min_returns}").drop("returns"), "behaviour"
    )
    return with_columns(
        stocks, cluster_no=_fit_cluster_expr(stocks, _STOCK_WEIGHTS, num_clusters)
    )
