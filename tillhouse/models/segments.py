"""Customer segmentation by k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial
from math import ceil

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, datediff, lit

from tillhouse.functions.times import utc_date
from tillhouse.operators.frames import cached
from tillhouse.parallel import run_in_parallel
from tillhouse.reports.gold import compute_customer_spend
from tillhouse.sources.scratch import materialize

_RFM_COLUMNS = ("recency_days", "orders", "lifetime_value")
_VECTORS_PER_TASK = 500_000


def segment_customers(
    orders_df: DataFrame, num_segments: int = 5, num_inits: int = 4
) -> DataFrame:
    """Return each buyer's recency, order count, lifetime value and k-means ``segment``.

    The three features are log-transformed and standardized. Centroids are fitted to the distinct feature
    vectors, weighted by buyer count. The best of ``num_inits`` fits is used, and each buyer is assigned to the
    nearest centroid.
    """
    buyers_df = materialize(
        compute_customer_spend(orders_df).withColumn(
            "last_day", utc_date("last_order_ts")
        )
    )
    as_of_date = buyers_df.selectExpr("max(last_day)").first()[0]
    buyers_df = buyers_df.withColumn(
        "recency_days", datediff(lit(as_of_date), "last_day")
    ).select("customer_id", *_RFM_COLUMNS)
    if as_of_date is None:
        return buyers_df.withColumn("segment", lit(0))

    log_exprs = [f"ln(1 + greatest(double({name}), 0))" for name in _RFM_COLUMNS]
    stats = buyers_df.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    ).first()
    scaled_exprs = [
        f"({expr} - {mean!r}D) / {stddev or 1.0!r}D"
        for expr, (mean, stddev) in zip(log_exprs, stats)
    ]
    weighted_df = buyers_df.groupBy(
        *(F.expr(f"{expr} AS {name}") for expr, name in zip(scaled_exprs, _RFM_COLUMNS))
    ).count()
    features_df = weighted_df.select(
        array_to_vector(array(*_RFM_COLUMNS)).alias("features"), "count"
    )
    # Sort the centroids so that segments are numbered from the most to the least recent buyers.
    centroids = sorted(
        centroid.tolist()
        for centroid in _fit_centroids(features_df, num_segments, num_inits)
    )
    distances = [
        " + ".join(
            f"pow({expr} - {coord}D, 2)" for expr, coord in zip(scaled_exprs, centroid)
        )
        for centroid in centroids
    ]
    distance_structs = ", ".join(
        f"struct({distance} AS distance, {n} AS segment)"
        for n, distance in enumerate(distances)
    )
    return buyers_df.selectExpr(
        "*", f"array_min(array({distance_structs})).segment AS segment"
    )


def _fit_centroids(
    features_df: DataFrame, num_segments: int, num_inits: int
) -> list[np.ndarray]:
    """Return the centroids of the lowest-cost fit, or the vectors themselves if there are at most ``num_segments``."""
    with cached(features_df):
        num_vectors = features_df.count()
        if num_vectors <= num_segments:
            return [row.features.toArray() for row in features_df.collect()]
        coalesced_df = features_df.coalesce(ceil(num_vectors / _VECTORS_PER_TASK))
        estimators = [
            KMeans(
                k=num_segments, seed=seed, weightCol="count", initSteps=4, maxIter=50
            )
            for seed in range(num_inits)
        ]
        models = run_in_parallel(
            features_df.sparkSession,
            *(partial(estimator.fit, coalesced_df) for estimator in estimators),
        )
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()
