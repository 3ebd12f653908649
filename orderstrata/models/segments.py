"""Buyer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.functions import times
from orderstrata.functions.decimals import money_sum

RFM_COLUMNS = ("recency_days", "order_count", "total_spend")
NUM_SEGMENTS = 5
MAX_ITERATIONS = 1_000

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def compute_buyer_rfm(orders: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute RFM metrics per buyer, ignoring orders with a null ``order_time``."""
    days_since_last_order = times.whole_days_between(
        F.max("order_time"), times.processing_time(as_of)
    )
    return (
        orders.filter("order_time IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.greatest(days_since_last_order, F.lit(0)).alias("recency_days"),
            F.count("*").alias("order_count"),
            money_sum("total_amount").alias("total_spend"),
        )
    )


def _scaled_feature_exprs(means: list[float], scales: list[float]) -> list[str]:
    """Build SQL expressions that log-transform and standardise the RFM metrics, which are all long-tailed."""
    return [
        f"(ln(1 + {name}) - {mean!r}D) * {scale!r}D"
        for name, mean, scale in zip(RFM_COLUMNS, means, scales)
    ]


def fit(rfm_df: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Fit a segmentation model on the output of ``compute_buyer_rfm``. The input is scanned several times.

    The model is a DataFrame with one row per ``segment``, holding its centroid (``centre``) and the ``means`` and
    ``scales`` used to standardise the features. Segments are numbered in ascending order of spend.
    """
    log_features = [F.log1p(name) for name in RFM_COLUMNS]
    means, stddevs, spend_quantiles = rfm_df.select(
        F.array(*[F.coalesce(F.avg(feature), F.lit(0.0)) for feature in log_features]),
        F.array(
            *[F.coalesce(F.stddev_pop(feature), F.lit(0.0)) for feature in log_features]
        ),
        F.percentile_approx(
            F.col("total_spend").cast("double"),
            [i / num_segments for i in range(1, num_segments)],
        ),
    ).first()
    scales = [1 / stddev if stddev > _MIN_STDDEV else 0.0 for stddev in stddevs]

    centroids = [[0.0] * len(RFM_COLUMNS)]
    if any(scales):
        band_sql = " + ".join(
            f"int(total_spend > {quantile!r}D)" for quantile in spend_quantiles
        )
        features_df = rfm_df.selectExpr(
            f"array({', '.join(_scaled_feature_exprs(means, scales))}) AS point",
            f"{band_sql} AS band",
        )
        centroids = sorted(
            _fit_centroids(features_df, num_segments),
            key=lambda centroid: centroid[::-1],
        )
    return rfm_df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(centroids)).alias("segment", "centre"),
        F.lit(means).alias("means"),
        F.lit(scales).alias("scales"),
    )


def _fit_centroids(features_df: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means centroids. To avoid a poor local optimum, use the spend quantile bands if their cost is lower."""
    # The block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments, seed=0, maxIter=MAX_ITERATIONS, tol=2e-3, solver="row"
    )
    model = kmeans.fit(features_df.select(array_to_vector("point").alias("features")))
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(f"The segments had not settled after {MAX_ITERATIONS} steps")
    coords = [F.col("point")[i] for i in range(len(RFM_COLUMNS))]
    bands = (
        features_df.groupBy("band")
        .agg(
            F.array(*map(F.avg, coords)).alias("centre"),
            (F.count("*") * sum(map(F.var_pop, coords))).alias("cost"),
        )
        .collect()
    )
    if (
        len(bands) == num_segments
        and sum(band.cost for band in bands) < model.summary.trainingCost
    ):
        return [band.centre for band in bands]
    return [centroid.tolist() for centroid in model.clusterCenters()]


def assign(rfm_df: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each buyer to the ``segment`` with the nearest centroid."""
    candidates = []
    for segment in model.collect():
        coord_pairs = zip(
            _scaled_feature_exprs(segment.means, segment.scales), segment.centre
        )
        distance_sql = " + ".join(
            f"pow({feature} - ({coord!r}D), 2)" for feature, coord in coord_pairs
        )
        candidates.append(
            f"struct({distance_sql} AS distance, {segment.segment} AS segment)"
        )
    return rfm_df.withColumn(
        "segment", F.expr(f"array_min(array({', '.join(candidates)})).segment")
    )
