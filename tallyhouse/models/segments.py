"""User segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.scratch import materialize
from tallyhouse.sessions import joins
from tallyhouse.sources.raw import RawTables, Source
from tallyhouse.tables.warehouse import Warehouse

# K-means converges when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_ITERATIONS = 100


def user_value_segments(
    spark: SparkSession, source: Source, schema: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster users by recency, session count and revenue.

    K-means runs on standardised recency, log sessions and log revenue. Segment 1 has the highest
    revenue. Assignments are published to `user_segments`, and each segment's size and means to
    `segment_profiles`.
    """
    warehouse = Warehouse(spark, schema)
    users = _build_user_features(RawTables(spark, source))
    assignments = warehouse.publish("user_segments", _cluster_users(users, segments))
    means = (
        F.avg(name).alias(f"mean_{name}")
        for name in ("recency_days", "sessions", "revenue")
    )
    profiles = assignments.groupBy("segment").agg(F.count("*").alias("users"), *means)
    warehouse.publish("segment_profiles", profiles)
    return assignments


def _build_user_features(raw: RawTables) -> DataFrame:
    """Build per-user RFM features from timestamped sessions, deduplicated to avoid overcounting."""
    joined = joins.join_session_tables(
        joins.drop_null_user_ids(raw.sessions).drop("channel"),
        joins.drop_null_timestamps(raw.times),
        transactions=raw.transactions,
    )
    sessions = joined.groupBy("userid", "sessionid").agg(
        F.max("last_ts").alias("ts"), F.max("gross_revenue").alias("revenue")
    )
    users = materialize(
        sessions.groupBy("userid").agg(
            F.to_date(F.max("ts")).alias("day"),
            F.count("*").alias("sessions"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    latest_day = F.lit(users.agg(F.max("day")).first()[0])
    recency = F.datediff(latest_day, "day").alias("recency_days")
    return users.select("userid", recency, "sessions", "revenue")


def _cluster_users(users: DataFrame, segments: int) -> DataFrame:
    log_revenue = F.log1p(F.greatest("revenue", F.lit(0)))
    feature_cols = [F.col("recency_days"), F.log("sessions"), log_revenue]
    feature_stats = users.agg(
        *(F.array(F.avg(c), F.stddev_pop(c)) for c in feature_cols)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return users.withColumn("segment", F.lit(1))
    scaled_features = F.array(
        *(_standardise(c, *stats) for c, stats in zip(feature_cols, feature_stats))
    )
    features_df = users.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(
        k=segments, seed=0, tol=_CONVERGENCE_TOLERANCE, maxIter=_MAX_ITERATIONS
    ).fit(features_df)

    centroids = model.clusterCenters()
    ranking = sorted(
        range(len(centroids)), key=lambda i: tuple(centroids[i][::-1]), reverse=True
    )
    segment_by_cluster = F.lit([ranking.index(i) + 1 for i in range(len(centroids))])
    segment = segment_by_cluster[F.col("prediction")].alias("segment")
    return model.transform(features_df).select(*users.columns, segment)


def _standardise(value: Column, mean: float, stddev: float) -> Column:
    return (value - mean) / stddev if stddev else F.lit(0.0)
