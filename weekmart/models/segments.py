"""Segment learners by effort, persistence and success."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    struct,
)

from weekmart.analytics.learners import aggregate_learner_weeks
from weekmart.scratch import materialize
from weekmart.session import run_concurrently

FEATURE_COLUMNS = ("attempts", "active_weeks", "correct_ratio")

# K-means can converge to a poor local optimum, so run it with several seeds and keep the best fit.
SEEDS = (1, 2, 3, 4)


def segment_learners(raw_df: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster learners with k-means on standardised features, numbering segments from 0 by ascending mean attempts."""
    learners_df = materialize(
        aggregate_learner_weeks(raw_df)
        .groupBy("lti_user_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            count("*").cast("int").alias("active_weeks"),
            (F.sum("correct") / F.sum("attempts")).alias("correct_ratio"),
        ),
        "learners",
    )
    # The features are small counts and ratios that many learners share, so cluster distinct points weighted by count.
    points_df = materialize(learners_df.groupBy(*FEATURE_COLUMNS).count(), "points")
    if points_df.count() < 2:
        return learners_df.withColumn("segment", lit(0))
    features = _standardise_features(learners_df)
    points_df = points_df.withColumn("features", features)

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, weightCol="count", seed=seed, maxIter=100, tol=5e-3
        ).fit(points_df)

    model = min(
        run_concurrently(raw_df.sparkSession, fit_kmeans, SEEDS),
        key=lambda m: m.summary.trainingCost,
    )
    mean_attempts = F.sum(col("attempts") * col("count")) / F.sum("count")
    attempts_by_cluster = dict(
        model.transform(points_df).groupBy("prediction").agg(mean_attempts).collect()
    )
    segment = (
        array_position(
            lit(sorted(attempts_by_cluster, key=attempts_by_cluster.get)),
            col("prediction"),
        )
        - 1
    )
    return model.transform(learners_df.withColumn("features", features)).select(
        *learners_df.columns, segment.cast("int").alias("segment")
    )


def _standardise_features(learners_df: DataFrame) -> Column:
    """Build a feature vector with each feature scaled to mean 0 and variance 1. Constant features become 0."""
    features = [log("attempts"), col("active_weeks"), col("correct_ratio")]
    stats = learners_df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]
    return array_to_vector(array(*scaled_features))
