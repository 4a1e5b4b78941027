"""Predict which active learners will be inactive for the next two weeks."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit, log, unix_date

from weekmart.analytics.learners import aggregate_learner_weeks
from weekmart.scratch import materialize

LAPSE_DAYS = 14
RIDGE_PENALTY = 0.01


def build_dropout_examples(raw_df: DataFrame) -> DataFrame:
    """Build one example per learner and active week. Only the ``lapsed`` label uses future data."""
    day = unix_date("upload_period")
    learner_window = Window.partitionBy("lti_user_id").orderBy(day)
    active_weeks = count("*").over(learner_window)
    weeks_enrolled = (day - F.min(day).over(learner_window)) / 7 + 1
    features = array(
        log("attempts"),
        log(avg("attempts").over(learner_window)),
        log(active_weeks),
        active_weeks / weeks_enrolled,
        count("*").over(learner_window.rangeBetween(-28, -1)),
        (F.sum("correct_submits").over(learner_window) + 1)
        / (F.sum("submits").over(learner_window) + 2),
    )
    lapsed = count("*").over(learner_window.rangeBetween(1, LAPSE_DAYS)) == 0
    return aggregate_learner_weeks(raw_df).select(
        "lti_user_id",
        "upload_period",
        lapsed.alias("lapsed"),
        features.alias("features"),
    )


def predict_dropout(
    raw_df: DataFrame, train_until: date, score_from: date, score_until: date
) -> DataFrame:
    """Fit a logistic regression on weeks up to ``train_until`` and predict ``risk`` for the scoring period."""
    examples_df = materialize(build_dropout_examples(raw_df), "examples").withColumn(
        "features", array_to_vector("features")
    )
    train_df = examples_df.filter(col("upload_period") <= train_until)
    scoring_df = examples_df.filter(
        col("upload_period").between(score_from, score_until)
    )

    train_count, lapsed_count = train_df.agg(count("*"), count_if("lapsed")).first()
    if 0 < lapsed_count < train_count:
        regression = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4)
        model = regression.fit(
            train_df.select("features", col("lapsed").cast("double").alias("label"))
        )
        scoring_df = model.transform(scoring_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        # Training requires both classes, so fall back to the smoothed base rate.
        scoring_df = scoring_df.withColumn(
            "risk", lit((lapsed_count + 1) / (train_count + 2))
        )
    return scoring_df.select("lti_user_id", "upload_period", "lapsed", "risk")
