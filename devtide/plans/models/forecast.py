"""Forecast monthly question volume per tag."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.functions.dates import month_from_number, month_number
from devtide.plans.qa.feeds import explode_distinct_tags, get_first_question_versions
from devtide.sources.scratch import materialize
from devtide.sources.tables import read_table

FORECAST_HORIZON_MONTHS = 3
# Exponential decay factor: each month's regression weight relative to the following month's.
MONTHLY_DECAY = 0.85
# Question count at which a tag's fitted slope is shrunk by half; trends of rare tags are mostly noise.
HALF_TREND_QUESTIONS = 100


def tag_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual question counts per tag for the feed's last three months, fitting on earlier months.

    The model is a weighted least-squares line per tag. All tags share the same time axis, so level and slope are fixed
    weighted sums of the monthly counts, and a single aggregation fits every tag.
    """
    posts = read_table(spark, data_dir, "qa_posts")
    questions = get_first_question_versions(
        posts, "tags", month_number(F.col("record_ts")).alias("month")
    )
    questions = materialize(questions.drop("id"), "question-months")
    first_month, last_month = (
        questions.agg(F.min("month"), F.max("month")).fillna(0).first()
    )
    cutoff = last_month - FORECAST_HORIZON_MONTHS + 1
    level_weights, slope_weights, mean_offset = _compute_regression_weights(
        max(cutoff - first_month, 1)
    )

    def weighted_sum(weights: list[float]) -> Column:
        return F.sum(F.get(F.lit(weights), F.col("month") - first_month))

    fitted = (
        explode_distinct_tags(questions)
        .groupBy("tag")
        .agg(
            F.count_if(F.col("month") < cutoff).alias("history_questions"),
            weighted_sum(level_weights).alias("level"),
            weighted_sum(slope_weights).alias("slope"),
            F.array(
                *(
                    F.count_if(F.col("month") == cutoff + step)
                    for step in range(FORECAST_HORIZON_MONTHS)
                )
            ).alias("actuals"),
        )
        .filter(F.col("history_questions") > 0)
    )
    forecast_month = cutoff + F.col("ahead")
    shrinkage_factor = F.col("history_questions") / (
        F.col("history_questions") + HALF_TREND_QUESTIONS
    )
    prediction = F.col("level") + shrinkage_factor * F.col("slope") * (
        forecast_month - first_month - mean_offset
    )
    return fitted.select("*", F.posexplode("actuals").alias("ahead", "actual")).select(
        "tag",
        month_from_number(forecast_month).alias("month_start"),
        "history_questions",
        "actual",
        F.greatest(prediction, F.lit(0.0)).alias("forecast"),
    )


def _compute_regression_weights(
    num_months: int,
) -> tuple[list[float], list[float], float]:
    """Return per-month level and slope weights, and the weighted mean month offset at which the level is estimated."""
    month_offsets = np.arange(num_months)
    weights = MONTHLY_DECAY ** month_offsets[::-1]
    weights /= weights.sum()
    mean_offset = float(weights @ month_offsets)
    variance = float(weights @ (month_offsets - mean_offset) ** 2) or 1.0
    return (
        weights.tolist(),
        (weights * (month_offsets - mean_offset) / variance).tolist(),
        mean_offset,
    )
