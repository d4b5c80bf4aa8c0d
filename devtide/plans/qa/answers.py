"""Answer statistics and top answerers per tag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.functions.dates import epoch_micros, millisecond_time
from devtide.operators.medians import with_median
from devtide.operators.ranking import top_per_group
from devtide.operators.skew_join import skew_join
from devtide.plans.qa.feeds import (
    explode_distinct_tags,
    get_latest_records,
    find_hot_question_keys,
    is_answer,
    is_question,
)
from devtide.sources.scratch import materialize
from devtide.sources.tables import read_table

ANSWERERS_PER_TAG = 5


def tag_answer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-tag question counts (total, answered, with an accepted answer) and the median time to first answer."""
    created = epoch_micros(millisecond_time(F.col("creation_date"))).alias("created")
    feed = read_table(spark, data_dir, "qa_posts")
    posts = get_latest_records(
        feed, "post_type_id", "parent_id", "accepted_answer_id", "tags", created
    )
    questions = posts.filter(is_question()).select(
        "id", "accepted_answer_id", "tags", "created"
    )
    answers = posts.filter(is_answer()).select(
        F.col("parent_id").alias("id"),
        F.col("id").alias("answer_id"),
        F.col("created").alias("answer_created"),
    )

    wait_micros = F.col("answer_created") - F.col("created")
    question_stats = (
        skew_join(answers, questions, "id", hot=find_hot_question_keys(feed))
        .groupBy("id")
        .agg(
            F.lit(True).alias("answered"),
            F.bool_or(F.col("answer_id") == F.col("accepted_answer_id")).alias(
                "accepted"
            ),
            (F.min(F.when(wait_micros >= 0, wait_micros)) / 1000).alias("wait_ms"),
        )
    )
    histogram = (
        explode_distinct_tags(questions.join(question_stats, "id", "left"))
        .groupBy("tag", "wait_ms")
        .agg(
            F.count("*").alias("questions"),
            F.count_if("answered").alias("answered"),
            F.count_if("accepted").alias("accepted"),
        )
    )
    histogram = materialize(histogram, "waits")
    totals = histogram.groupBy("tag").agg(
        *(F.sum(name).alias(name) for name in ("questions", "answered", "accepted"))
    )
    return with_median(
        totals, histogram, ["tag"], "wait_ms", "questions", "median_wait_ms"
    )


def tag_top_answerers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users per tag by total answer score, with their current name and location."""
    feed = read_table(spark, data_dir, "qa_posts")
    posts = get_latest_records(
        feed, "post_type_id", "parent_id", "owner_user_id", "score", "tags"
    )
    questions = posts.filter(is_question()).select(
        F.col("id").alias("parent_id"), "tags"
    )
    answers = posts.filter(is_answer() & F.col("owner_user_id").isNotNull()).select(
        "parent_id",
        F.col("owner_user_id").alias("user_id"),
        F.coalesce("score", F.lit(0)).alias("score"),
    )
    totals = (
        explode_distinct_tags(
            skew_join(answers, questions, "parent_id", hot=find_hot_question_keys(feed))
        )
        .groupBy("tag", "user_id")
        .agg(F.count("*").alias("answers"), F.sum("score").alias("total_score"))
    )
    top_answerers = top_per_group(
        totals,
        ["tag"],
        [F.desc("total_score"), F.desc("answers"), "user_id"],
        ANSWERERS_PER_TAG,
    )
    users = get_latest_records(
        read_table(spark, data_dir, "qa_users"), "display_name", "location"
    )
    return top_answerers.join(
        users.withColumnRenamed("id", "user_id"), "user_id", "left"
    ).select(
        "tag", "place", "user_id", "answers", "total_score", "display_name", "location"
    )
