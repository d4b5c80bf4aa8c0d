"""Interval join of users to their questions, and aggregations over that join.

The join and the aggregations are plain DataFrame functions shared with the streaming jobs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.functions.dates import epoch_micros, month_start, micros_to_seconds
from devtide.functions.sketches import distinct_sketch
from devtide.functions.text import tag_occurrences
from devtide.operators.asof_join import asof_join
from devtide.operators.grid_salting import plan_batch_salting
from devtide.operators.interval_counts import count_interval_pairs
from devtide.operators.interval_join import Side, interval_join
from devtide.plans.qa.feeds import get_latest_records, is_question
from devtide.schemas import JOINED
from devtide.sources.tables import read_table

JOIN_WINDOW = timedelta(days=7)


def build_user_side(users: DataFrame) -> Side:
    """Build the user side of the join, renaming columns to match the join output."""
    renamed = users.select(
        F.col("seq").alias("user_seq"),
        F.col("record_ts").alias("user_ts"),
        F.col("id").alias("user_id"),
        F.col("reputation").alias("user_reputation"),
        F.col("last_access_date").alias("user_last_access_date"),
        F.col("location").alias("user_location"),
    )
    return Side(renamed, "user_id", "user_ts")


def build_question_side(questions: DataFrame) -> Side:
    """Build the question side of the join, renaming columns to match the join output."""
    renamed = questions.select(
        F.col("seq").alias("question_seq"),
        F.col("record_ts").alias("question_ts"),
        F.col("id").alias("question_id"),
        "owner_user_id",
        "post_type_id",
        F.col("creation_date").alias("question_creation_date"),
        F.col("view_count").alias("question_view_count"),
        F.col("tags").alias("question_tags"),
    )
    return Side(renamed, "owner_user_id", "question_ts")


def explode_tags(joined: DataFrame) -> DataFrame:
    """Explode `question_tags` into a `tag` column, with one row per tag occurrence."""
    return joined.withColumn("tag", F.explode(tag_occurrences(F.col("question_tags"))))


def count_by_location(joined: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count joined records per user location. The null location is kept as a group with a count of 0."""
    row_weight = F.when(F.col("user_location").isNotNull(), weight).otherwise(0)
    return joined.groupBy("user_location").agg(
        F.sum(row_weight).alias("location_count")
    )


def count_by_location_and_tag(joined: DataFrame) -> DataFrame:
    """Count tag occurrences per user location, including the null location."""
    return (
        explode_tags(joined)
        .groupBy("user_location", "tag")
        .agg(F.count("*").alias("tag_count"))
    )


def _read_join_sides(spark: SparkSession, data_dir: str) -> tuple[Side, Side]:
    questions = read_table(spark, data_dir, "qa_posts").filter(is_question())
    return build_user_side(
        read_table(spark, data_dir, "qa_users")
    ), build_question_side(questions)


def _build_weighted_tag_pairs(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> DataFrame:
    """Return tag occurrences weighted by pair count. Tags are exploded before the join: per question, not per pair."""
    users, questions = _read_join_sides(spark, data_dir)
    return count_interval_pairs(
        users,
        questions.with_rows(explode_tags(questions.rows)),
        JOIN_WINDOW,
        group_cols,
    )


def user_question_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user record to all of that user's questions sent within seven days of it."""
    users, questions = _read_join_sides(spark, data_dir)
    salting = plan_batch_salting(
        users.rows.select(users.key), questions.rows.select(questions.key)
    )
    return interval_join(users, questions, JOIN_WINDOW, salting).select(
        "user_seq", "question_seq", *JOINED.names
    )


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records of the seven-day join per user location."""
    users, questions = _read_join_sides(spark, data_dir)
    return count_by_location(
        count_interval_pairs(users, questions, JOIN_WINDOW, ["user_location"]),
        F.col("pairs"),
    )


def tag_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag occurrences per user location over the seven-day join."""
    occurrences = _build_weighted_tag_pairs(spark, data_dir, "user_location", "tag")
    return occurrences.groupBy("user_location", "tag").agg(
        F.sum("pairs").alias("tag_count")
    )


def approx_askers_by_location_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count and approximate distinct user count per location and tag."""
    return (
        _build_weighted_tag_pairs(spark, data_dir, "user_location", "tag", "user_id")
        .groupBy("user_location", "tag")
        .agg(
            F.sum("pairs").alias("tag_count"),
            F.hll_sketch_estimate(distinct_sketch(F.col("user_id"))).alias("askers"),
        )
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly coverage of the seven-day join: unmatched questions by reason, and fan-out of matched ones."""
    users, questions = _read_join_sides(spark, data_dir)
    question_counts = questions.rows.groupBy("owner_user_id", "question_ts").agg(
        F.count("*").alias("copies")
    )
    pairs = count_interval_pairs(
        users, questions, JOIN_WINDOW, ["owner_user_id", "question_ts"]
    )
    pair_counts = pairs.groupBy("owner_user_id", "question_ts").agg(
        F.sum("pairs").alias("pairs")
    )
    fan_out = F.coalesce(F.expr("pairs div copies"), F.lit(0))

    # Pre-aggregate by owner and month before the user lookup, so hot owners do not skew that join.
    by_owner = (
        question_counts.join(pair_counts, ["owner_user_id", "question_ts"], "left")
        .groupBy(
            "owner_user_id",
            month_start(F.col("question_ts")).alias("month_start"),
            (fan_out > 0).alias("met"),
        )
        .agg(
            F.sum("copies").alias("question_rows"),
            F.sum(fan_out * F.col("copies")).alias("pairs"),
            F.max(fan_out).alias("max_partners"),
        )
    )
    known_user_ids = users.rows.select("user_id").distinct()
    outcome = (
        F.when(F.col("owner_user_id").isNull(), "no_owner")
        .when(F.col("user_id").isNull(), "unknown_user")
        .when(~F.col("met"), "outside_window")
        .otherwise("matched")
    )
    return (
        by_owner.join(
            known_user_ids, F.col("owner_user_id") == F.col("user_id"), "left"
        )
        .groupBy("month_start", outcome.alias("outcome"))
        .agg(
            F.sum("question_rows").alias("question_rows"),
            F.sum("pairs").alias("pairs"),
            F.max("max_partners").alias("max_partners"),
        )
    )


def active_users_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct total and active users per current location. Active users have a match in the seven-day join."""
    users, questions = _read_join_sides(spark, data_dir)
    active_user_ids = (
        count_interval_pairs(users, questions, JOIN_WINDOW, ["user_id"])
        .select("user_id")
        .distinct()
    )
    latest_users = get_latest_records(
        read_table(spark, data_dir, "qa_users"), "location", "reputation"
    )
    is_active = F.col("user_id").isNotNull()
    return (
        latest_users.join(active_user_ids, F.col("id") == F.col("user_id"), "left")
        .groupBy("location")
        .agg(
            F.count("*").alias("users"),
            F.count_if(is_active).alias("active_users"),
            (F.count_if(is_active) / F.count("*")).alias("active_share"),
            F.avg(F.when(is_active, F.col("reputation"))).alias("mean_reputation"),
        )
    )


def question_location_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per question record, with the owner's location and reputation as of the time it was sent."""
    users, questions = _read_join_sides(spark, data_dir)
    owners = users.carrying("user_seq", "user_location", "user_reputation")
    matched = asof_join(
        questions.carrying("question_seq", "question_id"),
        owners,
        tie_break="user_seq",
        name="owner",
    )
    age_micros = epoch_micros(F.col("question_ts")) - epoch_micros(
        F.col("owner.user_ts")
    )
    return matched.select(
        "question_seq",
        "question_id",
        "owner_user_id",
        "owner.user_seq",
        F.col("owner.user_location").alias("location"),
        F.col("owner.user_reputation").alias("reputation"),
        micros_to_seconds(age_micros).alias("age_seconds"),
    )
