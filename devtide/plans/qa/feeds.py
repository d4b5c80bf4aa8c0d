"""The post and user feeds, deduplicated to one row per post or user.

A feed repeats a record whenever it is edited or redelivered, so most reports start from a single version of each.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devtide.functions.text import tag_set
from devtide.operators.ranking import earliest_per_key, latest_per_key
from devtide.operators.skew_join import HotKeys, find_hot_keys
from devtide.schemas import ANSWER_TYPE, QUESTION_TYPE


def is_question() -> Column:
    """Return whether a post is a question."""
    return F.col("post_type_id") == QUESTION_TYPE


def is_answer() -> Column:
    """Return whether a post is an answer."""
    return F.col("post_type_id") == ANSWER_TYPE


def get_latest_records(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `id` and `columns` from the latest version of each post or user, by arrival order."""
    return latest_per_key(feed.filter(F.col("id").isNotNull()), ["id"], "seq", columns)


def get_latest_questions(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `id` and `columns` from the latest version of each post, where that version is a question."""
    return (
        get_latest_records(posts, "post_type_id", *columns)
        .filter(is_question())
        .drop("post_type_id")
    )


def get_first_question_versions(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `id` and `columns` from the first version of each post, where that version is a question."""
    first_versions = earliest_per_key(posts, ["id"], "seq", ["post_type_id", *columns])
    return first_versions.filter(is_question()).drop("post_type_id")


def explode_distinct_tags(questions: DataFrame) -> DataFrame:
    """Return one row per distinct tag of each question, with `tag` in place of `tags`."""
    return questions.withColumn("tag", F.explode(tag_set(F.col("tags")))).drop("tags")


def find_hot_question_keys(posts: DataFrame) -> HotKeys:
    """Find the hot keys for joining answers to their questions."""
    return find_hot_keys(posts.select("parent_id").dropna())
