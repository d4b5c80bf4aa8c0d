"""A table of question threads, updated incrementally as answers and edits arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devtide.operators.ranking import latest_per_key
from devtide.operators.skew_join import find_hot_keys, skew_join
from devtide.plans.qa.feeds import is_answer, is_question
from devtide.schemas import (
    ARRIVAL,
    BOOL,
    LONG,
    POST,
    TEXT,
    UTC_TIME,
    get_field_types,
    select_fields,
    build_struct,
)
from devtide.sources.keyed_table import KeyedTable
from devtide.sources.scratch import Scratch
from devtide.sources.tables import stream_table
from devtide.streaming.runner import StreamRun, run_to_table

_THREAD = build_struct(
    question_id=LONG,
    tags=TEXT,
    answers=LONG,
    answerers=LONG,
    answer_score=LONG,
    best_answer_id=LONG,
    accepted=BOOL,
    last_ts=UTC_TIME,
)
_POST_FIELDS = select_fields(
    POST, "id", "post_type_id", "accepted_answer_id", "score", "owner_user_id", "tags"
)
_THREAD_POST = build_struct(
    **get_field_types(ARRIVAL), **get_field_types(_POST_FIELDS), question_id=LONG
)


def threads_table(folder: str) -> KeyedTable:
    """Return the table of questions and their aggregated answer statistics."""
    return KeyedTable(f"{folder}/threads", _THREAD, ("question_id",))


def keep_threads(posts: DataFrame, folder: str, run: StreamRun) -> StreamingQuery:
    """Start a query that updates the threads affected by each micro-batch, using the latest version of each post.

    An edit can move an answer or change a post's type, so totals cannot simply be incremented. Affected threads are
    recomputed from a separate table of current posts, which also buffers answers that arrive before their question.
    """
    posts_table = KeyedTable(f"{folder}/posts", _THREAD_POST, ("id",))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with Scratch(spark, "threads") as scratch:
            existing = posts_table.read(spark, before=batch_id).join(
                batch_df.select("id").distinct(), "id", "left_semi"
            )
            versions = scratch.save(existing.unionByName(batch_df))
            posts_table.upsert(
                latest_per_key(versions, ["id"], F.struct("record_ts", "seq")), batch_id
            )
            affected_ids = versions.select("question_id").dropna().distinct()
            all_posts = posts_table.read(spark).dropna(subset="question_id")
            hot_keys = find_hot_keys(all_posts.select("question_id"))
            thread_posts = scratch.save(
                skew_join(
                    all_posts,
                    affected_ids,
                    "question_id",
                    how="left_semi",
                    hot=hot_keys,
                )
            )
            threads_table(folder).replace(
                affected_ids, _summarise_threads(thread_posts), batch_id
            )

    question_id = F.when(is_question(), F.col("id")).when(
        is_answer(), F.col("parent_id")
    )
    return run.for_each_batch(
        posts.withColumn("question_id", question_id).select(*_THREAD_POST.names),
        merge_batch,
    )


def _summarise_threads(thread_posts: DataFrame) -> DataFrame:
    questions = thread_posts.filter(is_question())
    answers = thread_posts.filter(is_answer()).fillna({"score": 0})
    answer_stats = answers.groupBy("question_id").agg(
        F.count("*").alias("answers"),
        F.count_distinct("owner_user_id").alias("answerers"),
        F.sum("score").alias("answer_score"),
        F.max_by("id", F.struct("score", F.bitwise_not("id"))).alias("best_answer_id"),
        F.max("record_ts").alias("answered_ts"),
    )
    answer_keys = answers.select(
        "question_id",
        F.col("id").alias("accepted_answer_id"),
        F.lit(True).alias("accepted"),
    )
    return (
        questions.join(answer_keys, ["question_id", "accepted_answer_id"], "left")
        .join(answer_stats, "question_id", "left")
        .fillna({"answers": 0, "answerers": 0, "answer_score": 0, "accepted": False})
        .withColumn("last_ts", F.greatest("record_ts", "answered_ts"))
        .select(*_THREAD.names)
    )


def stream_question_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full post feed and return each question's answer and answerer counts, total score and best answer."""
    return run_to_table(
        stream_table(spark, data_dir, "qa_posts"), keep_threads, threads_table
    )
