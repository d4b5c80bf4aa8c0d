"""End-to-end Q&A pipelines, each with a single folder for all its topics and checkpoints.

The join uses append mode and the counts use update mode. One query cannot do both, so an intermediate topic links them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from devtide.plans.qa.feeds import is_question
from devtide.sources.dumps import restored_dump
from devtide.sources.scratch import new_folder
from devtide.sources.tables import read_table, stream_table
from devtide.sources.topics import (
    JOINED_TOPIC,
    QUESTIONS_TOPIC,
    USERS_TOPIC,
    FolderTopics,
    Topic,
)
from devtide.streaming.counts import TAG_COUNT, read_current_totals, start_counts
from devtide.streaming.intake import publish_posts, publish_users
from devtide.streaming.join import Feed, JoinTiming, join_feeds, join_topics
from devtide.streaming.runner import StreamRun, start_all


@dataclass(frozen=True)
class Flow:
    """A pipeline rooted at a folder. Rerunning it resumes every stage; a new folder starts with empty state."""

    folder: str

    @property
    def users(self) -> Topic:
        """The user topic."""
        return Topic(FolderTopics(f"{self.folder}/topics/users"), USERS_TOPIC)

    @property
    def questions(self) -> Topic:
        """The question topic, whose store also holds the other posts."""
        return Topic(FolderTopics(f"{self.folder}/topics/posts"), QUESTIONS_TOPIC)

    @property
    def joined(self) -> Topic:
        """The joined topic."""
        return Topic(FolderTopics(f"{self.folder}/topics/joined"), JOINED_TOPIC)

    @property
    def counts(self) -> FolderTopics:
        """The store for both count topics."""
        return FolderTopics(f"{self.folder}/topics/counts")

    def run_dumps(
        self,
        spark: SparkSession,
        post_dump: str,
        user_dump: str,
        interval: str | None = None,
        timing: JoinTiming = JoinTiming(),
    ) -> None:
        """Publish both XML dumps, join users and questions by ingestion time, and maintain both counts."""
        StreamRun(f"{self.folder}/checkpoints", interval).in_stages(
            lambda run: start_all(
                lambda: publish_posts(
                    spark, post_dump, self.questions.store, run.part("posts")
                ),
                lambda: publish_users(spark, user_dump, self.users, run.part("users")),
            ),
            lambda run: [
                join_topics(
                    spark,
                    self.users,
                    self.questions,
                    self.joined,
                    run.part("join"),
                    timing,
                )
            ],
            lambda run: start_counts(
                spark, self.joined, self.counts, run.part("counts")
            ),
        )

    def backfill(
        self,
        users: Feed,
        posts: Feed,
        interval: str | None = None,
        timing: JoinTiming = JoinTiming(),
    ) -> None:
        """Backfill the joined topic and both counts from the start of the typed feeds, writing only to this folder."""
        spark = users.stream.sparkSession
        questions = Feed(
            posts.stream.filter(is_question()), posts.backlog.filter(is_question())
        )
        StreamRun(f"{self.folder}/checkpoints", interval).in_stages(
            lambda run: [
                join_feeds(users, questions, self.joined, run.part("join"), timing)
            ],
            lambda run: start_counts(
                spark, self.joined, self.counts, run.part("counts")
            ),
        )


def open_table_feeds(spark: SparkSession, data_dir: str) -> tuple[Feed, Feed]:
    """Return the user and post feeds for a data folder."""

    def open_feed(table_name: str) -> Feed:
        return Feed(
            stream_table(spark, data_dir, table_name),
            read_table(spark, data_dir, table_name),
        )

    return open_feed("qa_users"), open_feed("qa_posts")


def backfill_totals(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Backfill the join and both counts from the feeds in `data_dir` into a new folder, and return the totals."""
    flow = Flow(output_dir)
    flow.backfill(*open_table_feeds(spark, data_dir))
    return read_current_totals(spark, flow.counts)


def qa_dumps_to_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the two XML dumps and return the final tag counts per location."""
    flow = Flow(new_folder(spark, "dump-flow"))
    with restored_dump(spark, data_dir, "post_lines") as posts, restored_dump(
        spark, data_dir, "user_lines"
    ) as users:
        flow.run_dumps(spark, posts, users)
    return TAG_COUNT.current(spark, flow.counts).select(
        "user_location", "tag", "tag_count"
    )
