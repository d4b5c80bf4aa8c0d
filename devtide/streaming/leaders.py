"""Compact, continuously updated views of the most frequent tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devtide.operators.heavy_hitters import prune_counts
from devtide.operators.ranking import top_per_group
from devtide.plans.qa.joins import explode_tags
from devtide.plans.qa.messages import decode_joined
from devtide.schemas import INT, LONG, TEXT, build_struct
from devtide.sources.keyed_table import KeyedTable
from devtide.sources.scratch import Scratch
from devtide.sources.topics import JOINED_TOPIC, open_archived_topic
from devtide.streaming.counts import TAG_COUNT, run_count_on_archive
from devtide.streaming.runner import StreamRun, run_to_table

TAGS_PER_LOCATION = 3

# A (location, tag) pair is reported once its count is guaranteed to be at least 1/N of all occurrences.
HEAVY_HITTER_ONE_IN = 1000
# Using 2N counters bounds the undercount to half of the reporting threshold.
HEAVY_HITTER_COUNTERS = 2 * HEAVY_HITTER_ONE_IN

_PAIR_KEYS = ("user_location", "tag")


def top_tags_table(folder: str) -> KeyedTable:
    """Return the serving table of top tags per location."""
    schema = build_struct(user_location=TEXT, place=INT, tag=TEXT, tag_count=LONG)
    return KeyedTable(folder, schema, ("user_location", "place"))


def keep_top_tags(
    tag_changelog: DataFrame, folder: str, run: StreamRun
) -> StreamingQuery:
    """Start a query that upserts the top three tags for each location updated in the tag count changelog.

    Counts only increase, so ranking the previous top tags with the updated counts is enough; no other state is needed.
    """
    table = top_tags_table(folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = (
            TAG_COUNT.latest(batch_df)
            .dropna(subset="user_location")
            .select(*_PAIR_KEYS, "tag_count")
        )
        existing = table.read(batch_df.sparkSession, before=batch_id)
        candidates = updates.unionByName(
            existing.drop("place").join(updates, "user_location", "left_semi")
        )
        totals = candidates.groupBy(*_PAIR_KEYS).agg(
            F.max("tag_count").alias("tag_count")
        )
        top_tags = top_per_group(
            totals, ["user_location"], [F.desc("tag_count"), "tag"], TAGS_PER_LOCATION
        )
        table.upsert(top_tags, batch_id)

    return run.for_each_batch(tag_changelog, upsert_batch)


def stream_top_tags_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tag count job, consume its changelog, and return the top three tags per location."""
    changelog = run_count_on_archive(spark, data_dir, TAG_COUNT).subscribe(
        spark, TAG_COUNT.topic
    )
    return run_to_table(changelog, keep_top_tags, top_tags_table)


def tag_summary_table(folder: str) -> KeyedTable:
    """Return the bounded summary table of (location, tag) counts. The single null-tag row holds the exact total."""
    return KeyedTable(
        folder,
        build_struct(user_location=TEXT, tag=TEXT, tag_count=LONG),
        _PAIR_KEYS,
        snapshot_every=1,
    )


def keep_tag_summary(
    joined_messages: DataFrame,
    folder: str,
    run: StreamRun,
    counters: int = HEAVY_HITTER_COUNTERS,
) -> StreamingQuery:
    """Start a query that merges each micro-batch's exact pair counts into a summary of at most `counters` pairs."""
    table = tag_summary_table(folder)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        existing = table.read(spark, before=batch_id)
        batch_counts = batch_df.groupingSets([_PAIR_KEYS, []], *_PAIR_KEYS).agg(
            F.count("*").alias("tag_count")
        )
        counts = (
            batch_counts.unionByName(existing)
            .groupBy(*_PAIR_KEYS)
            .agg(F.sum("tag_count").alias("tag_count"))
        )
        with Scratch(spark, "pair-counts") as scratch:
            counts = scratch.save(counts)
            pruned = prune_counts(
                counts.dropna(subset="tag"), _PAIR_KEYS, "tag_count", counters
            )
            table.replace(
                existing,
                pruned.unionByName(counts.filter(F.col("tag").isNull())),
                batch_id,
            )

    return run.for_each_batch(
        explode_tags(decode_joined(joined_messages)).select(*_PAIR_KEYS), merge_batch
    )


def find_heavy_hitters(
    summary: DataFrame, one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return the pairs guaranteed to account for at least 1/`one_in` of all occurrences, adding `total_count`."""
    total = summary.filter(F.col("tag").isNull()).agg(F.sum("tag_count")).scalar()
    pairs = summary.dropna(subset="tag").withColumn("total_count", total)
    return pairs.filter(F.col("tag_count") * one_in >= F.col("total_count"))


def stream_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter (location, tag) pairs in the joined topic, tracked with bounded state."""
    joined = open_archived_topic(data_dir, JOINED_TOPIC).subscribe(spark)
    return find_heavy_hitters(run_to_table(joined, keep_tag_summary, tag_summary_table))
