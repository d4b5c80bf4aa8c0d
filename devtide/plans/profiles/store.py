"""Storage for the users, repos and commits tables, with upserts from newer crawls."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.operators.ranking import latest_per_key
from devtide.operators.skew_join import skew_join
from devtide.plans.profiles.crawl import get_latest_profiles
from devtide.plans.profiles.flatten import FLAT_USER, flatten_profiles
from devtide.schemas import (
    COMMIT,
    INT,
    LONG,
    PROFILE,
    REPO,
    get_field_types,
    build_struct,
)
from devtide.sources.dumps import read_archived_lines, is_ok, parse_profiles, read_lines
from devtide.sources.files import (
    base_name,
    is_committed,
    list_paths_with_prefix,
    write_committed,
)
from devtide.sources.scratch import Scratch, new_folder
from devtide.sources.tables import read_table

_SCHEMAS = {
    "users": FLAT_USER,
    "repos": build_struct(user_id=LONG, pos=INT, **get_field_types(REPO)),
    "commits": build_struct(user_id=LONG, pos=INT, **get_field_types(COMMIT)),
}
# The column of each table that holds the profile's id.
_USER_KEY_COLUMNS = {"users": "id", "repos": "user_id", "commits": "user_id"}
# Change log of the ids a generation inserted or replaced. It is written last, so it also acts as the commit marker.
_CHANGES = "changes"
_GENERATION_PREFIX = "generation-"
# Marks a generation as incremental rather than a full snapshot.
_PARTIAL_SUFFIX = ".partial"


def parse_crawl(lines: DataFrame) -> DataFrame:
    """Parse crawl lines into profiles, adding a rejection `reason` that is null for valid rows."""
    reason = F.when(~is_ok(), "malformed").when(F.col("id").isNull(), "no id")
    return parse_profiles(lines).withColumn("reason", reason)


def get_latest_valid_profiles(crawl: DataFrame) -> DataFrame:
    """Return the latest valid record for each profile in a parsed crawl."""
    valid_profiles = crawl.filter(F.col("reason").isNull()).select(
        "split", "place", *PROFILE.names
    )
    return latest_per_key(valid_profiles, ["id"], F.struct("split", "place")).select(
        *PROFILE.names
    )


@dataclass(frozen=True)
class ProfileStore:
    """A merge-on-read store of three Parquet tables that are updated together atomically.

    A merge writes only the upserted profiles as a new numbered generation, and readers take each profile from the
    latest committed generation that contains it. An interrupted merge is therefore never visible and is safe to retry.
    Every `snapshot_every` merges, a full snapshot is written instead, and readers skip all older generations.
    """

    folder: str
    snapshot_every: int = 10

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the current users, repos and commits tables, keyed by table name."""
        generations = self._require_live(spark)

        def read_current_rows(name: str, index: int) -> DataFrame:
            df = spark.read.schema(_SCHEMAS[name]).parquet(
                f"{generations[index]}/{name}"
            )
            if not index:
                return df
            change_paths = (
                f"{newer_generation}/{_CHANGES}"
                for newer_generation in generations[:index]
            )
            return _exclude_ids(
                df,
                _USER_KEY_COLUMNS[name],
                spark.read.schema(build_struct(id=LONG)).parquet(*change_paths),
            )

        indices = range(len(generations))
        return {
            name: reduce(
                DataFrame.union, (read_current_rows(name, index) for index in indices)
            )
            for name in _SCHEMAS
        }

    def changes(self, spark: SparkSession) -> DataFrame:
        """Return `id` and `outcome` ('inserted' or 'replaced') for each profile in the last merge."""
        return spark.read.parquet(f"{self._require_live(spark)[0]}/{_CHANGES}")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Return `source`, `line` and `reason` for the lines quarantined by the last merge, if it read a dump."""
        return spark.read.parquet(f"{self._require_live(spark)[0]}/quarantine")

    def merge_loaded(self, profiles: DataFrame) -> None:
        """Upsert an already parsed crawl, using the record with the highest `line_no` for each profile."""
        latest_profiles = get_latest_profiles(profiles, *PROFILE.names).drop(
            "profile_id"
        )
        self._merge(latest_profiles, self._next_generation(profiles.sparkSession))

    def merge_dump(self, spark: SparkSession, dump: str) -> None:
        """Upsert a JSON-lines crawl. A profile's last valid line replaces its user row and all its child rows."""
        self.merge_lines(read_lines(spark, dump))

    def merge_lines(self, lines: DataFrame, replace: bool = False) -> None:
        """Upsert the lines of a dump, as in `merge_dump`. If `replace`, discard all profiles from earlier crawls."""
        generation = self._next_generation(lines.sparkSession, replace)
        is_invalid = F.col("reason").isNotNull()
        with Scratch(lines.sparkSession, "parsed-crawl") as scratch:
            crawl = scratch.save(
                parse_crawl(lines).withColumn("line", F.when(is_invalid, F.col("line")))
            )
            write_committed(
                crawl.filter(is_invalid).select("source", "line", "reason"),
                f"{generation}/quarantine",
            )
            self._merge(get_latest_valid_profiles(crawl), generation, replace)

    def _merge(
        self, profiles: DataFrame, generation: str, replace: bool = False
    ) -> None:
        spark = profiles.sparkSession
        with Scratch(spark, "crawl") as scratch:
            profiles = scratch.save(profiles)
            ids = profiles.select("id")
            is_full_load = replace or not self._live(spark)
            existing_tables = (
                flatten_profiles(profiles.limit(0), numbered=True)
                if is_full_load
                else self.tables(spark)
            )
            for name, df in flatten_profiles(profiles, numbered=True).items():
                if not generation.endswith(_PARTIAL_SUFFIX):
                    df = df.unionByName(
                        _exclude_ids(
                            existing_tables[name], _USER_KEY_COLUMNS[name], ids
                        )
                    )
                write_committed(df, f"{generation}/{name}")
            existing_ids = existing_tables["users"].select(
                "id", F.lit("replaced").alias("outcome")
            )
            write_committed(
                ids.join(existing_ids, "id", "left").fillna({"outcome": "inserted"}),
                f"{generation}/{_CHANGES}",
            )

    def _newest_first(self, spark: SparkSession) -> Iterator[str]:
        return list_paths_with_prefix(spark, f"{self.folder}/{_GENERATION_PREFIX}")

    def _next_generation(self, spark: SparkSession, replace: bool = False) -> str:
        latest = next(self._newest_first(spark), None)
        number = (
            int(
                base_name(latest)
                .removeprefix(_GENERATION_PREFIX)
                .removesuffix(_PARTIAL_SUFFIX)
            )
            + 1
            if latest
            else 1
        )
        is_incremental = (
            not replace and 0 < len(self._live(spark)) < self.snapshot_every
        )
        return f"{self.folder}/{_GENERATION_PREFIX}{number:06d}{_PARTIAL_SUFFIX if is_incremental else ''}"

    def _live(self, spark: SparkSession) -> list[str]:
        """Return the committed generations, from the newest back to and including the latest snapshot."""
        generations = []
        for generation in self._newest_first(spark):
            if is_committed(spark, f"{generation}/{_CHANGES}"):
                generations.append(generation)
                if not generation.endswith(_PARTIAL_SUFFIX):
                    break
        return generations

    def _require_live(self, spark: SparkSession) -> list[str]:
        generations = self._live(spark)
        if not generations:
            raise FileNotFoundError(f"No crawl has been merged into {self.folder}.")
        return generations


def _exclude_ids(df: DataFrame, join_key: str, ids: DataFrame) -> DataFrame:
    return skew_join(df, ids.toDF(join_key), join_key, how="left_anti")


def profile_recrawl_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the loaded crawl, upsert the newer crawl into it, and return each stored user with its merge outcome."""
    store = ProfileStore(new_folder(spark, "profile-store"))
    store.merge_loaded(read_table(spark, data_dir, "dev_profiles"))
    store.merge_lines(read_archived_lines(spark, data_dir, "profile_lines"))

    tables = store.tables(spark)
    return (
        tables["users"]
        .select("id", "login", "location", "followers", "updated_at")
        .join(
            tables["repos"].groupBy("user_id").count().toDF("id", "repo_rows"),
            "id",
            "left",
        )
        .join(
            tables["commits"].groupBy("user_id").count().toDF("id", "commit_rows"),
            "id",
            "left",
        )
        .join(store.changes(spark), "id", "left")
        .fillna({"repo_rows": 0, "commit_rows": 0, "outcome": "kept"})
    )
