"""Incrementally maintained user location history (SCD Type 2)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.operators.periods import validity_periods
from devtide.operators.ranking import latest_per_key
from devtide.operators.skew_join import find_hot_keys, skew_join
from devtide.schemas import INT, LONG, TEXT, UTC_TIME, build_struct
from devtide.sources.keyed_table import KeyedTable
from devtide.sources.scratch import Scratch, new_folder
from devtide.sources.tables import read_table

LOCATION_OBSERVATION = build_struct(
    user_id=LONG, record_ts=UTC_TIME, seq=LONG, location=TEXT
)
VALIDITY_PERIOD = build_struct(
    user_id=LONG,
    period_no=INT,
    location=TEXT,
    valid_from=UTC_TIME,
    valid_to=UTC_TIME,
    records=LONG,
)


@dataclass(frozen=True)
class LocationHistory:
    """Location validity periods per user. Observations are also stored, because a late arrival can split a period."""

    folder: str

    @property
    def periods(self) -> KeyedTable:
        """Validity periods: one row per user and run of consecutive observations with the same location."""
        return KeyedTable(
            f"{self.folder}/periods", VALIDITY_PERIOD, ("user_id", "period_no")
        )

    @property
    def sightings(self) -> KeyedTable:
        """Location observations, deduplicated to the latest arrival per user and timestamp."""
        return KeyedTable(
            f"{self.folder}/sightings", LOCATION_OBSERVATION, ("user_id", "record_ts")
        )

    def merge(self, users: DataFrame, load: int) -> None:
        """Merge a batch of user records as load number `load`, rebuilding periods only for the affected users.

        Load numbers must increase. Rerunning a load completes it if it was interrupted and is otherwise a no-op.
        """
        spark = users.sparkSession
        incoming = users.select(
            F.col("id").alias("user_id"), "record_ts", "seq", "location"
        )
        affected_ids = incoming.select("user_id")
        hot_keys = find_hot_keys(affected_ids) or None

        def read_affected_rows(table: KeyedTable) -> DataFrame:
            return skew_join(
                table.read(spark, before=load),
                affected_ids.distinct(),
                "user_id",
                how="left_semi",
                hot=hot_keys,
            )

        existing = read_affected_rows(self.sightings)
        combined = incoming.withColumn("is_new", F.lit(True)).unionByName(
            existing.withColumn("is_new", F.lit(False))
        )

        with Scratch(spark, "history-load") as scratch:
            observations = scratch.save(
                latest_per_key(combined, self.sightings.keys, "seq")
            )
            self.sightings.upsert(observations.filter("is_new"), load)
            rebuilt_periods = validity_periods(
                observations, "user_id", "record_ts", "location"
            )
            self.periods.replace(
                read_affected_rows(self.periods), rebuilt_periods, load
            )


def user_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's location history by merging the feed in two loads, split at the approximate median `seq`."""
    users = read_table(spark, data_dir, "qa_users")
    median_seq = users.agg(F.percentile_approx("seq", 0.5)).first()[0]
    history = LocationHistory(new_folder(spark, "location-history"))
    history.merge(users.filter(F.col("seq") <= median_seq), load=0)
    history.merge(users.filter(F.col("seq") > median_seq), load=1)
    return history.periods.read(spark)
