"""The end-to-end profile pipeline: from a JSON-lines dump through exported and stored tables to SQL query results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.plans.profiles.adhoc import register_tables
from devtide.plans.profiles.exports import register_export_tables, export_table
from devtide.plans.profiles.flatten import flatten_profiles
from devtide.plans.profiles.store import (
    ProfileStore,
    get_latest_valid_profiles,
    parse_crawl,
)
from devtide.sources.dumps import read_lines, restored_dump
from devtide.sources.scratch import materialize, new_folder

# The CSV files cannot distinguish the string 'null' from a null value.
OWNED_AND_AUTHORED_SQL = """
SELECT id,
       followings,
       nullif(location, 'null') AS location,
       coalesce(owned, 0) AS owned_repos,
       coalesce(authored, 0) AS authored_commits
FROM users
LEFT JOIN (SELECT owner_id AS id, count(*) AS owned FROM repos GROUP BY owner_id) USING (id)
LEFT JOIN (SELECT author_id AS id, count(*) AS authored FROM commits GROUP BY author_id) USING (id)
"""


def run_profile_flow(
    spark: SparkSession, dump_path: str, output_dir: str, statement: str
) -> DataFrame:
    """Overwrite the CSV export and store under `output_dir` with a dump's latest profiles, then query all three sources.

    The `route` column identifies each result row's source: 'dump', 'csv' or 'store'. Invalid lines go to the store's
    quarantine. If a run fails, the previous run's tables remain readable.
    """
    store = ProfileStore(f"{output_dir}/store")
    lines = read_lines(spark, dump_path)
    store.merge_lines(lines, replace=True)
    for name, df in store.tables(spark).items():
        export_table(df, f"{output_dir}/csv", name, linked=True)
    tables_by_source = {
        "dump": flatten_profiles(get_latest_valid_profiles(parse_crawl(lines))),
        "csv": register_export_tables(spark, f"{output_dir}/csv"),
        "store": store.tables(spark),
    }

    def query_source(source: str) -> DataFrame:
        register_tables(tables_by_source[source])
        return spark.sql(statement).select(F.lit(source).alias("route"), "*")

    return materialize(
        reduce(DataFrame.union, map(query_source, tables_by_source)), "answers"
    )


def profile_dump_to_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile pipeline on the dump, and count each user's owned repos and authored commits per source."""
    with restored_dump(spark, data_dir, "profile_lines", in_order=True) as dump_path:
        return run_profile_flow(
            spark, dump_path, new_folder(spark, "profile-flow"), OWNED_AND_AUTHORED_SQL
        )
