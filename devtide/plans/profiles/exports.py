"""CSV export of profile dumps, and external tables over the exported files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.plans.profiles.flatten import (
    FLAT_USER,
    flatten_profiles,
    flatten_users,
    override_location,
)
from devtide.schemas import (
    COMMIT,
    LONG,
    REPO,
    get_field_types,
    build_struct,
    rename_fields,
)
from devtide.sources.csv_files import (
    register_external_table,
    read_csv,
    render_text,
    write_csv,
)
from devtide.sources.dumps import is_ok, parse_profiles, read_lines, restored_dump
from devtide.sources.files import replace_output
from devtide.sources.scratch import Scratch, new_folder
from devtide.sources.tables import read_table

EXPORT_SCHEMAS = {"users": FLAT_USER, "repos": REPO, "commits": COMMIT}
# A linked export appends the parent profile's id to each repository and commit row as a foreign key.
LINKED_EXPORT_SCHEMAS = EXPORT_SCHEMAS | {
    name: build_struct(**get_field_types(EXPORT_SCHEMAS[name]), user_id=LONG)
    for name in ("repos", "commits")
}
# FOLLOWING is an SQL keyword, so the column is aliased in tables registered for SQL.
SQL_COLUMN_ALIASES = {"following": "followings"}

# Header words that are not simply capitalised.
_HEADER_WORD_OVERRIDES = {"id": "ID", "hirable": "Hireable"}


def header_name(column: str) -> str:
    """Convert a column name to its CSV header, e.g. repo_owner_id to RepoOwnerID."""
    return "".join(
        _HEADER_WORD_OVERRIDES.get(word, word.capitalize())
        for word in column.split("_")
    )


def export_table(
    df: DataFrame, export_dir: str, name: str, linked: bool = False
) -> None:
    """Overwrite one of the three CSV tables under `export_dir`."""
    write_csv(
        df.select(*(LINKED_EXPORT_SCHEMAS if linked else EXPORT_SCHEMAS)[name].names),
        f"{export_dir}/{name}",
        header_name,
    )


def export_dump(
    spark: SparkSession,
    dump_path: str,
    export_dir: str,
    strict: bool = False,
    location: str | None = None,
    linked: bool = False,
) -> None:
    """Export a JSON-lines dump to the CSV tables `users`, `repos` and `commits` under `export_dir`, overwriting them.

    Malformed lines go to `export_dir/quarantine`; if `strict`, the first one fails the job before anything is
    overwritten. `location` overrides every user's location. If `linked`, child rows include their profile's id. The
    dump is parsed once into a columnar table, from which each output reads only the fields it needs.
    """
    parsed = parse_profiles(
        read_lines(spark, dump_path).select("source", "line"), strict
    )
    with Scratch(spark, "parsed-profiles") as scratch:
        parsed = scratch.save(
            parsed.withColumn("line", F.when(~is_ok(), F.col("line")))
        )
        bad_lines = parsed.filter(~is_ok()).select("source", "line")
        replace_output(
            spark, bad_lines.write.format("parquet"), f"{export_dir}/quarantine"
        )
        profiles = parsed.filter(is_ok())
        if location is not None:
            profiles = override_location(profiles, location)
        for name, df in flatten_profiles(profiles).items():
            export_table(df, export_dir, name, linked)


def register_export_table(
    spark: SparkSession, export_dir: str, name: str, linked: bool = False
) -> DataFrame:
    """Register and return the external table `name` over the matching export under `export_dir`."""
    schema = rename_fields(
        (LINKED_EXPORT_SCHEMAS if linked else EXPORT_SCHEMAS)[name],
        lambda column: SQL_COLUMN_ALIASES.get(column, column),
    )
    return register_external_table(spark, name, f"{export_dir}/{name}", schema)


def register_export_tables(
    spark: SparkSession, export_dir: str
) -> dict[str, DataFrame]:
    """Register all three external tables. `user_id` is null if the export is not linked."""
    return {
        name: register_export_table(spark, export_dir, name, linked=True)
        for name in EXPORT_SCHEMAS
    }


def profile_dump_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the profile dump as CSV, and return each written record's table name and pipe-delimited fields."""
    export_dir = new_folder(spark, "profile-csv")
    with restored_dump(spark, data_dir, "profile_lines") as dump_path:
        export_dump(spark, dump_path, export_dir)

    def read_exported_records(name: str) -> DataFrame:
        rendered = render_text(
            read_csv(spark, f"{export_dir}/{name}", EXPORT_SCHEMAS[name])
        )
        return rendered.select(
            F.lit(name).alias("target"),
            F.concat_ws("|", *rendered.columns).alias("record_text"),
        )

    return reduce(DataFrame.unionByName, map(read_exported_records, EXPORT_SCHEMAS))


def users_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the crawled profiles as flat CSV, then register and return the external table `users` over the files."""
    export_dir = new_folder(spark, "users-csv")
    export_table(
        flatten_users(read_table(spark, data_dir, "dev_profiles")), export_dir, "users"
    )
    return register_export_table(spark, export_dir, "users")
