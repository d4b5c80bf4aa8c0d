"""Read and write quoted CSV that round-trips arbitrary text, and register external tables over it."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from devtide.sources.files import replace_output

NULL_TOKEN = "null"
# Multiline CSV files are not splittable, so cap the records per file to keep reads parallel.
RECORDS_PER_FILE = 500_000

# Quotes are escaped by doubling. Set both escape options, or the reader drops NUL characters near quotes.
_DIALECT = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {**_DIALECT, "multiLine": "true"}


def render_text(df: DataFrame, null_token: str = NULL_TOKEN) -> DataFrame:
    """Cast every column to its CSV string form: decimal integers, true or false, and `null_token` for nulls."""
    return df.select(
        *(
            F.coalesce(df[name].cast("string"), F.lit(null_token)).alias(name)
            for name in df.columns
        )
    )


def write_csv(
    df: DataFrame, folder: str, format_header: Callable[[str], str] = str
) -> None:
    """Overwrite the export in `folder`. Each file has a header row, with names formatted by `format_header`."""
    renamed = df.toDF(*map(format_header, df.columns))
    writer = renamed.write.format("csv").options(
        **_WRITE_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    replace_output(df.sparkSession, writer, folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV export, resolving fields by position. Strings equal to the null token are read as null."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(folder)


def register_external_table(
    spark: SparkSession, name: str, folder: str, schema: StructType
) -> DataFrame:
    """Register an external table over a CSV export, replacing any table or temporary view with the same name.

    Dropping the external table leaves its files in place. An existing managed table
    is renamed rather than dropped, so no data is lost.
    """
    spark.catalog.dropTempView(name)
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "MANAGED"
    ):
        rename_args = {"name": name, "aside": f"{name}_replaced_{uuid.uuid4().hex[:8]}"}
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) RENAME TO IDENTIFIER(:aside)",
            args=rename_args,
        )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})
    spark.catalog.createTable(
        name, path=folder, source="csv", schema=schema, **_READ_OPTIONS
    )
    return spark.table(name)
