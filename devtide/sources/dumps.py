"""Read and parse dumps: text files with one record per line. Source files are never modified or removed."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from devtide.functions.json_values import decoded_json
from devtide.functions.text import decimal_integer
from devtide.functions.xml_rows import parse_attributes, is_row_line
from devtide.operators.scans import build_quantile_slicer
from devtide.schemas import LONG, PROFILE, attribute_name
from devtide.sources.files import build_file_stream_reader, to_stream_path
from devtide.sources.scratch import Scratch
from devtide.sources.tables import read_table, table_path

# Values of the `status` column added by the parsers.
STATUS_OK = "ok"
STATUS_BAD = "bad"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file or folder, each with its `source` file and position in the dump.

    Sorting by `split` and then `place` restores the original line order, with files ordered by name.
    """
    return spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
    )


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from a file, or from files arriving in a folder, each with its `source` file."""
    lines = build_file_stream_reader(spark).text(
        to_stream_path(spark, path), lineSep="\n"
    )
    return lines.select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("source")
    )


def read_archived_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dump archived as a table of numbered lines, returning the same columns as `read_lines`."""
    lines = read_table(spark, data_dir, table)
    line_no = F.col("line_no")
    source = F.lit(table_path(data_dir, table))
    split = build_quantile_slicer(lines, line_no)(line_no)
    return lines.select(
        "line", source.alias("source"), split.alias("split"), line_no.alias("place")
    )


@contextmanager
def restored_dump(
    spark: SparkSession, data_dir: str, table: str, in_order: bool = False
) -> Iterator[str]:
    """Restore an archived dump to text files and yield their temporary folder, which is removed on exit."""
    lines = read_table(spark, data_dir, table)
    if in_order:
        lines = lines.orderBy("line_no")
    # An embedded line feed would split a record. A carriage return is equivalent whitespace in XML and JSON.
    normalized_line = F.regexp_replace("line", r"\r?\n", "\r")
    with Scratch(spark, table) as scratch:
        folder = scratch.new_folder()
        lines.select(normalized_line).write.text(folder, lineSep="\n")
        yield folder


def parse_xml_records(
    lines: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Filter to `<row .../>` lines and parse them, adding `status` and the typed fields of `schema`.

    Missing attributes and numbers that are not valid 64-bit integers become null. A record that is not a single
    well-formed element is marked `bad` with all fields null, or fails the job if `strict` is set.
    """
    attributes = parse_attributes(
        F.col("line"), [attribute_name(name) for name in schema.names]
    )
    records = lines.filter(is_row_line(F.col("line"))).withColumn("_record", attributes)

    def parse_field(field: StructField) -> Column:
        text = F.col("_record")[attribute_name(field.name)]
        return (decimal_integer(text) if field.dataType == LONG else text).alias(
            field.name
        )

    return _with_status(records, strict).select(
        *lines.columns, "status", *map(parse_field, schema)
    )


def parse_profiles(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse JSON lines, adding `status` and the nested profile fields.

    A line that is not a single JSON object, or has a type mismatch at any depth, is marked `bad` with all fields
    null, or fails the job if `strict` is set.
    """
    decoded = lines.withColumn("_json", decoded_json("line", PROFILE))
    records = decoded.withColumn(
        "_record", F.when(F.col("_json.exact"), F.col("_json.value"))
    )
    return _with_status(records, strict).select(*lines.columns, "status", "_record.*")


def is_ok() -> Column:
    """Return a predicate that matches successfully parsed records."""
    return F.col("status") == STATUS_OK


def _with_status(records: DataFrame, strict: bool) -> DataFrame:
    is_valid = F.col("_record").isNotNull()
    if strict:
        # Assert in a filter so that column pruning cannot remove the check.
        records = records.filter(
            F.assert_true(is_valid, F.concat(F.lit("Bad record: "), "line")).isNull()
        )
    return records.withColumn(
        "status", F.when(is_valid, STATUS_OK).otherwise(STATUS_BAD)
    )
