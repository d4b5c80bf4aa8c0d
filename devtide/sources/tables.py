"""Input table readers. Each table is stored in the data folder as `NAME.parquet`, either a file or a folder."""

from pyspark.sql import DataFrame, SparkSession

from devtide.schemas import TABLES
from devtide.sources.files import stream_parquet


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream: existing rows first, then rows from newly added files."""
    return stream_parquet(spark, table_path(data_dir, name), TABLES[name])
