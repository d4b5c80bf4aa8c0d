"""Read and write Avro container files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from devtide.sources.files import replace_output

# The class ships with Spark SQL, but its short name "avro" is only registered by an optional package.
_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, folder: str, record_name: str) -> None:
    """Overwrite the export in `folder` with one Avro record per row."""
    replace_output(
        df.sparkSession,
        df.write.format(_FORMAT).option("recordName", record_name),
        folder,
    )


def read_avro(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read Avro files, resolving fields by name."""
    return spark.read.format(_FORMAT).schema(schema).load(folder)
