"""Avro export of posts."""

from pyspark.sql import DataFrame, SparkSession

from devtide.schemas import POST, attribute_name, rename_fields
from devtide.sources.avro_files import read_avro, write_avro
from devtide.sources.scratch import new_folder
from devtide.sources.tables import read_table


def avro_name(column: str) -> str:
    """Convert a post column name to its Avro field name: lower camel case, except for Id."""
    name = attribute_name(column)
    return name if column == "id" else name[0].lower() + name[1:]


def export_posts(posts: DataFrame, export_dir: str) -> None:
    """Overwrite the export in `export_dir` with one Avro record per post row."""
    write_avro(
        posts.select(*POST.names).toDF(*map(avro_name, POST.names)), export_dir, "Post"
    )


def read_exported_posts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an Avro export, restoring the library's column names."""
    return read_avro(spark, export_dir, rename_fields(POST, avro_name)).toDF(
        *POST.names
    )


def posts_avro_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the post feed as Avro, and read back the written records."""
    export_dir = new_folder(spark, "posts-avro")
    export_posts(read_table(spark, data_dir, "qa_posts"), export_dir)
    return read_exported_posts(spark, export_dir)
