"""Developer hotspots: connected components of dense grid cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.functions.mercator import is_valid_coordinate
from devtide.operators.components import connected_components
from devtide.sources.scratch import materialize
from devtide.sources.tables import read_table

CELLS_PER_DEGREE = 8
DENSITY_THRESHOLD = 3

# Cell IDs are row-major. The stride exceeds the grid width, so neighbour offsets never wrap at the antimeridian.
_ROW_STRIDE = 2 * 360 * CELLS_PER_DEGREE
_FORWARD_NEIGHBOUR_OFFSETS = [1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1]


def map_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-ID cell, size and centroid of each component of dense cells connected by edges or corners."""
    lat, lng = F.col("lat"), F.col("lng")
    dense_cells = (
        read_table(spark, data_dir, "map_points")
        .filter(is_valid_coordinate(lat, lng))
        .groupBy(
            F.floor(lat * CELLS_PER_DEGREE).cast("int").alias("cell_lat"),
            F.floor(lng * CELLS_PER_DEGREE).cast("int").alias("cell_lng"),
        )
        .agg(
            F.count("*").alias("points"),
            F.sum(lat).alias("lat"),
            F.sum(lng).alias("lng"),
        )
        .filter(F.col("points") >= DENSITY_THRESHOLD)
        .withColumn(
            "id", F.col("cell_lat").cast("long") * _ROW_STRIDE + F.col("cell_lng")
        )
    )
    dense_cells = materialize(dense_cells, "dense-cells")
    neighbour_offsets = dense_cells.select(
        F.col("id").alias("src"),
        F.explode(F.lit(_FORWARD_NEIGHBOUR_OFFSETS)).alias("step"),
    )
    edges = neighbour_offsets.select(
        "src", (F.col("src") + F.col("step")).alias("dst")
    ).join(dense_cells.select(F.col("id").alias("dst")), "dst", "left_semi")
    return (
        connected_components(dense_cells, edges)
        .groupBy("component")
        .agg(
            F.min_by("cell_lat", "id").alias("cell_lat"),
            F.min_by("cell_lng", "id").alias("cell_lng"),
            F.count("*").alias("cells"),
            F.sum("points").alias("points"),
            (F.sum(lat) / F.sum("points")).alias("lat"),
            (F.sum(lng) / F.sum("points")).alias("lng"),
        )
        .drop("component")
    )
