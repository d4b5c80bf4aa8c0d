"""Spatial join of points to the region bounding boxes that contain them.

Comparing every point with every box would require a nested loop join. Instead, each box is indexed by the coarse tiles
it overlaps, so an equi-join on the tile key compares each point only with the boxes in its own tile.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devtide.operators.skew_join import skew_join
from devtide.sources.tables import read_table

TILE_DEGREES = 5


def with_regions(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Add `regions`: the sorted names of the boxes that contain each point, null or empty if there are none.

    Lower bounds are inclusive and upper bounds exclusive, so a shared edge belongs to only one of two adjacent boxes.
    """
    tiled_boxes = boxes.select(
        F.struct("region_name", "lat_low", "lat_high", "lng_low", "lng_high").alias(
            "box"
        )
    )
    for axis in ("lat", "lng"):
        tile_range = F.sequence(
            _tile(F.col(f"box.{axis}_low")), _tile(F.col(f"box.{axis}_high"))
        )
        tiled_boxes = tiled_boxes.withColumn(f"tile_{axis}", F.explode(tile_range))
    boxes_by_tile = tiled_boxes.groupBy("tile_lat", "tile_lng").agg(
        F.sort_array(F.collect_list("box")).alias("boxes")
    )

    lat, lng = F.col("lat"), F.col("lng")

    def contains_point(box: Column) -> Column:
        return (
            (box["lat_low"] <= lat)
            & (lat < box["lat_high"])
            & (box["lng_low"] <= lng)
            & (lng < box["lng_high"])
        )

    tiled_points = points.withColumns({"tile_lat": _tile(lat), "tile_lng": _tile(lng)})
    candidates = skew_join(
        tiled_points, boxes_by_tile, "tile_lat", "tile_lng", how="left"
    )
    return candidates.select(
        *points.columns,
        F.filter("boxes", contains_point)["region_name"].alias("regions"),
    )


def _tile(degrees: Column) -> Column:
    """Return a coordinate's tile index, clamping the coordinate to [-180, 180] to bound the number of tiles."""
    return F.floor(
        F.greatest(F.least(degrees, F.lit(180.0)), F.lit(-180.0)) / TILE_DEGREES
    )


def region_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per map point and containing region. Unmatched points appear once with a null region."""
    points = with_regions(
        read_table(spark, data_dir, "map_points"),
        read_table(spark, data_dir, "region_boxes"),
    )
    return points.select(
        "point_id",
        "lat",
        "lng",
        "language",
        F.explode_outer("regions").alias("region_name"),
    )


def region_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's marker count and share per region, excluding markers with a null language."""
    labelled = region_tag(spark, data_dir).dropna(subset=["region_name", "language"])
    counts = labelled.groupBy("region_name", "language").agg(
        F.count("*").alias("markers")
    )
    region_total = F.sum("markers").over(Window.partitionBy("region_name"))
    return counts.withColumn("region_share", F.col("markers") / region_total)
