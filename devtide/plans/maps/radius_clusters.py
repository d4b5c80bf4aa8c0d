"""Greedy radius-based marker clustering. Clusters nest across zoom levels and do not split at grid boundaries.

Markers that share a pixel at the maximum zoom level start as one cluster, anchored there. At each level, from highest
to lowest, anchors are processed in order: an anchor becomes a parent unless an earlier parent is within the radius, in
which case its cluster merges into the nearest parent. Parents are therefore more than the radius apart, and every
anchor is within the radius of its parent's anchor.

The processing order follows a four-colouring of cells as wide as the radius. Points in different cells of the same
colour are more than the radius apart, so an anchor's assignment depends only on a few surrounding cells, and tiles
padded with that margin can be processed independently.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.functions.mercator import MAX_ZOOM
from devtide.plans.maps.grid import publish_layers, with_cells, with_pixels
from devtide.plans.maps.grid_clusters import CLUSTER_PIXELS
from devtide.sources.scratch import Scratch, materialize, new_folder
from devtide.sources.tables import read_table

_TILE_CELLS = {"x": 16, "y": 8}
# A dependency chain through earlier colours spans up to three cells in x and one in y; a parent can be one cell further.
_MARGIN_CELLS = {"x": 4, "y": 2}
_SUM_COLUMNS = ("markers", "lat_sum", "lng_sum")
_ANCHOR_COLUMNS = ("x", "y", "anchor_lat", "anchor_lng")


def build_radius_clusters(
    points: DataFrame, radius: float = CLUSTER_PIXELS
) -> DataFrame:
    """Return each cluster's ID, `parent_id` (one level out), marker count, centroid and anchor position per zoom level.

    A cluster's ID is stable across zoom levels as long as its anchor is unchanged.
    """
    with Scratch(points.sparkSession, "zooms") as scratch:
        clusters, layers = _aggregate_by_pixel(points), []
        for zoom in range(MAX_ZOOM, -1, -1):
            assigned_clusters = _with_parent_id(
                clusters, radius * 2.0 ** (MAX_ZOOM - zoom)
            )
            layers.append(
                scratch.save(assigned_clusters.withColumn("zoom", F.lit(zoom + 1)))
            )
            clusters = _aggregate_parent_clusters(layers[-1])
        root_layer = clusters.withColumn("zoom", F.lit(0))
        all_layers = scratch.together(layers[1:]).unionByName(
            root_layer, allowMissingColumns=True
        )
        centroid_cols = (
            (F.col(f"{axis}_sum") / F.col("markers")).alias(axis)
            for axis in ("lat", "lng")
        )
        result = all_layers.select(
            "zoom",
            "cluster_id",
            "parent_id",
            "markers",
            *centroid_cols,
            "anchor_lat",
            "anchor_lng",
        )
        return materialize(result, "radius-clusters")


def _aggregate_by_pixel(points: DataFrame) -> DataFrame:
    # xxhash64 is a bijection on a single 64-bit value, so it gives both a unique ID and an unbiased order within a cell.
    cluster_id = F.xxhash64(F.shiftleft("cell_x", 32) + F.col("cell_y")).alias(
        "cluster_id"
    )
    sum_exprs = (
        expr.alias(name)
        for name, expr in zip(_SUM_COLUMNS, [F.count("*"), F.sum("lat"), F.sum("lng")])
    )
    anchor_exprs = (
        F.avg(name.removeprefix("anchor_")).alias(name) for name in _ANCHOR_COLUMNS
    )
    return (
        with_cells(with_pixels(points, MAX_ZOOM), 1)
        .groupBy(cluster_id)
        .agg(*sum_exprs, *anchor_exprs)
    )


def _with_parent_id(clusters: DataFrame, radius: float) -> DataFrame:
    """Add `parent_id`. The anchor count per tile is bounded because the previous level already merged nearby ones."""
    tiled_clusters = with_cells(clusters, radius)
    is_primary_tile = F.lit(True)
    for axis, tile_size in _TILE_CELLS.items():
        cell = F.col(f"cell_{axis}")
        margin = _MARGIN_CELLS[axis]
        tiles = F.sequence(
            F.floor((cell - margin) / tile_size), F.floor((cell + margin) / tile_size)
        )
        tiled_clusters = tiled_clusters.withColumn(f"tile_{axis}", F.explode(tiles))
        is_primary_tile &= F.col(f"tile_{axis}") == F.floor(cell / tile_size)
    colour = 2 * F.pmod("cell_y", F.lit(2)) + F.pmod("cell_x", F.lit(2))
    sorted_anchors = F.sort_array(
        F.collect_list(
            F.struct(
                colour.alias("turn"),
                *clusters.columns,
                is_primary_tile.alias("at_home"),
            )
        )
    )

    def squared_distance(a: Column, b: Column) -> Column:
        return (a["x"] - b["x"]) * (a["x"] - b["x"]) + (a["y"] - b["y"]) * (
            a["y"] - b["y"]
        )

    def accumulate_parents(parents: Column, anchor: Column) -> Column:
        has_nearby_parent = F.exists(
            parents, lambda parent: squared_distance(parent, anchor) <= radius**2
        )
        return F.when(has_nearby_parent, parents).otherwise(
            F.array_append(parents, anchor)
        )

    def assign_nearest_parent(anchor: Column) -> Column:
        distances = F.transform(
            "survivors",
            lambda parent: F.struct(
                squared_distance(parent, anchor), parent["cluster_id"].alias("id")
            ),
        )
        return anchor.withField("parent_id", F.array_min(distances)["id"])

    tiles = tiled_clusters.groupBy("tile_x", "tile_y").agg(
        sorted_anchors.alias("anchors")
    )
    empty_parents = F.array().cast(tiles.schema["anchors"].dataType.simpleString())
    return (
        tiles.withColumn(
            "survivors", F.aggregate("anchors", empty_parents, accumulate_parents)
        )
        .select(
            F.inline(
                F.transform(
                    F.filter("anchors", lambda anchor: anchor["at_home"]),
                    assign_nearest_parent,
                )
            )
        )
        .select(*clusters.columns, "parent_id")
    )


def _aggregate_parent_clusters(layer: DataFrame) -> DataFrame:
    is_parent = F.col("cluster_id") == F.col("parent_id")
    sum_exprs = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    anchor_exprs = (
        F.max(F.when(is_parent, F.col(name))).alias(name) for name in _ANCHOR_COLUMNS
    )
    return (
        layer.groupBy("parent_id")
        .agg(*sum_exprs, *anchor_exprs)
        .withColumnRenamed("parent_id", "cluster_id")
    )


def marker_radius_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish nested 80-pixel-radius clusters of all map points at every zoom level, and return the published rows."""
    clusters = build_radius_clusters(read_table(spark, data_dir, "map_points"))
    return publish_layers(clusters, new_folder(spark, "radius-layers"))
