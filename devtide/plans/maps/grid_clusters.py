"""Grid-based marker clusters, stored as one layer per zoom level."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.functions.mercator import MAX_ZOOM
from devtide.operators.ranking import most_frequent
from devtide.plans.maps.grid import (
    ZOOM_CELL_KEYS,
    publish_layers,
    roll_up_zoom_levels,
    with_cells,
    with_pixels,
)
from devtide.plans.maps.regions import with_regions
from devtide.sources.scratch import new_folder
from devtide.sources.tables import read_table

# Pixel distance within which the map page renders markers as a single cluster.
CLUSTER_PIXELS = 80

_LABEL_COLUMNS = ("region", "language")


def build_grid_clusters(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Compute the marker count, centroid and most frequent region and language per zoom level and non-empty cell."""
    markers = with_regions(
        with_cells(with_pixels(points, MAX_ZOOM), CLUSTER_PIXELS), boxes
    )
    labelled = markers.withColumns({"region": F.get("regions", 0), "markers": F.lit(1)})
    # Unpivot to one row per marker and label kind, so one aggregation finds both the top region and top language.
    exploded_labels = F.posexplode(F.array(*_LABEL_COLUMNS)).alias("kind", "label")
    return roll_up_zoom_levels(
        labelled.select("cell_x", "cell_y", "markers", "lat", "lng", exploded_labels),
        ["kind", "label"],
        _aggregate_clusters,
    )


def _aggregate_clusters(tallies: DataFrame) -> DataFrame:
    def get_value_for_kind(kind: int, col_name: str) -> Column:
        return F.when(F.col("kind") == kind, F.col(col_name))

    marker_count = F.sum(get_value_for_kind(0, "markers"))
    return tallies.groupBy(*ZOOM_CELL_KEYS).agg(
        marker_count.alias("markers"),
        *(
            (F.sum(get_value_for_kind(0, axis)) / marker_count).alias(axis)
            for axis in ("lat", "lng")
        ),
        *(
            most_frequent(get_value_for_kind(i, "label"), F.col("markers")).alias(
                f"top_{name}"
            )
            for i, name in enumerate(_LABEL_COLUMNS)
        ),
    )


def marker_cluster_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish grid clusters of all map points at every zoom level, and return the published rows."""
    clusters = build_grid_clusters(
        read_table(spark, data_dir, "map_points"),
        read_table(spark, data_dir, "region_boxes"),
    )
    return publish_layers(clusters, new_folder(spark, "marker-layers"))
