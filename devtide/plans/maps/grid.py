"""Project points onto the map's pixel grid and aggregate them across zoom levels."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devtide.functions.mercator import MAX_ZOOM, is_valid_coordinate, pixel_x, pixel_y
from devtide.session import shuffle_partitions
from devtide.sources.files import replace_output

ZOOM_CELL_KEYS = ("tile", "zoom", "cell_x", "cell_y")

# Bounds skew: regardless of point density, a tile has at most 4^9 cells at its band's highest zoom level.
_ZOOMS_PER_BAND = 10


def with_pixels(points: DataFrame, zoom: int) -> DataFrame:
    """Filter to points with valid coordinates and add pixel coordinates `x` and `y` at the given zoom level."""
    lat, lng = F.col("lat"), F.col("lng")
    return points.filter(is_valid_coordinate(lat, lng)).withColumns(
        {"x": pixel_x(lng, zoom), "y": pixel_y(lat, zoom)}
    )


def with_cells(points: DataFrame, cell_pixels: float) -> DataFrame:
    """Add `cell_x` and `cell_y`, the indices of the square grid cell containing each point."""
    return points.withColumns(
        {f"cell_{axis}": F.floor(F.col(axis) / cell_pixels) for axis in "xy"}
    )


def roll_up_zoom_levels(
    points: DataFrame,
    group_cols: Sequence[str],
    finalize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Sum all non-key columns per zoom level, cell and `group_cols`. Input cells must be at the maximum zoom level.

    Zooming out one level halves pixel coordinates exactly, so cells nest. Zoom levels are processed in bands. Each
    band's highest-zoom totals are repartitioned once by `tile`, which identifies their cell at its lowest zoom. All its
    levels are then aggregated within partitions, and the next band starts from the tile totals. `finalize` is applied
    to each band's totals and can group by `ZOOM_CELL_KEYS` without another shuffle.
    """
    cell_cols = ("cell_x", "cell_y")
    sum_exprs = [
        F.sum(name).alias(name) for name in points.drop(*cell_cols, *group_cols).columns
    ]

    def zoom_out(cells: DataFrame, num_levels: Column) -> DataFrame:
        return cells.withColumns(
            {
                name: F.call_function("shiftright", F.col(name), num_levels)
                for name in cell_cols
            }
        )

    bands = []
    for band_max_zoom in range(MAX_ZOOM, -1, -_ZOOMS_PER_BAND):
        totals = points.groupBy(*cell_cols, *group_cols).agg(*sum_exprs)
        tile_key = F.xxhash64(
            *(F.shiftright(name, _ZOOMS_PER_BAND - 1) for name in cell_cols)
        )
        partitioned = totals.withColumn("tile", tile_key).repartition(
            shuffle_partitions(points.sparkSession), "tile"
        )
        zoom_levels = F.sequence(
            F.lit(max(band_max_zoom - _ZOOMS_PER_BAND + 1, 0)), F.lit(band_max_zoom)
        )
        band_cells = zoom_out(
            partitioned.withColumn("zoom", F.explode(zoom_levels)),
            band_max_zoom - F.col("zoom"),
        )
        bands.append(
            finalize(
                band_cells.groupBy(*ZOOM_CELL_KEYS, *group_cols).agg(*sum_exprs)
            ).drop("tile")
        )
        points = zoom_out(totals, F.lit(_ZOOMS_PER_BAND))
    return reduce(DataFrame.unionByName, bands)


def publish_layers(cells: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the layers, partitioned by zoom for partition pruning, and return a DataFrame that reads them."""
    replace_output(
        cells.sparkSession,
        cells.write.format("parquet").partitionBy("zoom"),
        output_dir,
    )
    return (
        cells.sparkSession.read.schema(cells.schema)
        .parquet(output_dir)
        .select(*cells.columns)
    )
