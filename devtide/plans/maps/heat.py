"""Heatmap layers built by binning weighted points into grid cells."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.functions.mercator import MAX_ZOOM, Viewport
from devtide.plans.maps.grid import roll_up_zoom_levels, with_cells, with_pixels
from devtide.sources.tables import read_table

# Weights are halved for each zoom level below the maximum, up to this many times.
MAX_HALVINGS = 12
MIN_INTENSITY = 0.05


@dataclass(frozen=True)
class HeatStyle:
    """Heatmap rendering settings: point radius and blur in pixels, and the weight at which a cell saturates."""

    radius: float = 25
    blur: float = 15
    cap: float = 1.0

    @property
    def glow_pixels(self) -> float:
        """Rendered radius of a point in pixels, including blur."""
        return self.radius + self.blur

    @property
    def cell_pixels(self) -> float:
        """Cell width in pixels."""
        return self.glow_pixels / 2

    def heat(self, weight: Column, zoom: Column | int) -> Column:
        """Return a cell's heat: its weight scaled to the zoom level and limited to `cap`."""
        return F.least(scale_weight(weight, zoom), F.lit(self.cap))


def scale_weight(weight: Column, zoom: Column | int) -> Column:
    """Scale a weight to the given zoom level."""
    return weight / F.pow(2.0, F.least(MAX_ZOOM - F.lit(zoom), F.lit(MAX_HALVINGS)))


def filter_weighted_points(points: DataFrame) -> DataFrame:
    """Default null weights to 1 and keep points with a positive, finite weight."""
    weighted = points.withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    return weighted.filter((F.col("weight") > 0) & (F.col("weight") < float("inf")))


def filter_to_viewport(
    points: DataFrame, view: Viewport, style: HeatStyle = HeatStyle()
) -> DataFrame:
    """Keep points within the viewport padded by the rendered radius, and add pixel `x` and `y` at its zoom level."""
    candidates = points.filter(
        view.may_show(F.col("lat"), F.col("lng"), style.glow_pixels)
    )
    return with_pixels(candidates, view.zoom).filter(
        view.shows(F.col("x"), F.col("y"), style.glow_pixels)
    )


def with_intensity(df: DataFrame, value_col: str) -> DataFrame:
    """Add `intensity`: the positive `value_col` divided by its maximum, at least `MIN_INTENSITY` to stay visible."""
    max_value = df.agg(F.max(value_col)).scalar()
    return df.withColumn(
        "intensity",
        F.greatest(F.try_divide(value_col, max_value), F.lit(MIN_INTENSITY)),
    )


def build_viewport_heat_cells(
    points: DataFrame, view: Viewport, style: HeatStyle = HeatStyle()
) -> DataFrame:
    """Compute `heat` and `intensity` for each non-empty cell in the viewport."""
    binned_points = with_cells(
        filter_to_viewport(filter_weighted_points(points), view, style),
        style.cell_pixels,
    )
    cells = binned_points.groupBy("cell_x", "cell_y").agg(
        style.heat(F.sum("weight"), view.zoom).alias("heat")
    )
    return with_intensity(cells, "heat")


def build_world_heat_cells(
    points: DataFrame, style: HeatStyle = HeatStyle()
) -> DataFrame:
    """Compute the point count, weighted pixel centroid, scaled weight and heat per zoom level and non-empty cell."""
    binned_points = with_cells(
        with_pixels(filter_weighted_points(points), MAX_ZOOM), style.cell_pixels
    )
    zoom, weight = F.col("zoom"), F.col("weight")
    moments = ((weight * F.col(axis)).alias(f"moment_{axis}") for axis in "xy")

    def compute_centroid(axis: str) -> Column:
        mean = F.col(f"moment_{axis}") / weight / F.pow(2.0, MAX_ZOOM - zoom)
        return F.floor(mean + 0.5).alias(f"pixel_{axis}")

    def to_heat_cells(totals: DataFrame) -> DataFrame:
        heat_cols = scale_weight(weight, zoom).alias("weight_sum"), style.heat(
            weight, zoom
        ).alias("heat")
        return totals.select(
            "zoom",
            "cell_x",
            "cell_y",
            "points",
            compute_centroid("x"),
            compute_centroid("y"),
            *heat_cols,
        )

    return roll_up_zoom_levels(
        binned_points.select(
            "cell_x", "cell_y", F.lit(1).alias("points"), weight, *moments
        ),
        [],
        to_heat_cells,
    )


def viewport_filter(
    spark: SparkSession, data_dir: str, view: Viewport = Viewport()
) -> DataFrame:
    """Return the map points that can be visible in the viewport, with their pixel coordinates."""
    return filter_to_viewport(
        read_table(spark, data_dir, "map_points").select(
            "point_id", "lat", "lng", "weight"
        ),
        view,
    )


def heat_intensity(
    spark: SparkSession, data_dir: str, view: Viewport = Viewport()
) -> DataFrame:
    """Return the viewport's heatmap cells, with rendering intensity relative to their maximum heat."""
    return build_viewport_heat_cells(read_table(spark, data_dir, "map_points"), view)


def heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global heatmap cells at every zoom level, each with its weighted centroid and heat."""
    return build_world_heat_cells(read_table(spark, data_dir, "map_points"))
