"""A streaming world heat map per language."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devtide.functions.mercator import Viewport
from devtide.plans.maps.grid import with_cells, with_pixels
from devtide.plans.maps.heat import HeatStyle, filter_weighted_points
from devtide.schemas import DOUBLE, LONG, TEXT, UTC_TIME, build_struct
from devtide.sources.keyed_table import KeyedTable
from devtide.sources.tables import stream_table
from devtide.streaming.runner import StreamRun, run_to_table

HEAT_CELL = build_struct(
    language=TEXT,
    cell_x=LONG,
    cell_y=LONG,
    points=LONG,
    weight_sum=DOUBLE,
    heat=DOUBLE,
    last_ts=UTC_TIME,
)


def heat_cells_table(folder: str) -> KeyedTable:
    """Return the table of heat map cells, keyed by language and cell coordinates."""
    return KeyedTable(folder, HEAT_CELL, ("language", "cell_x", "cell_y"))


def keep_heat_cells(
    points: DataFrame,
    folder: str,
    run: StreamRun,
    zoom: int = Viewport.zoom,
    style: HeatStyle = HeatStyle(),
) -> StreamingQuery:
    """Start a query that upserts the totals of the cells updated by each micro-batch of points."""
    table = heat_cells_table(folder)
    cells = with_cells(
        with_pixels(filter_weighted_points(points), zoom), style.cell_pixels
    )
    totals = cells.groupBy(*table.keys).agg(
        F.count("*").alias("points"),
        F.sum("weight").alias("weight_sum"),
        style.heat(F.sum("weight"), zoom).alias("heat"),
        F.max("record_ts").alias("last_ts"),
    )
    return run.for_each_batch(totals, table.upsert)


def stream_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all map points and return the world heat map cells per language at the default zoom."""
    return run_to_table(
        stream_table(spark, data_dir, "map_points"), keep_heat_cells, heat_cells_table
    )
