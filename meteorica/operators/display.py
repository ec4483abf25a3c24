"""Tables of the charts as they are drawn on screen.

:func:`auto_binned_timeline` chooses the histogram bin width from the data the way the
dashboard's charting library does when no width is given; :func:`pixel_density_frames`
bins points in screen pixels of the dashboard's map view, so the animated heat map can
be drawn from a small table instead of from every point.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteorica.functions import GROUP_PALETTE, palette_lookup
from meteorica.functions.classes import DEFAULT_GROUP_COLOR
from meteorica.operators import spacetime

# Steps a drawn bin width is rounded up to, per power of ten.
NICE_STEPS = (2.0, 5.0, 10.0)
# Multipliers the smallest distance between values is rounded up to, per power of ten.
MIN_SIZE_STEPS = (0.9, 1.9, 4.9, 9.9)


def _round_up(value: float, steps) -> float:
    for s in steps:
        if value <= s:
            return s
    return steps[-1]


def auto_bin_width(count: int, stdev: float, min_diff: float | None) -> float:
    """Histogram bin width: ``max(nice(min gap), 2 * stdev / count ** 0.4)`` rounded to 2/5/10 steps."""
    if count == 0:
        return 1.0
    if min_diff is None or min_diff <= 0:
        rough = 1.0
    else:
        exp = 10 ** math.floor(math.log10(min_diff))
        min_size = exp * _round_up(min_diff / exp, MIN_SIZE_STEPS)
        rough = max(min_size, 2 * (stdev or 0.0) / count**0.4)
    base = 10 ** math.floor(math.log10(rough))
    return base * _round_up(rough / base, NICE_STEPS)


def auto_binned_timeline(catalogue: DataFrame) -> DataFrame:
    """Dated rows per automatically sized year bin and class group, with the group colour.

    The width comes from one-row statistics (count, population standard deviation, and the
    smallest gap between distinct years, found over at most one row per possible year).
    Years are integers, so bin edges sit half a year before multiples of the width and no
    year falls on an edge.
    """
    dated = catalogue.where(F.col("year").isNotNull()).select("year", "recclass_clean")
    stats = dated.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("year").alias("sd")).first()
    years = dated.select("year").distinct()
    gaps = years.select((F.col("year") - F.lag("year").over(Window.orderBy("year"))).alias("gap"))
    min_gap = gaps.agg(F.min("gap")).first()[0]
    width = auto_bin_width(stats["n"], stats["sd"] or 0.0, float(min_gap) if min_gap is not None else None)
    start = F.floor((F.col("year") + F.lit(0.5)) / F.lit(width)) * F.lit(width) - F.lit(0.5)
    counts = dated.groupBy(start.alias("bin_start"), "recclass_clean").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        F.col("bin_start").cast("double").alias("bin_start"),
        (F.col("bin_start") + F.lit(width)).cast("double").alias("bin_end"),
        "recclass_clean",
        F.col("n").cast("bigint").alias("n"),
        palette_lookup(F.col("recclass_clean"), GROUP_PALETTE, DEFAULT_GROUP_COLOR).alias("color"),
        F.lit(width).cast("double").alias("width"),
    )


# The dashboard's map view: size in pixels, zoom, centre, and the heat-map radius.
MAP_WIDTH_PX = 1000
MAP_HEIGHT_PX = 800
MAP_ZOOM = 0
MAP_CENTER = (30.0, 0.0)
HEAT_RADIUS_PX = 10
# Tile size of the web map: the whole world is this many pixels wide at zoom 0.
WORLD_PX_AT_ZOOM_0 = 512
# Latitude limit of the Web Mercator projection.
MERCATOR_MAX_LAT = 85.0511287798066


def _mercator_x(lon, world: float):
    return (lon + F.lit(180.0)) / F.lit(360.0) * F.lit(world)


def _mercator_y(lat, world: float):
    clamped = F.greatest(F.least(lat, F.lit(MERCATOR_MAX_LAT)), F.lit(-MERCATOR_MAX_LAT))
    phi = F.radians(clamped)
    return (F.lit(1.0) - F.log(F.tan(F.lit(math.pi / 4) + phi / 2)) / F.lit(math.pi)) / F.lit(2.0) * F.lit(world)


def _center_px(world: float) -> tuple[float, float]:
    lat, lon = MAP_CENTER
    x = (lon + 180.0) / 360.0 * world
    phi = math.radians(lat)
    y = (1.0 - math.log(math.tan(math.pi / 4 + phi / 2)) / math.pi) / 2.0 * world
    return x, y


def pixel_density_frames(
    catalogue: DataFrame,
    width: int = spacetime.FRAME_WIDTH,
    zoom: int = MAP_ZOOM,
    radius_px: int = HEAT_RADIUS_PX,
    visible_only: bool = True,
) -> DataFrame:
    """Per five-year frame, smoothed point density in ``radius_px`` screen cells of the map view.

    Points are projected to Web Mercator pixels at ``zoom`` and placed relative to the
    view's centre; each point counts 4 in its cell, 2 in edge neighbours and 1 in corner
    neighbours, and frames are cumulative.  Counts are aggregated per (bin, cell) before
    frames are expanded, so the work is cells x frames.  ``visible_only`` keeps the cells
    inside the view.
    """
    world = WORLD_PX_AT_ZOOM_0 * 2**zoom
    cx, cy = _center_px(world)
    binned = spacetime.with_year_bin(catalogue, width).where(F.col("year_bin").isNotNull())
    screen = binned.select(
        "year_bin",
        F.floor((_mercator_x(F.col("reclong"), world) - F.lit(cx - MAP_WIDTH_PX / 2)) / F.lit(radius_px))
        .try_cast("int")
        .alias("cell_lat"),
        F.floor((_mercator_y(F.col("reclat"), world) - F.lit(cy - MAP_HEIGHT_PX / 2)) / F.lit(radius_px))
        .try_cast("int")
        .alias("cell_lon"),
    )
    per_bin = screen.groupBy("year_bin", "cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("n"))
    cumulative = spacetime.cumulative_density_from_counts(per_bin)
    smoothed = (
        spacetime.smooth_cells(cumulative.select("frame_bin", "cell_lat", "cell_lon", "n"), 1, keys=("frame_bin",))
        .withColumnRenamed("cell_lat", "cell_x")
        .withColumnRenamed("cell_lon", "cell_y")
    )
    if visible_only:
        smoothed = smoothed.where(
            F.col("cell_x").between(0, MAP_WIDTH_PX // radius_px - 1)
            & F.col("cell_y").between(0, MAP_HEIGHT_PX // radius_px - 1)
        )
    return smoothed.select("frame_bin", "cell_x", "cell_y", F.col("density").cast("bigint").alias("density"))


# Zoom levels of the thinned map, and its squares along each side at zoom 0; they double with each zoom.
LAST_ZOOM = 16
SQUARES_AT_ZOOM_0 = 32


def _map_square(squares: int) -> tuple[Column, Column]:
    """(column, row) of a place among ``squares`` by ``squares`` equal squares of the Web Mercator world."""
    column = F.pmod(F.floor(squares * (F.col("reclong") + 180) / 360), F.lit(squares))
    down = 0.5 - F.log(F.tan(math.pi / 4 + F.col("reclat") * (math.pi / 360))) / (2 * math.pi)
    inside = F.greatest(F.least(F.floor(squares * down), F.lit(squares - 1)), F.lit(0))
    edge = F.when(F.col("reclat") > MERCATOR_MAX_LAT, 0).when(F.col("reclat") < -MERCATOR_MAX_LAT, squares - 1)
    return column.alias("column"), edge.otherwise(inside).cast("bigint").alias("row")


def map_detail_levels(catalogue: DataFrame, key: str = "row_id") -> DataFrame:
    """(key, min_zoom): the lowest zoom level at which each specimen's marker is shown, else null.

    At each zoom every occupied square of the map shows its heaviest specimen, of equal ones that
    with the least key.  Squares lie inside those of the zoom before, so only specimens shown at the
    last zoom can be shown at all, and they alone compete at the others.  Both rounds are maxima,
    combined before the shuffle, so a square that holds a third of all specimens is no burden.
    """
    best = F.max(F.struct("mass", (-F.col(key)).alias("least"))).alias("best")
    column, row = _map_square(SQUARES_AT_ZOOM_0 << LAST_ZOOM)
    shown = catalogue.select(key, "mass", column, row).groupBy("column", "row").agg(best)
    levels = F.explode(F.sequence(F.lit(0), F.lit(LAST_ZOOM))).alias("zoom")
    at_zoom = [F.expr(f"shiftright({c}, {LAST_ZOOM} - zoom)").alias(c) for c in ("column", "row")]
    rivals = shown.select("column", "row", "best.*", levels).select("zoom", *at_zoom, "mass", (-F.col("least")).alias(key))
    winners = rivals.groupBy("zoom", "column", "row").agg(best).groupBy((-F.col("best.least")).alias(key)).agg(F.min("zoom").alias("min_zoom"))
    return catalogue.select(key).join(winners, key, "left")
