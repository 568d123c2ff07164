"""Exact spatial joins with polygons, implemented as equi-joins on grid cells.

Polygons are split into square cells once. An interior cell needs no point-in-polygon test, and a boundary
cell stores only the few edges needed to test the points in it. The cost per point is therefore nearly
independent of polygon complexity. Each polygon has its own cell size, and a point is looked up once for
every size in use, so a very large polygon never coarsens the grid for the others.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildledger import schemas
from wildledger.functions import geometry
from wildledger.operators.skew import broadcast_if_small
from wildledger.session import materialise, get_shuffle_partitions

CELL_KEY = ["cell_x", "cell_y"]
SHAPE_KINDS = ("MULTIPOINT", "LINESTRING", "POLYGON")

# Above this many edges, a polygon's cell count grows with its edge count to keep the edges per cell low.
SIMPLE_EDGES = 24


class PolygonGrid(NamedTuple):
    """A grid index over polygons, with the distinct cell sizes in ``sides``.

    ``cells`` has one row per polygon and cell that it may intersect: the polygon's other columns, ``side``,
    ``cell_x``, ``cell_y`` and ``borders`` (the edges to test for each polygon part, or null for an interior cell).
    """

    polygons: DataFrame
    cells: DataFrame
    sides: Sequence[float]


def points(df: DataFrame, wkt_col: str) -> DataFrame:
    """Filter to point geometries and add their ``x`` and ``y`` coordinates."""
    # Unlike a projection, a generator is not inlined into later filters, so the WKT is parsed only once.
    return df.select(
        "*",
        F.inline(
            F.when(geometry.is_point(wkt_col), F.array(geometry.parse_point(wkt_col)))
        ),
    )


def with_geometry_profile(df: DataFrame, wkt_col: str) -> DataFrame:
    """Add the geometry's ``kind``, ``n_vertices`` and bounding box."""
    n_vertices = F.when(F.col(wkt_col).isNotNull(), F.size("_vertices"))
    return (
        df.withColumn("_vertices", geometry.vertices(wkt_col))
        .withColumns(
            {
                "kind": geometry.geometry_type(wkt_col),
                "n_vertices": n_vertices,
                **geometry.bounding_box("_vertices"),
            }
        )
        .drop("_vertices")
    )


def _filter_polygons(df: DataFrame, wkt_col: str) -> DataFrame:
    return df.filter(
        geometry.geometry_type(wkt_col).isin("POLYGON", "MULTIPOLYGON")
        & geometry.has_coordinates(wkt_col)
    )


def build_polygon_grid(
    df: DataFrame, wkt_col: str, cells_across: int = 8
) -> PolygonGrid:
    """Build a grid index over the polygon rows, materialised for reuse across joins."""
    polygons = _filter_polygons(df, wkt_col)
    cells = materialise(build_grid_cells(polygons, wkt_col, cells_across))
    return PolygonGrid(polygons, cells, cells.agg(F.collect_set("side")).first()[0])


def build_grid_cells(
    polygons: DataFrame, wkt_col: str, cells_across: int = 8
) -> DataFrame:
    """Split each polygon into grid cells, up to ``cells_across`` along a simple part and more along a complex one.

    Rows that match on all other columns are treated as parts of one polygon. Cell size depends only on that
    polygon. It is a power of two, which makes cell indexes exact and limits the number of distinct sizes.
    """
    key_cols = [name for name in polygons.columns if name != wkt_col]
    span = "greatest(array_max(border.x1) - array_min(border.x1), array_max(border.y1) - array_min(border.y1))"
    # Enforce a minimum cell size so that cell indexes cannot overflow.
    min_cell_size = (
        "greatest(abs(get(border, 0).x1), abs(get(border, 0).y1)) / pow(2, 40)"
    )
    scaled_cells_across = (
        f"{cells_across} * sqrt(greatest(size(border) / {SIMPLE_EDGES}, 1))"
    )
    target_cell_size = F.expr(
        f"greatest({span} / ({scaled_cells_across}), {min_cell_size})"
    )
    cell_size = F.pow(
        2, F.ceil(F.log2(F.max(target_cell_size).over(Window.partitionBy(*key_cols))))
    )
    parts = (
        polygons.repartition(get_shuffle_partitions(polygons.sparkSession), *key_cols)
        .withColumn(wkt_col, F.explode(geometry.members(wkt_col)))
        .select(*key_cols, geometry.edges(wkt_col).alias("border"))
        .withColumn("side", F.coalesce(cell_size, F.lit(1.0)))
    )
    borders = F.expr(
        "if(bool_and(crossed), collect_list(border) FILTER (WHERE crossed), NULL) AS borders"
    )
    return (
        _split_member_into_cells(parts)
        .groupBy(*key_cols, "side", *CELL_KEY)
        .agg(borders)
    )


def _split_member_into_cells(parts: DataFrame) -> DataFrame:
    """Return the cells that a part's ``border`` may cross (``crossed``), plus those whose corner lies inside it.

    Each cell keeps the edges in its grid row that are not entirely west of it.
    """
    west, east, south, north = (
        f"({cell_col} + {offset}) * side" for cell_col in CELL_KEY for offset in (0, 1)
    )
    in_row = f"greatest(e.y1, e.y2) >= {south} AND least(e.y1, e.y2) < {north}"
    return (
        parts.withColumn("cell_y", F.explode(_cells_spanned("y")))
        .withColumn("border", F.expr(f"filter(border, e -> {in_row})"))
        .withColumn("cell_x", F.explode(_cells_spanned("x")))
        .withColumn(
            "border", F.expr(f"filter(border, e -> greatest(e.x1, e.x2) >= {west})")
        )
        .withColumn(
            "crossed", F.expr(f"exists(border, e -> least(e.x1, e.x2) < {east})")
        )
        .filter(F.col("crossed") | geometry.covers("array(border)", west, south))
    )


def _cells_spanned(axis: str) -> Column:
    endpoints = F.expr(f"concat(border.{axis}1, border.{axis}2)")
    return geometry.cell_index_range(
        F.array_min(endpoints), F.array_max(endpoints), F.col("side")
    )


def join_covering_polygons(
    points_df: DataFrame, grid: PolygonGrid, keep_all: bool = False
) -> DataFrame:
    """Join rows with ``x`` and ``y`` coordinates to every polygon that covers them, boundary included.

    With ``keep_all``, each row is also emitted once with null polygon columns so that it survives later grouping.
    """
    cell_sizes = F.lit([*grid.sides, None] if keep_all else list(grid.sides)).cast(
        "array<double>"
    )
    join_keys = {"side": F.col("_side"), **geometry.grid_cell(F.col("_side"))}
    same_cell = reduce(
        Column.__and__, [value == F.col(name) for name, value in join_keys.items()]
    )
    is_covered = F.col("borders").isNull() | geometry.covers("borders", "x", "y")
    pairs = points_df.withColumn("_side", F.explode(cell_sizes)).join(
        grid.cells, same_cell & is_covered, "left" if keep_all else "inner"
    )
    return (pairs.filter("_side <=> side") if keep_all else pairs).drop(
        *join_keys, "_side", "borders"
    )


def get_zone_polygons(zones: DataFrame) -> DataFrame:
    """Return the id, type and geometry of the zones that are non-empty polygons or multipolygons."""
    return _filter_polygons(
        zones.select("zone_id", "zone_type", "geometrie"), "geometrie"
    )


def build_zone_grid(zones: DataFrame) -> PolygonGrid:
    """Build a reusable grid index over the zones."""
    return build_polygon_grid(get_zone_polygons(zones), "geometrie")


def build_commune_grid(zones: DataFrame) -> PolygonGrid:
    """Build a grid index over the communes that have a ``code``. Communes sharing a code form a single polygon."""
    communes = zones.filter("zone_type = 'commune' AND code IS NOT NULL")
    return build_polygon_grid(communes.select("code", "geometrie"), "geometrie")


def join_points_to_zones(observations: DataFrame, zone_grid: PolygonGrid) -> DataFrame:
    """Return one row per point observation and zone that covers it."""
    return join_covering_polygons(points(observations, "geom"), zone_grid).select(
        *schemas.ZONE_RELATIONS.names
    )


def has_geometry_other_than(geometry_types: Sequence[str]) -> Column:
    """Return a predicate for non-null, non-empty geometries whose type is not in ``geometry_types``."""
    return ~geometry.geometry_type("geom").isin(
        *geometry_types
    ) & geometry.has_coordinates("geom")


def join_shapes_to_zones(observations: DataFrame, zone_grid: PolygonGrid) -> DataFrame:
    """Return one row per multipoint, line or polygon observation and zone that it intersects.

    Either their boundaries intersect, or a connected part of one lies entirely within the other, in which
    case testing any single vertex of that part is enough.
    """
    geometries = observations.select(
        "cle_obs", "jdd_id", geometry.geometry_type("geom").alias("kind"), "geom"
    )
    shapes = materialise(geometries.filter(F.col("kind").isin(*SHAPE_KINDS)))
    is_multipoint = F.col("kind") == "MULTIPOINT"
    shape_test_points = F.when(is_multipoint, geometry.vertices("geom")).otherwise(
        geometry.path_starts("geom")
    )
    shape_in_zone = join_covering_polygons(
        shapes.select("*", F.inline(shape_test_points)), zone_grid
    )
    zone_test_points = zone_grid.polygons.select(
        "*", F.inline(geometry.path_starts("geometrie"))
    )
    zone_in_shape = join_covering_polygons(
        zone_test_points, build_polygon_grid(shapes, "geom", cells_across=1)
    )
    segments = shapes.filter(~is_multipoint).withColumn(
        "segment", F.explode(geometry.edges("geom"))
    )
    crossings = (
        _explode_segment_cells(segments, zone_grid)
        .join(zone_grid.cells.filter("borders IS NOT NULL"), ["side", *CELL_KEY])
        .filter(geometry.intersects_boundary("borders", "segment"))
    )
    pairs = [
        df.select(*schemas.ZONE_RELATIONS.names, "kind")
        for df in (shape_in_zone, zone_in_shape, crossings)
    ]
    return reduce(DataFrame.union, pairs).distinct()


def _explode_segment_cells(segments: DataFrame, grid: PolygonGrid) -> DataFrame:
    """Return one row per ``segment`` and cell that it passes through, clipped to the grid extent for each cell size.

    The row count scales with the segment's length rather than the area of its bounding box.
    """
    cell_size = F.col("side")
    bounds = [
        f"min(cell_{a}) * side AS {a}min, (max(cell_{a}) + 1) * side AS {a}max"
        for a in "xy"
    ]
    extents = grid.cells.groupBy("side").agg(
        F.expr(f"struct({', '.join(bounds)}) AS extent")
    )
    cell_sizes = F.explode(F.lit(list(grid.sides)).cast("array<double>"))
    segments = segments.withColumn("side", cell_sizes).join(
        broadcast_if_small(extents.select("side", "extent.*")), "side"
    )
    x1, y1, x2, y2 = (F.col("segment")[field] for field in ("x1", "y1", "x2", "y2"))
    min_y, max_y = F.least(y1, y2), F.greatest(y1, y2)

    def interpolate_x(y: Column, x_if_horizontal: Column) -> Column:
        clamped_y = F.least(F.greatest(y, min_y), max_y)
        return F.coalesce(
            x1 + (x2 - x1) * F.try_divide(clamped_y - y1, y2 - y1), x_if_horizontal
        )

    def explode_clipped_cells(low: Column, high: Column, axis: str) -> Column:
        extent_min = F.col(f"{axis}min")
        extent_max = F.col(f"{axis}max")
        return F.explode(
            geometry.cell_index_range(
                F.greatest(low, extent_min), F.least(high, extent_max), cell_size
            )
        )

    entry_x = interpolate_x(F.col("cell_y") * cell_size, x1)
    exit_x = interpolate_x((F.col("cell_y") + 1) * cell_size, x2)
    # Pad the range slightly to allow for floating-point error in the division.
    tolerance = cell_size / 1024
    return segments.withColumn(
        "cell_y", explode_clipped_cells(min_y, max_y, "y")
    ).withColumn(
        "cell_x",
        explode_clipped_cells(
            F.least(entry_x, exit_x) - tolerance,
            F.greatest(entry_x, exit_x) + tolerance,
            "x",
        ),
    )
