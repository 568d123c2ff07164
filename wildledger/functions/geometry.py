"""Planar geometry functions for 2D WKT, implemented with built-in Spark expressions.

Arguments are column names or SQL expressions. An edge is a struct ``(x1, y1, x2, y2)`` with ``y1 <= y2``.
The predicates only subtract, multiply and compare, so points exactly on a boundary are detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def geometry_type(wkt: str) -> Column:
    """Extract the WKT geometry type, such as ``POINT``."""
    return F.regexp_extract(wkt, r"\A\s*([A-Z]+)", 1)


def has_coordinates(wkt: str) -> Column:
    """Return whether the geometry has coordinates; false for null and EMPTY geometries."""
    return F.col(wkt).rlike("[0-9]").eqNullSafe(True)


def is_point(wkt: str) -> Column:
    """Return whether the geometry is a point, excluding ``POINT EMPTY``."""
    return F.col(wkt).rlike(r"\A\s*POINT\s*\(")


def _vertex_sql(pair: str) -> str:
    x, y = (
        f"try_cast(substring_index(trim({pair}), ' ', {index}) AS DOUBLE)"
        for index in (1, -1)
    )
    return f"struct({x} AS x, {y} AS y)"


def parse_point(wkt: str) -> Column:
    """Parse a WKT point into an ``(x, y)`` struct. The geometry must be a point."""
    return F.expr(
        _vertex_sql(f"substring_index(substring_index({wkt}, '(', -1), ')', 1)")
    )


def _vertices_sql(text: str) -> str:
    pairs = f"regexp_extract_all({text}, '[-+.0-9][-+.0-9eE]* +[-+.0-9][-+.0-9eE]*', 0)"
    return f"transform({pairs}, pair -> {_vertex_sql('pair')})"


def vertices(wkt: str) -> Column:
    """Return all coordinate pairs in WKT order, as an array of ``(x, y)`` structs."""
    return F.expr(_vertices_sql(wkt))


def members(wkt: str) -> Column:
    """Split multipolygon WKT into one fragment per polygon; a single polygon is not split."""
    return F.split(wkt, r"(?<=\))\s*\)\s*,")


def _paths_sql(wkt: str) -> str:
    return f"transform(regexp_extract_all({wkt}, r'\\(([^()]+)\\)', 1), text -> {_vertices_sql('text')})"


def path_starts(wkt: str) -> Column:
    """Return the first vertex of each ring or line."""
    return F.expr(f"transform({_paths_sql(wkt)}, path -> get(path, 0))")


def edges(wkt: str) -> Column:
    """Return the edges of all rings of a polygon or multipolygon, or the segments of a line."""
    forward, backward = (
        f"struct({start}.x AS x1, {start}.y AS y1, {end}.x AS x2, {end}.y AS y2)"
        for start, end in (("path[i]", "next"), ("next", "path[i]"))
    )
    path_edges = f"transform(slice(path, 2, size(path)), (next, i) -> if(path[i].y <= next.y, {forward}, {backward}))"
    return F.expr(f"flatten(transform({_paths_sql(wkt)}, path -> {path_edges}))")


def bounding_box(points: str) -> dict[str, Column]:
    """Return the bounding box columns for an array of ``(x, y)``; all are null if the array is empty."""
    return {
        f"{axis}{bound}": F.expr(f"array_{bound}({points}.{axis})")
        for bound in ("min", "max")
        for axis in "xy"
    }


def _orientation_sql(edge: str, x: str, y: str) -> str:
    """Build the cross product SQL: positive for a point left of the directed edge, negative right, zero if collinear."""
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def covers(boundaries: str, x: str, y: str) -> Column:
    """Return whether a point lies on or inside any of ``boundaries``, each an array of one polygon's edges.

    Uses ray casting: the point is inside if an eastward ray crosses an odd number of edges, which also handles
    holes. Edges entirely north, south or west of the point may be omitted.
    """
    orientation = _orientation_sql("e", x, y)
    # A point on an edge makes the crossing count null, which is treated as covered.
    crossing = f"""CASE WHEN {y} < e.y1 OR {y} > e.y2 THEN 0
                        WHEN {orientation} > 0 THEN if({y} < e.y2, 1, 0)
                        WHEN {orientation} < 0 OR {x} NOT BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) THEN 0 END"""
    return F.expr(
        f"exists({boundaries}, edges -> coalesce(aggregate(edges, 0, (odd, e) -> odd ^ {crossing}), 1) = 1)"
    )


def intersects_boundary(boundaries: str, segment: str) -> Column:
    """Return whether a segment crosses or touches any edge of ``boundaries``."""
    x1, y1, x2, y2 = (f"{segment}.{coord}" for coord in ("x1", "y1", "x2", "y2"))
    return F.expr(
        f"""
        exists(flatten({boundaries}), e ->
                least(e.x1, e.x2) <= greatest({x1}, {x2}) AND least({x1}, {x2}) <= greatest(e.x1, e.x2)
            AND least(e.y1, e.y2) <= greatest({y1}, {y2}) AND least({y1}, {y2}) <= greatest(e.y1, e.y2)
            AND sign({_orientation_sql('e', x1, y1)}) * sign({_orientation_sql('e', x2, y2)}) <= 0
            AND sign({_orientation_sql(segment, 'e.x1', 'e.y1')}) * sign({_orientation_sql(segment, 'e.x2', 'e.y2')}) <= 0)"""
    )


def grid_cell(cell_size: float | Column) -> dict[str, Column]:
    """Return the ``cell_x`` and ``cell_y`` index columns of the grid cell containing ``x``, ``y``."""
    return {f"cell_{axis}": F.floor(F.col(axis) / cell_size) for axis in "xy"}


def cell_index_range(low: Column, high: Column, cell_size: float | Column) -> Column:
    """Return the indexes of the grid cells that an interval overlaps on one axis; null if ``low > high``."""
    return F.when(
        low <= high, F.sequence(F.floor(low / cell_size), F.floor(high / cell_size))
    )
