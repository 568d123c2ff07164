"""Exact radius search that avoids all-pairs comparisons in dense areas.

Each probe (query point) is expanded to the grid cells that its search circle overlaps. Sparse cells are
searched by brute force. Dense cells are checked by the bounding box of their sites: those outside the radius
are pruned, and those fully inside contribute their pre-aggregated weight. Only cells that cross the circle's
boundary or may contain the nearest site are scanned. A cell that fits in memory is searched by recursively
splitting the probes into tiles, summing once the sites in range of a whole tile. Larger cells are subdivided.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildledger.functions import geometry
from wildledger.operators.spatial import CELL_KEY
from wildledger.session import materialise, get_shuffle_partitions

DENSE_CELL_THRESHOLD = 64
MAX_POINTS_IN_MEMORY = 2**15
DIVISIONS = 4
TILE_POINTS = 32


def search_within_radius(
    probes: DataFrame,
    sites: DataFrame,
    radius: float,
    keys: Sequence[str] = (),
    count: bool = True,
    first_side: float | None = None,
    crowded_above: int = DENSE_CELL_THRESHOLD,
    in_memory: int = MAX_POINTS_IN_MEMORY,
) -> DataFrame:
    """For each probe with sites in range, return the ``nearest`` site, its ``distance`` and their total ``weight``.

    Both inputs have ``x``, ``y``, ``owner`` and the ``keys``. A probe matches sites with the same keys and a
    different owner. Probes are identified by ``probe``. Sites have ``site``, which also breaks ties, and
    ``weight``; an owner has at most one site per position and keys. If ``count`` is false, the total is omitted.
    ``first_side`` is the approximate initial cell size and defaults to the radius. Each task holds up to
    ``in_memory`` sites and about as many probes. Neither setting affects the result.
    """
    # Cell sizes are powers of two, so each cell divides exactly into subcells.
    cell_size = 2.0 ** math.ceil(math.log2(first_side or radius))
    # Per probe and cell: `counting` means its weight is yet to be added; `seeking` means it may hold the nearest site.
    probe_cells = probes.selectExpr(
        "probe", "x AS px", "y AS py", "owner AS visitor", f"{count} AS counting", *keys
    )
    for axis in "xy":
        centre = F.col(f"p{axis}")
        cell_indices = geometry.cell_index_range(
            centre - radius, centre + radius, cell_size
        )
        probe_cells = probe_cells.withColumn(f"cell_{axis}", F.explode(cell_indices))
    radius_sq = float(radius) ** 2
    cell_key = [*keys, "owner", *CELL_KEY]
    sites = sites.withColumns(geometry.grid_cell(cell_size))
    dense_cells = materialise(
        _summarise_cells(sites, cell_key).filter(F.col("n_sites") > crowded_above)
    )
    has_dense_cells = not dense_cells.isEmpty()
    results = [
        _brute_force_search(
            probe_cells,
            sites.join(dense_cells, cell_key, "anti") if has_dense_cells else sites,
            cell_key,
            radius_sq,
        )
    ]
    while has_dense_cells:
        candidates = materialise(
            _with_distance_bounds(probe_cells, dense_cells, cell_key, radius_sq)
        )
        results.append(
            candidates.filter(F.col("counting") & (F.col("far") <= radius_sq)).select(
                "probe", "weight"
            )
        )
        needs_partial_count = F.col("counting") & (F.col("far") > radius_sq)
        to_scan = candidates.withColumn("counting", needs_partial_count).filter(
            "counting OR seeking"
        )
        fits_in_memory = F.col("n_sites") <= in_memory
        results.append(
            _search_tiles(
                to_scan.filter(fits_in_memory), sites, cell_key, radius_sq, in_memory
            )
        )
        if has_dense_cells := not dense_cells.filter(~fits_in_memory).isEmpty():
            cell_size /= DIVISIONS
            probe_cells = _expand_to_subcells(
                to_scan.filter(~fits_in_memory), cell_key, cell_size
            )
            sites = materialise(
                sites.join(
                    dense_cells.filter(~fits_in_memory), cell_key, "semi"
                ).withColumns(geometry.grid_cell(cell_size))
            )
            dense_cells = materialise(_summarise_cells(sites, cell_key))
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), results)
        .groupBy("probe")
        .agg(F.min("best").alias("best"), F.sum("weight").alias("weight"))
        .selectExpr(
            "probe",
            "best.site AS nearest",
            "sqrt(best.squared) AS distance",
            *(["weight"] if count else []),
        )
    )


def _summarise_cells(sites: DataFrame, cell_key: list[str]) -> DataFrame:
    bbox = [
        F.expr(f"{bound}({axis}) AS {axis}{bound}")
        for bound in ("min", "max")
        for axis in "xy"
    ]
    return sites.groupBy(*cell_key).agg(
        F.count("*").alias("n_sites"), F.sum("weight").alias("weight"), *bbox
    )


def _join_on_cell(
    probe_cells: DataFrame, targets: DataFrame, cell_key: list[str]
) -> DataFrame:
    """Join on the cell key, excluding the probe's own owner. ``owner`` is a join key only after subdivision."""
    return probe_cells.join(
        targets, [name for name in cell_key if name in probe_cells.columns]
    ).filter("owner <> visitor")


def _brute_force_search(
    probe_cells: DataFrame, sites: DataFrame, cell_key: list[str], radius_sq: float
) -> DataFrame:
    dist_sq = F.expr("(x - px) * (x - px) + (y - py) * (y - py)")
    matches = _join_on_cell(probe_cells, sites, cell_key).filter(dist_sq <= radius_sq)
    return matches.select(
        "probe", "weight", F.struct(dist_sq.alias("squared"), "site").alias("best")
    )


def _with_distance_bounds(
    probe_cells: DataFrame,
    dense_cells: DataFrame,
    cell_key: list[str],
    radius_sq: float,
) -> DataFrame:
    """Add ``near`` and ``far``, the lower and upper bounds on the squared distance to any site in the cell."""
    near = [
        F.expr(f"greatest({axis}min - p{axis}, p{axis} - {axis}max, 0)")
        for axis in "xy"
    ]
    far = [
        F.expr(f"greatest(p{axis} - {axis}min, {axis}max - p{axis})") for axis in "xy"
    ]
    bounds = {
        "near": near[0] * near[0] + near[1] * near[1],
        "far": far[0] * far[0] + far[1] * far[1],
    }
    candidates = (
        _join_on_cell(probe_cells, dense_cells, cell_key)
        .withColumns(bounds)
        .filter(F.col("near") <= radius_sq)
    )
    return candidates.withColumn(
        "seeking", F.col("near") <= F.min("far").over(Window.partitionBy("probe"))
    )


def _expand_to_subcells(
    probe_cells: DataFrame, cell_key: list[str], cell_size: float
) -> DataFrame:
    for axis in "xy":
        cell_indices = geometry.cell_index_range(
            F.col(f"{axis}min"), F.col(f"{axis}max"), cell_size
        )
        probe_cells = probe_cells.withColumn(f"cell_{axis}", F.explode(cell_indices))
    return probe_cells.select("probe", "px", "py", "visitor", "counting", *cell_key)


def _search_tiles(
    probe_cells: DataFrame,
    sites: DataFrame,
    cell_key: list[str],
    radius_sq: float,
    in_memory: int,
) -> DataFrame:
    """Search each cell in memory. Cells with many probes are salted, with their sites replicated to each slice."""

    # Nested functions are pickled by value, so the package need not be installed on the executors.
    def squared_distance_bounds(bbox_min, bbox_max, points):
        below = bbox_min - points
        above = points - bbox_max
        near = np.maximum(below, above).clip(min=0) ** 2
        far = np.minimum(below, above) ** 2
        return near[0] + near[1], far[0] + far[1]

    def squared_distances(probes, points):
        return (probes[0, :, None] - points[0]) ** 2 + (
            probes[1, :, None] - points[1]
        ) ** 2

    def search_cell(probe_table, site_table):
        site_table = site_table.sort_by("site")
        probe_xy = np.stack([probe_table[axis].to_numpy() for axis in ("px", "py")])
        site_xy = np.stack([site_table[axis].to_numpy() for axis in "xy"])
        weights = site_table["weight"].to_numpy()
        totals, min_dist_sq, nearest = (
            np.zeros(len(probe_table), dtype)
            for dtype in (np.int64, np.float64, np.int64)
        )
        # Each tile tracks `boundary` sites, in range of only part of the tile, and nearest-neighbour `candidates`.
        stack = [
            (
                np.arange(len(probe_table)),
                np.arange(len(site_table)),
                np.arange(len(site_table)),
            )
        ]
        while stack:
            tile, boundary, candidates = stack.pop()
            tile_xy = probe_xy.take(tile, axis=1)
            bbox_min = tile_xy.min(axis=1, keepdims=True)
            bbox_max = tile_xy.max(axis=1, keepdims=True)
            near, far = squared_distance_bounds(
                bbox_min, bbox_max, site_xy.take(boundary, axis=1)
            )
            totals[tile] += weights[boundary[far <= radius_sq]].sum()
            boundary = boundary[(near <= radius_sq) & (far > radius_sq)]
            near, far = squared_distance_bounds(
                bbox_min, bbox_max, site_xy.take(candidates, axis=1)
            )
            candidates = candidates[near <= far.min()]
            if len(tile) > TILE_POINTS:
                sorted_by_longest_axis = tile[
                    tile_xy[(bbox_max - bbox_min).argmax()].argsort()
                ]
                stack += [
                    (half, boundary, candidates)
                    for half in np.array_split(sorted_by_longest_axis, 2)
                ]
            else:
                totals[tile] += (
                    squared_distances(tile_xy, site_xy.take(boundary, axis=1))
                    <= radius_sq
                ) @ weights[boundary]
                dist_sq = squared_distances(tile_xy, site_xy.take(candidates, axis=1))
                min_dist_sq[tile], nearest[tile] = (
                    dist_sq.min(axis=1),
                    candidates[dist_sq.argmin(axis=1)],
                )
        columns = [
            probe_table["probe"],
            totals * probe_table["counting"].to_numpy(),
            min_dist_sq,
            site_table["site"].take(nearest),
        ]
        return pa.table(columns, ["probe", "weight", "squared", "site"]).filter(
            min_dist_sq <= radius_sq
        )

    slice_counts = materialise(
        probe_cells.groupBy(*cell_key).agg(
            F.ceil(F.count("*") / (in_memory / 4)).alias("n_slices")
        )
    )
    salted_probes = probe_cells.join(slice_counts, cell_key).selectExpr(
        *cell_key,
        "pmod(xxhash64(probe), n_slices) AS slice",
        "probe",
        "px",
        "py",
        "counting",
    )
    replicated_sites = sites.join(slice_counts, cell_key).selectExpr(
        *cell_key,
        "explode(sequence(0L, n_slices - 1)) AS slice",
        "site",
        "x",
        "y",
        "weight",
    )
    num_partitions = get_shuffle_partitions(sites.sparkSession)
    grouped_probes, grouped_sites = (
        df.select(
            F.struct(*cell_key, "slice").alias("task"), *df.columns[len(cell_key) + 1 :]
        )
        .repartition(num_partitions, "task")
        .groupBy("task")
        for df in (salted_probes, replicated_sites)
    )
    types = dict(probe_cells.dtypes) | dict(replicated_sites.dtypes)
    schema = (
        f"probe {types['probe']}, weight long, squared double, site {types['site']}"
    )
    results = grouped_probes.cogroup(grouped_sites).applyInArrow(search_cell, schema)
    return results.selectExpr("probe", "weight", "struct(squared, site) AS best")
