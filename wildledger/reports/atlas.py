"""Species distribution reports: inventories, grid maps, trends and ranges from all datasets' point observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildledger.functions import geometry
from wildledger.functions import vocabulary as V
from wildledger.operators import spatial
from wildledger.operators.graph import with_connected_component
from wildledger.operators.people import filter_observer_links
from wildledger.operators.spatial import CELL_KEY
from wildledger.session import materialise

# Edges are partitioned into tiles of this many cells per side, so most patches are resolved within a single task.
_TILE_SQUARES = 64


def filter_presence_points(observations: DataFrame) -> DataFrame:
    """Return the point observations where the taxon was present, with ``x`` and ``y`` columns."""
    return spatial.points(
        observations.filter(F.col("statut_observation") == V.PRESENT), "geom"
    )


def build_zone_inventory(observations: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the species list for each zone."""
    return (
        spatial.join_covering_polygons(
            filter_presence_points(observations).filter("cd_ref IS NOT NULL"),
            spatial.build_zone_grid(zones),
        )
        .groupBy("zone_id", "cd_ref")
        .agg(
            F.expr("count(*) AS n_observations"),
            F.expr("count(DISTINCT jdd_id) AS n_datasets"),
            F.expr("min(date_debut) AS first_date"),
            F.expr("max(date_debut) AS last_date"),
            F.expr("max(denombrement_max) AS max_count"),
        )
    )


def build_grid_atlas(
    observations: DataFrame,
    links: DataFrame,
    cell_sizes: Sequence[int] = (1000, 10_000),
) -> DataFrame:
    """Return observation, taxon and observer counts and the most recorded taxon per cell size and occupied cell."""
    cell_keys = ["cell_size", *CELL_KEY]

    def assign_grid_cells(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("cell_size", F.explode(F.lit(list(cell_sizes))))
        return exploded.withColumns(geometry.grid_cell(F.col("cell_size")))

    presence_points = filter_presence_points(observations).select(
        "cle_obs", "cd_ref", "x", "y"
    )
    richness = (
        assign_grid_cells(presence_points)
        .groupBy(*cell_keys, "cd_ref")
        .count()
        .groupBy(*cell_keys)
        .agg(
            F.expr("sum(count) AS n_observations"),
            F.expr("count(cd_ref) AS n_taxa"),
            F.expr(
                "min_by(cd_ref, struct(-count, cd_ref)) FILTER (WHERE cd_ref IS NOT NULL) AS top_taxon"
            ),
        )
    )
    observers = assign_grid_cells(
        presence_points.join(filter_observer_links(links), "cle_obs")
    )
    observer_counts = observers.groupBy(*cell_keys).agg(
        F.count_distinct("id_personne").alias("n_observers")
    )
    return richness.join(observer_counts, cell_keys, "left").selectExpr(
        *cell_keys,
        "n_observations",
        "n_taxa",
        "coalesce(n_observers, 0) AS n_observers",
        "top_taxon",
    )


def compute_yearly_occupancy(
    observations: DataFrame, cell_size: int = 1000
) -> DataFrame:
    """Compute the fraction of surveyed cells occupied per taxon and year, along with the previous year's value."""
    present_taxon = F.when(F.col("statut_observation") == V.PRESENT, F.col("cd_ref"))
    surveyed_cells = materialise(
        spatial.points(observations.filter("date_debut IS NOT NULL"), "geom")
        .withColumns(
            {
                "obs_year": F.year("date_debut"),
                "cd_ref": present_taxon,
                **geometry.grid_cell(cell_size),
            }
        )
        .select("obs_year", *CELL_KEY, "cd_ref")
        .distinct()
    )
    surveyed_counts = surveyed_cells.groupBy("obs_year").agg(
        F.count_distinct(*CELL_KEY).alias("n_surveyed")
    )
    previous_year_window = (
        Window.partitionBy("cd_ref").orderBy("obs_year").rangeBetween(-1, -1)
    )
    return (
        surveyed_cells.filter("cd_ref IS NOT NULL")
        .groupBy("cd_ref", "obs_year")
        .agg(F.count("*").alias("n_occupied"))
        .join(surveyed_counts, "obs_year")
        .selectExpr(
            "cd_ref",
            "obs_year",
            "n_occupied",
            "n_surveyed",
            "n_occupied / n_surveyed AS occupancy",
        )
        .withColumn("previous_occupancy", F.max("occupancy").over(previous_year_window))
    )


def find_range_patches(observations: DataFrame, cell_size: int = 2000) -> DataFrame:
    """Split each taxon's range into patches: connected components of cells that share a side or a corner."""
    occupied_cells = materialise(
        filter_presence_points(observations)
        .filter("cd_ref IS NOT NULL")
        .withColumns(geometry.grid_cell(cell_size))
        .groupBy(F.struct("cd_ref", *CELL_KEY).alias("node"))
        .count()
    )
    # Edges are undirected, so only four of the eight neighbour offsets are needed.
    neighbours_sql = ", ".join(
        f"struct(node.cd_ref, node.cell_x + {dx} AS cell_x, node.cell_y + {dy} AS cell_y)"
        for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    edges = (
        occupied_cells.selectExpr(
            "node", f"explode(array({neighbours_sql})) AS neighbour"
        )
        .join(occupied_cells.selectExpr("node AS neighbour"), "neighbour", "semi")
        .repartition(
            F.col("node.cd_ref"),
            *[F.floor(F.col(f"node.{axis}") / _TILE_SQUARES) for axis in CELL_KEY],
        )
    )
    return (
        with_connected_component(occupied_cells, edges)
        .groupBy("component")
        .agg(
            F.min("node").alias("anchor"),
            F.count("*").alias("n_squares"),
            F.sum("count").alias("n_observations"),
        )
        .selectExpr(
            "anchor.cd_ref",
            "anchor.cell_x AS anchor_x",
            "anchor.cell_y AS anchor_y",
            "n_squares",
            "n_observations",
        )
    )
