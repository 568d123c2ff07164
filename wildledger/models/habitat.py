"""Habitat suitability model for threatened taxa, based on presence records, elevation and sampling effort.

Opportunistic records are heavily biased towards places that observers visit, so the model estimates a taxon's
share of all records in a grid cell. That share is the product of two terms:

* a niche term: the taxon's record count divided by the effort at similar elevations, smoothed with a
  triangular kernel;
* a regional factor: the ratio of its observed records in the surrounding region to those the niche predicts,
  shrunk towards one when both counts are low (a gamma prior on a Poisson rate).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildledger.config import SensitiveList
from wildledger.functions import geometry
from wildledger.functions import vocabulary as V
from wildledger.models.terrain import fit_terrain, predict_height
from wildledger.operators.skew import salted_join
from wildledger.operators.spatial import CELL_KEY, points
from wildledger.operators.taxa import get_sensitive_taxa
from wildledger.session import materialise, get_shuffle_partitions

THREATENED = SensitiveList(
    name="threatened", threats=("VU", "EN", "CR"), protections=()
)

# Elevations are binned into bands; a record's kernel weight reaches zero at a distance of KERNEL_BANDS.
BAND_METRES = 50
KERNEL_BANDS = 4

# The side length of a region in grid cells, and the pseudo-count that shrinks its regional factor towards one.
REGION_SQUARES = 4
REGIONAL_PRIOR = 5.0

STANDARD_EFFORT = 1000


def habitat_suitability(
    observations: DataFrame,
    taxon_status: DataFrame,
    cell_size: int = 5000,
    taxa: SensitiveList = THREATENED,
) -> DataFrame:
    """Estimate the probability that ``STANDARD_EFFORT`` records in a grid cell would include a taxon.

    Returns one row per listed taxon and visited cell. The probability is zero at elevations far from all of the
    taxon's records. It is also zero, with ``scored`` false, if the taxon has no records or no elevation data.
    """
    height = F.expr(
        "coalesce(altitude_moy, (altitude_min + altitude_max) / 2, altitude_min, altitude_max)"
    )
    present_taxon = F.when(F.col("statut_observation") == V.PRESENT, F.col("cd_ref"))
    point_observations = points(observations, "geom").withColumns(
        {"height": height, "cd_ref": present_taxon}
    )
    cell_taxon_stats = materialise(
        point_observations.withColumns(geometry.grid_cell(cell_size))
        .groupBy(*CELL_KEY, "cd_ref")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count(height) AS n_heights"),
            F.expr("sum(double(height)) AS heights"),
        )
    )
    cells = _build_cell_features(cell_taxon_stats, cell_size)
    listed_taxa = get_sensitive_taxa(taxon_status, taxa)
    record_counts = cell_taxon_stats.join(listed_taxa, "cd_ref", "semi").select(
        "cd_ref", *CELL_KEY, "n_records"
    )
    niche = (
        _smooth_over_bands(record_counts.join(cells, CELL_KEY), "n_records", "cd_ref")
        .join(_smooth_over_bands(cells, "effort"), "band")
        .selectExpr("cd_ref", "band", "n_records / effort AS niche_share")
    )
    scored_taxa = niche.selectExpr("cd_ref", "true AS scored").distinct()
    # Replicate each taxon to every block of cells. The output is larger than both inputs, so partition explicitly.
    n_blocks = get_shuffle_partitions(cells.sparkSession)
    blocks = cells.withColumn(
        "block", F.pmod(F.hash(*CELL_KEY), F.lit(n_blocks))
    ).repartitionById(n_blocks, "block")
    replicated = listed_taxa.join(scored_taxa, "cd_ref", "left").selectExpr(
        "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
    )
    pairs = blocks.join(replicated, "block")
    region = Window.partitionBy(
        "cd_ref", *[F.floor(F.col(axis) / REGION_SQUARES) for axis in CELL_KEY]
    )
    observed = F.sum("n_records").over(region)
    expected = F.sum(F.col("niche_share") * F.col("effort")).over(region)
    share = (
        F.col("niche_share") * (observed + REGIONAL_PRIOR) / (expected + REGIONAL_PRIOR)
    )
    return (
        salted_join(
            materialise(pairs),
            niche,
            ["cd_ref", "band"],
            f"cell_x DIV {REGION_SQUARES}",
            "left",
        )
        .join(record_counts, ["cd_ref", *CELL_KEY], "left")
        .fillna({"n_records": 0, "niche_share": 0, "scored": False})
        .withColumn("suitability", -F.expm1(-STANDARD_EFFORT * share))
        .select(
            "cd_ref",
            *CELL_KEY,
            "elevation",
            "effort",
            "n_records",
            "scored",
            "suitability",
        )
    )


def _build_cell_features(cell_taxon_stats: DataFrame, cell_size: int) -> DataFrame:
    """Compute each grid cell's effort and elevation, imputing missing elevations from nearby cells."""
    cells = (
        cell_taxon_stats.groupBy(*CELL_KEY)
        .agg(
            F.expr("sum(n_records) AS effort"),
            F.expr("try_divide(sum(heights), sum(n_heights)) AS height"),
        )
        .selectExpr(
            "struct(cell_x, cell_y) AS square",
            "effort",
            "height",
            *[f"(cell_{axis} + 0.5D) * {cell_size} AS {axis}" for axis in "xy"],
        )
    )
    predictions = predict_height(
        cells, fit_terrain(cells.filter("height IS NOT NULL")), "square"
    )
    return materialise(
        predictions.selectExpr(
            "square.*",
            "effort",
            "coalesce(height, predicted) AS elevation",
            f"floor(elevation / {BAND_METRES}) AS band",
        )
    )


def _smooth_over_bands(df: DataFrame, value_col: str, *keys: str) -> DataFrame:
    """Sum ``value_col`` over each elevation band and its neighbours, weighted by a triangular kernel."""
    exploded = df.withColumn(
        "offset",
        F.explode(F.sequence(F.lit(1 - KERNEL_BANDS), F.lit(KERNEL_BANDS - 1))),
    )
    return exploded.groupBy(*keys, F.expr("band + offset AS band")).agg(
        F.expr(f"sum({value_col} * ({KERNEL_BANDS} - abs(offset))) AS {value_col}")
    )
