"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.functions import geometry, rules, text
from wildledger.operators.spatial import points
from wildledger.operators.taxa import resolve_taxon
from wildledger.session import materialise

# 2^14 entries keep the standard error of distinct counts under 1%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_PAIR_BLOCKS = 8


def estimate_commune_richness(raw_sightings: DataFrame, taxa: DataFrame) -> DataFrame:
    """Estimate distinct taxa and observers per declared commune and year. A null year marks the all-years rollup."""
    sightings = (
        resolve_taxon(raw_sightings, taxa)
        .select(
            "id_obs",
            "code_insee",
            F.year(rules.sighting_day()).alias("obs_year"),
            "cd_ref",
            "observateur",
        )
        .filter("obs_year IS NOT NULL AND code_insee <> ''")
        .distinct()
    )
    yearly_sketches = (
        sightings.select(
            "*",
            F.posexplode_outer(text.parse_id_list(F.col("observateur"))).alias(
                "index", "observer"
            ),
        )
        .groupBy("code_insee", "obs_year")
        .agg(
            F.expr("count_if(coalesce(index, 0) = 0) AS n"),
            F.hll_sketch_agg("cd_ref", SKETCH_BITS).alias("taxa"),
            F.hll_sketch_agg("observer", SKETCH_BITS).alias("observers"),
        )
    )
    return yearly_sketches.groupingSets(
        [["code_insee", "obs_year"], ["code_insee"]], "code_insee", "obs_year"
    ).agg(
        F.expr("sum(n) AS n_sightings"),
        F.expr("hll_sketch_estimate(hll_union_agg(taxa)) AS approx_taxa"),
        F.expr("hll_sketch_estimate(hll_union_agg(observers)) AS approx_observers"),
    )


def estimate_altitude_quantiles(raw_sightings: DataFrame, taxa: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th elevation percentiles for each taxon."""
    return (
        resolve_taxon(raw_sightings, taxa)
        .select("id_obs", "cd_ref", rules.usable_elevation().alias("elevation"))
        .filter("cd_ref IS NOT NULL AND elevation IS NOT NULL")
        .distinct()
        .groupBy("cd_ref")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(
                "elevation", [0.05, 0.5, 0.95], QUANTILE_ACCURACY
            ).alias("at"),
        )
        .selectExpr("cd_ref", "n", "at[0] AS p05", "at[1] AS p50", "at[2] AS p95")
    )


def estimate_dataset_overlap(
    observations: DataFrame, cell_size: int = 10_000
) -> DataFrame:
    """Estimate distinct (taxon, grid cell) counts for every dataset pair: each side, their union and intersection.

    Observations are scanned once to build one theta sketch per dataset. The sketches are self-joined in blocks,
    so no single task receives all of them.
    """
    sketches = materialise(
        points(observations.dropna(subset=["jdd_id", "cd_ref"]), "geom")
        .withColumns(geometry.grid_cell(cell_size))
        .groupBy("jdd_id")
        .agg(
            F.expr(
                f"theta_sketch_agg(xxhash64(cd_ref, cell_x, cell_y), {SKETCH_BITS}) AS sketch"
            )
        )
    )
    left, right = (
        sketches.selectExpr(
            f"jdd_id AS jdd_{side}",
            f"sketch AS {side}",
            f"pmod(hash(jdd_id), {_PAIR_BLOCKS}) AS block_{side}",
            f"explode(sequence(0, {_PAIR_BLOCKS - 1})) AS block_{other_side}",
        )
        for side, other_side in ("ab", "ba")
    )
    return (
        left.join(right, ["block_a", "block_b"])
        .filter("jdd_a < jdd_b")
        .selectExpr(
            "jdd_a",
            "jdd_b",
            "theta_sketch_estimate(a) AS n_a",
            "theta_sketch_estimate(b) AS n_b",
            f"theta_sketch_estimate(theta_union(a, b, {SKETCH_BITS})) AS n_union",
            "theta_sketch_estimate(theta_intersection(a, b)) AS n_shared",
        )
    )
