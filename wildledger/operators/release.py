"""Prepare observations for public release by blurring sensitive positions and masking anonymous observers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.functions import vocabulary as V
from wildledger.operators.ledger import PUBLIC_ID
from wildledger.operators.people import filter_observer_links
from wildledger.operators.skew import find_duplicate_keys
from wildledger.operators.spatial import (
    build_commune_grid,
    join_covering_polygons,
    points,
)
from wildledger.operators.taxa import resolve_lineages

ANONYMOUS = "ANONYME"

# Taxonomic ranks included in exported records, mapped to their codes in the taxon list.
EXPORTED_RANKS = {"genus": "GN", "family": "FM", "kingdom": "KD"}

# Labels are first concatenated within blocks of person ids that differ only in this many low-order bits.
_PERSON_BLOCK_BITS = 16


def blur_positions(observations: DataFrame, cell_size: int = 10_000) -> DataFrame:
    """Return publishable point observations, keeping open positions exact and snapping sensitive ones to cell centres.

    Observations are excluded unless their sensitivity level is known to allow release.
    """
    level = F.col("sensi_niveau")
    is_open = level == V.OPEN_LEVEL
    centres = {
        axis: F.floor(F.col(axis) / cell_size) * cell_size + cell_size / 2
        for axis in "xy"
    }
    return points(
        observations.filter(level.isin(V.OPEN_LEVEL, *V.BLURRED_LEVELS)), "geom"
    ).select(
        "cle_obs",
        "cd_ref",
        F.year("date_debut").alias("obs_year"),
        *[
            F.when(is_open, F.col(axis)).otherwise(centre).alias(axis)
            for axis, centre in centres.items()
        ],
        F.when(is_open, V.NO).otherwise(V.YES).alias("dee_floutage"),
    )


def build_observer_credits(
    observations: DataFrame, links: DataFrame, people: DataFrame
) -> DataFrame:
    """Return each observation's observer count and credit line. Observers are named only with explicit consent.

    Labels are aggregated in two stages over bounded blocks, so sorting stays distributed even for an observation
    with very many observers. The final stage only concatenates the blocks.
    """
    may_be_named = ~F.col("anonymiser") & (F.col("identite") != "")
    labels = people.select(
        "id_personne",
        F.when(may_be_named, F.col("identite")).otherwise(ANONYMOUS).alias("label"),
    )
    credit_parts = (
        filter_observer_links(links)
        .join(labels, "id_personne")
        .groupBy(
            "cle_obs", F.shiftright("id_personne", _PERSON_BLOCK_BITS).alias("block")
        )
        .agg(F.expr("sort_array(collect_set(struct(id_personne, label))) AS team"))
        .groupBy("cle_obs")
        .agg(
            F.expr("sum(size(team)) AS n_observers"),
            F.expr(
                "sort_array(collect_list(struct(block, array_join(team.label, ', ') AS text))) AS pieces"
            ),
        )
    )
    return (
        observations.select("cle_obs")
        .join(credit_parts, "cle_obs", "left")
        .selectExpr(
            "cle_obs",
            "coalesce(n_observers, 0) AS n_observers",
            "array_join(pieces.text, ', ') AS credits",
        )
    )


def get_open_observations(observations: DataFrame) -> DataFrame:
    """Return open observations, setting ``id_problem`` if the public id is null or used by any other observation."""
    duplicate_ids = find_duplicate_keys(
        observations.dropna(subset=[PUBLIC_ID]), [PUBLIC_ID], "cle_obs"
    )
    id_problem = f"CASE WHEN {PUBLIC_ID} IS NULL THEN 'missing' WHEN group_size > 1 THEN 'shared' END AS id_problem"
    is_open = F.col("sensi_niveau") == V.OPEN_LEVEL
    return (
        observations.filter(is_open)
        .join(duplicate_ids, PUBLIC_ID, "left")
        .selectExpr(*observations.columns, id_problem)
    )


def occurrences(
    observations: DataFrame,
    taxa: DataFrame,
    zones: DataFrame,
    registry: DataFrame,
    links: DataFrame,
    people: DataFrame,
) -> DataFrame:
    """Denormalise observations with their dataset, lineage, commune and credits where available."""
    taxon_names = taxa.join(
        resolve_lineages(taxa, EXPORTED_RANKS), "cd_nom"
    ).selectExpr("cd_nom AS cd_ref", "lb_nom AS taxon_name", *EXPORTED_RANKS)
    commune_matches = join_covering_polygons(
        points(observations, "geom"), build_commune_grid(zones)
    )
    communes = commune_matches.groupBy("cle_obs").agg(
        F.min("code").alias("commune_code")
    )
    detail_cols = [
        "statut_observation",
        "date_debut",
        "geom",
        "commune_code",
        "credits",
    ]
    return (
        observations.join(
            registry.selectExpr("jdd_id", "jdd_code AS dataset_name"), "jdd_id", "left"
        )
        .join(taxon_names, "cd_ref", "left")
        .join(communes, "cle_obs", "left")
        .join(build_observer_credits(observations, links, people), "cle_obs")
        .select(
            PUBLIC_ID,
            "dataset_name",
            "nom_cite",
            "taxon_name",
            *EXPORTED_RANKS,
            *detail_cols,
        )
    )
