"""Queries for taxon codes and the taxon list."""

from pyspark.sql import DataFrame, SparkSession

from wildledger.operators import harmonise, taxa
from wildledger.operators.sightings import is_invalid
from wildledger.plans import maintenance
from wildledger.queries.common import (
    CONFIG,
    read_sightings,
    table,
    tables,
    create_scratch_warehouse,
)
from wildledger.reports import source_quality


def resolve_taxon(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each sighting's accepted taxon code and cited name, flagging codes that cannot be parsed."""
    return (
        taxa.resolve_taxon(read_sightings(spark, folder), table(spark, folder, "taxa"))
        .withColumns(
            {
                "bad_code": is_invalid("cd_nom"),
                **harmonise.taxon_columns(CONFIG.taxon_list_version),
            }
        )
        .select("id_obs", "cd_nom", "cd_ref", "bad_code", "version_taxref", "nom_cite")
    )


def unresolved_taxon_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find the taxon names of sightings with an unresolved code, suggesting a code where the name is unambiguous."""
    return source_quality.find_unresolved_taxon_names(
        *tables(spark, folder, "src_sightings", "taxa")
    )


def upgrade_taxon_version(spark: SparkSession, folder: str) -> DataFrame:
    """Upgrade all observations to the current taxon list and return their taxon columns and upgrade outcomes."""
    target = create_scratch_warehouse(spark, folder, "observations")
    outcomes = maintenance.upgrade_taxon_list(
        target, table(spark, folder, "taxa"), CONFIG.taxon_list_version
    )
    return (
        target.read("observations")
        .select("cle_obs", "cd_nom", "cd_ref", "version_taxref")
        .join(outcomes, "cle_obs")
    )


def resolve_synonym_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each taxon name to its accepted name by following its synonym chain."""
    return taxa.resolve_synonym_chains(table(spark, folder, "taxa"))


def taxon_tree_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up observation counts through the taxonomic tree."""
    return taxa.roll_up_tree(*tables(spark, folder, "observations", "taxa"))
