"""Queries for sensitivity classification and open-data publication."""

from pyspark.sql import DataFrame, SparkSession

from wildledger.config import Publication, SensitiveList
from wildledger.plans import maintenance
from wildledger.queries.common import (
    CONFIG,
    DATASET,
    table,
    tables,
    create_scratch_warehouse,
)
from wildledger.reports import audits


def reclassify_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the dataset's threatened and protected taxa as withheld and return every observation's sensitivity."""
    target = create_scratch_warehouse(spark, folder, "observations")
    maintenance.reclassify_sensitivity(
        target,
        DATASET,
        table(spark, folder, "taxon_status"),
        SensitiveList(),
        CONFIG.run_time,
    )
    sensitivity_columns = [
        "sensi_date_attribution",
        "sensi_niveau",
        "sensi_referentiel",
        "sensi_version_referentiel",
    ]
    return target.read("observations").select(
        "cle_obs", "sensible", *sensitivity_columns
    )


def count_by_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Count observations by sensitivity level."""
    return audits.count_by_sensitivity(table(spark, folder, "observations"))


def sensitive_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct cited names of withheld observations."""
    return audits.get_withheld_names(table(spark, folder, "observations"))


def refresh_published(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute and return the table of published observations."""
    target = create_scratch_warehouse(spark, folder, "observations")
    maintenance.refresh_published(target, Publication())
    return target.read("published")


def publish_blurred(spark: SparkSession, folder: str) -> DataFrame:
    """Export the open-data files, with sensitive locations blurred, and read them back."""
    target = create_scratch_warehouse(spark, folder, "observations")
    maintenance.export_open_data(target)
    return target.read("open_data")


def export_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Export the public observations as denormalised records for external portals, and read them back."""
    target = create_scratch_warehouse(
        spark, folder, "observations", "datasets", "observation_people", "people"
    )
    maintenance.export_occurrences(target, *tables(spark, folder, "taxa", "zones"))
    return target.read("occurrences")
