"""Queries for surrogate keys, public ids and the id ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildledger.functions import rules
from wildledger.operators import keys, ledger
from wildledger.operators.ledger import MODIFIED, PUBLIC_ID, TRANSFORMED
from wildledger.plans import loading, maintenance
from wildledger.queries.common import (
    CONFIG,
    DATASET,
    read_sightings,
    table,
    tables,
    create_scratch_warehouse,
)
from wildledger.reports import audits, reconciliation
from wildledger.sources.versions import in_datasets


def _read_ids_and_ledger(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    raw_sightings, ledger_df = tables(spark, folder, "src_sightings", "id_ledger")
    return raw_sightings.select("id_obs").distinct(), ledger_df


def max_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum observation key, overall and among the rows that a dataset reload would retain."""
    return reconciliation.holdings(
        table(spark, folder, "observations"), DATASET
    ).select("max_key", "max_kept_key")


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Number all sightings in source id order, after the largest key of the other datasets."""
    key_offset = (
        keys.max_key(
            table(spark, folder, "observations").filter(~in_datasets([DATASET])),
            "cle_obs",
        )
        or 0
    )
    return keys.surrogate_keys(
        read_sightings(spark, folder).select("id_obs"), "id_obs", "cle_obs", key_offset
    )


def lookup_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the ledger entry for each sighting."""
    return ledger.lookup_ledger(*_read_ids_and_ledger(spark, folder), DATASET).select(
        "id_obs", "entry.*"
    )


def audit_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last-modified and first-import timestamps that would be written for each sighting."""
    joined_df = ledger.lookup_ledger(*_read_ids_and_ledger(spark, folder), DATASET)
    return joined_df.select(
        "id_obs", *rules.alias_columns(ledger.audit_timestamps(CONFIG.run_time))
    )


def permanent_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sighting's public id and audit timestamps, reused from the ledger or newly generated."""
    assigned_ids = ledger.assign_public_ids(
        *_read_ids_and_ledger(spark, folder), DATASET, CONFIG.run_time
    )
    source_id = F.col("id_obs").cast("string").alias("identifiant_origine")
    return assigned_ids.select(source_id, PUBLIC_ID, "reused_id", MODIFIED, TRANSFORMED)


def random_uuid(spark: SparkSession, folder: str) -> DataFrame:
    """Generate public ids for sightings that have none in the ledger."""
    return (
        permanent_ids(spark, folder)
        .filter("reused_id IS NULL")
        .select("identifiant_origine", PUBLIC_ID)
    )


def refresh_id_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the dataset's ledger entries from its observations and return the full ledger."""
    with create_scratch_warehouse(spark, folder, "observations", "id_ledger").begin(
        "refresh ledger"
    ) as txn:
        loading.refresh_ledger(txn, DATASET)
    return txn.read("id_ledger")


def upsert_id_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all observations into the ledger and return each entry with its merge action."""
    return maintenance.upsert_ledger(
        create_scratch_warehouse(spark, folder, "observations", "id_ledger")
    )


def ledger_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find observations whose public id is missing, duplicated or about to change."""
    return audits.audit_ledger(*tables(spark, folder, "observations", "id_ledger"))
