"""Maintain the ledger, which keeps each record's public id and audit timestamps stable across imports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.functions import rules
from wildledger.operators.bucketing import merge_by_key

ENTRY_KEY = ["jdd_id", "identifiant_origine"]
PUBLIC_ID = "identifiant_permanent"
MODIFIED = "dee_date_derniere_modification"
TRANSFORMED = "dee_date_transformation"
LEDGER_VALUE_COLUMNS = [PUBLIC_ID, MODIFIED, TRANSFORMED]


def lookup_ledger(
    sightings: DataFrame,
    ledger: DataFrame,
    dataset_id: str,
    num_buckets: int | None = None,
) -> DataFrame:
    """Add ``entry``, the matching ledger entry for each deduplicated sighting, or null.

    The ledger's string ids are parsed to integers rather than the reverse, to avoid reshuffling sightings already
    partitioned by ``id_obs``. If the sightings are bucketed, the entries use the same ``num_buckets``.
    When entries conflict, one with a public id takes precedence.
    """
    entries = (
        ledger.filter(F.col("jdd_id") == dataset_id)
        .select(
            rules.source_id(F.col("identifiant_origine")).alias("id_obs"),
            F.struct(*LEDGER_VALUE_COLUMNS).alias("entry"),
        )
        .filter("id_obs IS NOT NULL")
    )
    return sightings.join(
        merge_by_key(entries, "id_obs", _deduplicate_entries, num_buckets).hint(
            "merge"
        ),
        "id_obs",
        "left",
    )


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("id_obs").agg(F.max("entry").alias("entry"))


def audit_timestamps(run_time: datetime) -> rules.Columns:
    """Return audit columns that preserve a known record's modified time (even null) and any first-import time."""
    entry, now = F.col("entry"), F.lit(run_time)
    return {
        MODIFIED: F.when(entry[PUBLIC_ID].isNull(), now).otherwise(entry[MODIFIED]),
        TRANSFORMED: F.coalesce(entry[TRANSFORMED], now),
    }


def assign_public_ids(
    sightings: DataFrame,
    ledger: DataFrame,
    dataset_id: str,
    run_time: datetime,
    num_buckets: int | None = None,
) -> DataFrame:
    """Add the public id and audit timestamps, reused or generated, and ``reused_id``, the ledger's id or null.

    New ids are non-deterministic. Write the result once and derive everything else from the stored rows.
    """
    reused_id = F.col("entry")[PUBLIC_ID]
    columns = {
        PUBLIC_ID: F.coalesce(reused_id, F.uuid()),
        "reused_id": reused_id,
        **audit_timestamps(run_time),
    }
    return (
        lookup_ledger(sightings, ledger, dataset_id, num_buckets)
        .withColumns(columns)
        .drop("entry")
    )


def build_ledger_entries(
    observations: DataFrame, global_sort: bool = True
) -> DataFrame:
    """Return one entry per observation, sorted by ``cle_obs`` globally or, to avoid a shuffle, within partitions."""
    ordered = (
        observations.orderBy("cle_obs")
        if global_sort
        else observations.sortWithinPartitions("cle_obs")
    )
    return ordered.select(*ENTRY_KEY, *LEDGER_VALUE_COLUMNS)


def merge_ledger(ledger: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert observations into the ledger, adding each key's ``action``: inserted, retained, updated or unchanged.

    Non-null values from the observation with the lowest ``cle_obs`` overwrite the ledger's values.
    """
    values = F.struct(*LEDGER_VALUE_COLUMNS)
    incoming = (
        observations.dropna(subset=ENTRY_KEY)
        .groupBy(*ENTRY_KEY)
        .agg(F.min_by(values, "cle_obs").alias("new"))
    )
    existing = ledger.groupBy(*ENTRY_KEY).agg(F.max(values).alias("old"))
    new, old = F.col("new"), F.col("old")
    merged = [
        F.coalesce(new[name], old[name]).alias(name) for name in LEDGER_VALUE_COLUMNS
    ]
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(F.struct(*merged) == old, "unchanged")
        .otherwise("updated")
    )
    return incoming.join(existing, ENTRY_KEY, "full").select(
        *ENTRY_KEY, *merged, action.alias("action")
    )
