"""Streaming ingestion into the shared tables.

These streams keep no state in Spark. They look up existing records in the warehouse, which batch imports
also write to, so a stream and an import of the same dataset always agree on a record's identity.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wildledger import schemas
from wildledger.config import ImportConfig
from wildledger.functions import rules
from wildledger.operators import harmonise, ledger, sightings
from wildledger.operators.keys import max_key
from wildledger.plans import loading
from wildledger.session import run_concurrently, materialise
from wildledger.sources.tables import Source
from wildledger.sources.warehouse import Transaction, Warehouse
from wildledger.streaming import buckets
from wildledger.streaming.feed import Feed, start

Clock = Callable[[], datetime]
WALL_CLOCK: Clock = partial(datetime.now, UTC)

# Commit metadata keys: the cached maximum observation key, and the latest table folders when it was computed.
_LAST_KEY = "last_key"
_LAST_KEY_AS_OF = "last_key_as_of"
_KEYED_TABLES = ("observations", "observation_people")


def _build_stream_name(job: str, dataset_id: str) -> str:
    """Build a path-safe stream name by hashing the dataset id, which may contain any character."""
    return f"{job}-{sha256(dataset_id.encode()).hexdigest()[:16]}"


def _bucket_by_source_id() -> Column:
    return buckets.bucket_by_id(rules.source_id(F.col("identifiant_origine")))


def _read_existing_rows(
    txn: Transaction, dataset_id: str, batch_df: DataFrame, *tables: str
) -> list[DataFrame]:
    """Read the dataset's rows that match the batch's source ids from each table.

    Files written by streams are pruned by bucket, and files written by imports by their min/max id statistics.
    """
    id_col = "identifiant_origine"
    ids_df = batch_df.select(F.col("id_obs").cast("string").alias(id_col))
    bucket_ids, min_id, max_id = ids_df.agg(
        F.collect_set(_bucket_by_source_id()), F.min(id_col), F.max(id_col)
    ).first()
    dfs = [
        txn.read(table, [dataset_id], bucket_ids).filter(
            F.col(id_col).between(min_id, max_id)
        )
        for table in tables
    ]
    return [df.join(ids_df.distinct(), id_col, "semi") for df in dfs]


def _upsert_id_ledger(txn: Transaction, dataset_id: str, df: DataFrame) -> None:
    """Upsert id mappings into the ledger. ``df`` is read more than once, so it must already be materialised."""
    entries_df = df.select(*schemas.ID_LEDGER.names)
    buckets.upsert(
        txn,
        "id_ledger",
        entries_df,
        ledger.ENTRY_KEY,
        _bucket_by_source_id(),
        [dataset_id],
    )


def _get_latest_folders(txn: Transaction) -> list[list[str]]:
    return [txn.folders(table)[-1:] for table in _KEYED_TABLES]


def _get_max_observation_key(txn: Transaction) -> int:
    """Return the maximum key across observations and observer links.

    Links are included so that a new record cannot inherit the observers of an orphaned link. The value is
    cached between batches and recomputed only after another job has written to those tables.
    """
    if txn.notes.get(_LAST_KEY_AS_OF) == _get_latest_folders(txn):
        return txn.notes[_LAST_KEY]
    observations_df, links_df = (
        txn.read(table).select("cle_obs") for table in _KEYED_TABLES
    )
    return max_key(observations_df.union(links_df), "cle_obs") or 0


def stream_observations(
    feed: Feed,
    target: Warehouse,
    lookups: Source,
    config: ImportConfig,
    clock: Clock = WALL_CLOCK,
) -> StreamingQuery:
    """Append each new sighting to the observations and the ledger, or to ``stream_quarantine`` if it is invalid.

    ``lookups`` provides the taxon list and the places. Observer links, zone relations and publication are
    deferred to the next batch import, which preserves the public ids assigned here. Streams are long-running, so
    each batch takes its timestamp from ``clock`` rather than ``config.run_time``.
    """
    dataset_id = config.dataset_id

    def quarantine_invalid_sightings(txn: Transaction, batch_df: DataFrame) -> None:
        bucket = buckets.bucket_by_id("id_obs")
        quarantined_df = txn.read(
            "stream_quarantine",
            [dataset_id],
            buckets.get_affected_buckets(batch_df, bucket),
        )
        invalid_df = sightings.get_invalid_sightings(batch_df).join(
            quarantined_df, "id_obs", "anti"
        )
        txn.append(
            "stream_quarantine",
            invalid_df.withColumn("jdd_id", F.lit(dataset_id)),
            [dataset_id],
            bucket,
        )

    def append_observations(txn: Transaction, batch_df: DataFrame) -> None:
        batch_config = replace(config, run_time=clock())
        existing_df, ledger_df = _read_existing_rows(
            txn, dataset_id, batch_df, "observations", "id_ledger"
        )
        existing_ids_df, lookup_tables, prev_max_key = run_concurrently(
            txn.spark,
            lambda: materialise(
                existing_df.select(
                    rules.source_id(F.col("identifiant_origine")).alias("id_obs")
                )
            ),
            lambda: loading.prepare_lookups(
                txn, lookups.read("src_places"), lookups, batch_config
            ),
            lambda: _get_max_observation_key(txn),
        )
        new_df = harmonise.conform_observations(
            batch_df.join(existing_ids_df, "id_obs", "anti"),
            lookup_tables,
            ledger_df,
            batch_config,
            prev_max_key,
        )
        new_max_key = F.greatest(F.max("cle_obs"), F.lit(prev_max_key))
        txn.append(
            "observations",
            new_df,
            [dataset_id],
            _bucket_by_source_id(),
            {_LAST_KEY: new_max_key},
        )
        txn.note(_LAST_KEY_AS_OF, _get_latest_folders(txn))
        _upsert_id_ledger(
            txn,
            dataset_id,
            txn.read("observations", [dataset_id]).filter(
                F.col("cle_obs") > prev_max_key
            ),
        )

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        run_concurrently(
            txn.spark,
            lambda: append_observations(txn, batch_df),
            lambda: quarantine_invalid_sightings(txn, batch_df),
        )

    return start(
        feed.read(target.spark),
        feed,
        target,
        _build_stream_name("observations", dataset_id),
        apply_batch,
    )


def stream_ledger(
    feed: Feed, target: Warehouse, dataset_id: str, clock: Clock = WALL_CLOCK
) -> StreamingQuery:
    """Assign a public id to each incoming source id that has none, and append delivery counts to ``deliveries``."""

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        key_exprs = {
            "jdd_id": F.lit(dataset_id),
            "identifiant_origine": F.col("id_obs").cast("string"),
        }
        counts_df = (
            batch_df.groupBy("id_obs")
            .agg(F.count("*").alias("n_deliveries"))
            .withColumns(key_exprs)
        )
        txn.append("deliveries", counts_df, [dataset_id])
        (ledger_df,) = _read_existing_rows(txn, dataset_id, batch_df, "id_ledger")
        with_ids_df = ledger.assign_public_ids(
            counts_df, ledger_df, dataset_id, clock()
        )
        _upsert_id_ledger(
            txn, dataset_id, materialise(with_ids_df.filter("reused_id IS NULL"))
        )

    ids_df = feed.read(target.spark).select("id_obs").filter("id_obs IS NOT NULL")
    return start(
        ids_df, feed, target, _build_stream_name("ledger", dataset_id), apply_batch
    )
