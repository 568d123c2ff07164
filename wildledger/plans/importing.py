"""End-to-end import: staging and loading in a single resumable warehouse transaction."""

from pyspark.sql import SparkSession

from wildledger.config import ImportConfig
from wildledger.plans.loading import LoadReport, load
from wildledger.plans.staging import (
    FaultySightings,
    rebuild_observer_bridge,
    quarantine_invalid_sightings,
    reconcile_people,
    snapshot_source_tables,
)
from wildledger.session import scratch_scope
from wildledger.sources.files import Folder
from wildledger.sources.tables import ParquetSource, Source, open_source
from wildledger.sources.warehouse import Transaction, Warehouse, open_warehouse


def import_dataset(
    spark: SparkSession,
    source: Source | str,
    target: Warehouse | str,
    config: ImportConfig,
    lookups: str | None = None,
) -> LoadReport:
    """Import or re-import ``source`` so that the target's dataset ``config.dataset_id`` mirrors it.

    ``lookups`` is the Parquet folder with the taxon list and the zones; it defaults to the source folder.
    Previously imported records keep their public ids and audit timestamps. All tables are committed
    atomically, so readers see no changes if the import fails.
    """
    source = open_source(spark, source)
    if lookups is None and not isinstance(source, ParquetSource):
        raise ValueError(
            "Name the folder of the lookup tables when the source is not a Parquet folder"
        )
    settings = {
        "config": config.to_dict(),
        "lookups": Folder(spark, lookups or source.folder).path,
    }
    txn = open_warehouse(spark, target).begin("import")
    snapshot_source_tables(txn, source)
    # Once the snapshots are written, the rest of the import no longer needs the source.
    txn.make_resumable(settings)
    return _finish_import(txn)


def resume_import(spark: SparkSession, target: Warehouse | str) -> LoadReport | None:
    """Resume the interrupted import in ``target``, or return None if there is none.

    Reuses the original settings and run time, and keeps the tables already written and their generated public ids.
    """
    txn = open_warehouse(spark, target).unfinished()
    return None if txn is None else _finish_import(txn)


def _finish_import(txn: Transaction) -> LoadReport:
    config = ImportConfig.from_dict(txn.settings["config"])
    with scratch_scope(txn.spark), txn:
        try:
            quarantine_invalid_sightings(txn, config)
        except FaultySightings:
            txn.abandon()
            raise
        lookups = ParquetSource(txn.spark, txn.settings["lookups"])
        return load(
            txn,
            lookups,
            config,
            lambda: reconcile_people(txn, config),
            lambda: rebuild_observer_bridge(txn),
        )
