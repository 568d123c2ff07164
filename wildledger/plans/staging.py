"""Staging: snapshot a source into the warehouse and build the intermediate tables for the load."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from wildledger import schemas
from wildledger.config import ImportConfig
from wildledger.operators import people, sightings
from wildledger.operators.keys import max_key
from wildledger.session import run_concurrently, scratch_scope, repartition_small_scan
from wildledger.sources.tables import Source, open_source
from wildledger.sources.warehouse import Transaction, Warehouse, open_warehouse

STAGED_DATASET = "staged_dataset"
N_QUARANTINED = "n_quarantined"
MAX_REPORTED_FAULTS = 20


class FaultySightings(ValueError):
    """Raised when a strict import finds invalid sightings. ``folder`` contains all of them as Parquet."""

    def __init__(self, n_invalid: int, first_errors: Sequence[Row], folder: str):
        details = "; ".join(
            f"id_obs {error.id_obs}: {error.column_name} {error.reason}"
            for error in first_errors
        )
        super().__init__(
            f"{n_invalid} faulty sightings, all listed in {folder}. The first are {details}"
        )
        self.n_faulty = n_invalid
        self.folder = folder


def stage_sources(
    spark: SparkSession,
    source: Source | str,
    target: Warehouse | str,
    config: ImportConfig,
) -> None:
    """Snapshot a source, quarantine its faulty sightings, merge its people and rebuild crosswalk and bridge.

    The tables change together, or not at all if the job fails.
    """

    def stage_sightings(txn: Transaction) -> None:
        quarantine_invalid_sightings(txn, config)
        rebuild_observer_bridge(txn)

    with scratch_scope(spark), open_warehouse(spark, target).begin("stage") as txn:
        snapshot_source_tables(txn, open_source(spark, source))
        run_concurrently(
            spark, lambda: reconcile_people(txn, config), lambda: stage_sightings(txn)
        )


def snapshot_source_tables(txn: Transaction, source: Source) -> None:
    """Copy the declared columns of the source tables. Later steps read the snapshot, so the source is read once."""

    def copy_table(table: str) -> None:
        df = source.read(table)
        txn.replace(
            table, repartition_small_scan(df) if table == "src_sightings" else df
        )

    run_concurrently(
        txn.spark, *[partial(copy_table, table) for table in schemas.SOURCE_TABLES]
    )


def quarantine_invalid_sightings(txn: Transaction, config: ImportConfig) -> None:
    """Quarantine invalid sightings so later steps need not revalidate. In strict mode, raise if any are found."""
    invalid_df = sightings.get_invalid_sightings(txn.read("src_sightings"))
    txn.replace("quarantine", invalid_df, measures={N_QUARANTINED: F.count("*")})
    if config.strict:
        _raise_if_quarantined(txn)
    txn.note(STAGED_DATASET, config.dataset_id)


def rebuild_observer_bridge(txn: Transaction) -> None:
    """Rebuild the bridge table by exploding the observer lists of non-quarantined sightings."""
    valid_df = sightings.filter_valid_deliveries(
        txn.read("src_sightings"), txn.read("quarantine")
    )
    txn.replace("observer_bridge", sightings.explode_observers(valid_df))


def reconcile_people(txn: Transaction, config: ImportConfig) -> None:
    """Merge the snapshot's people into the shared table and rebuild the account-to-person crosswalk."""
    merge_people(txn, source=txn, unique_key=config.unique_person_key)
    rebuild_crosswalk(txn, source=txn)


def merge_people(
    txn: Transaction, source: Source, unique_key: Sequence[str] = ()
) -> None:
    """Append source people with no name match in the target. Existing rows are never updated."""
    txn.add_column_if_absent("people", schemas.PEOPLE["identifiant_origine"])
    existing_people = txn.read("people")
    candidates = people.find_new_people(
        source.read("src_people"), source.read("src_organisations"), existing_people
    )
    # Also reserve ids referenced only by orphaned links, or a new person assigned that id would inherit the link.
    ids_in_use = existing_people.select("id_personne").union(
        txn.read("observation_people").select("id_personne")
    )
    txn.append(
        "people",
        people.assign_person_ids(
            candidates,
            existing_people,
            max_key(ids_in_use, "id_personne") or 0,
            unique_key,
        ),
    )


def rebuild_crosswalk(txn: Transaction, source: Source) -> None:
    """Map source accounts to people by name, including newly inserted people."""
    txn.replace(
        "person_crosswalk",
        people.person_crosswalk(source.read("src_people"), txn.read("people")),
    )


def _raise_if_quarantined(txn: Transaction) -> None:
    quarantine = txn.read("quarantine")
    if n_invalid := txn.notes[N_QUARANTINED]:
        first_errors = (
            sightings.build_validation_report(quarantine)
            .drop("bad_value")
            .orderBy("id_obs")
            .take(MAX_REPORTED_FAULTS)
        )
        raise FaultySightings(n_invalid, first_errors, *txn.folders("quarantine"))
