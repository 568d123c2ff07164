"""Maintenance jobs that modify stored tables without a source. Each is atomic and keeps published data in sync."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from wildledger import schemas
from wildledger.config import ImportConfig, Publication, SensitiveList
from wildledger.operators import datasets, ledger, people, taxa
from wildledger.plans import loading, publication
from wildledger.session import materialise, scratch_scope
from wildledger.sources.warehouse import Warehouse

TABLES_BY_DATASET = (
    "observations",
    "id_ledger",
    "observation_people",
    "observation_zones",
    "observation_attributes",
)


def withdraw_dataset(target: Warehouse, dataset_id: str) -> int:
    """Delete a dataset's rows from every shared table and return the number of observations deleted.

    Its registry entry and person records are kept.
    """
    with target.begin("withdraw") as txn:
        loading.backfill_link_datasets(txn)
        for table in TABLES_BY_DATASET:
            txn.delete_datasets(table, [dataset_id])
        publication.republish(txn)
    return txn.before.read("observations", [dataset_id]).count()


def register_datasets(target: Warehouse, config: ImportConfig) -> None:
    """Register the configured dataset and every dataset that has observations, skipping those already registered."""
    with target.begin("register") as txn:
        candidates = datasets.extract_dataset_candidates(txn.read("observations"))
        loading.append_missing_datasets(
            txn,
            candidates.union(datasets.build_dataset_candidate(txn.spark, config)),
            config.programme,
        )


def upsert_ledger(target: Warehouse) -> DataFrame:
    """Upsert all observations into the ledger, retaining absent records. Returns each entry with its ``action``."""
    with target.begin("upsert ledger") as txn:
        merged = materialise(
            ledger.merge_ledger(txn.read("id_ledger"), txn.read("observations"))
        )
        txn.replace_by_dataset("id_ledger", merged.drop("action"))
    return merged


def upgrade_taxon_list(
    target: Warehouse, taxon_list: DataFrame, version: str
) -> DataFrame:
    """Migrate all observations to a new taxon list. Returns the ``outcome`` for each ``cle_obs``."""
    with target.begin("upgrade taxa") as txn:
        upgraded = taxa.upgrade_taxa(txn.read("observations"), taxon_list, version)
        txn.replace_by_dataset("observations", upgraded.drop("outcome"))
        publication.republish(txn)
    return upgraded.select("cle_obs", "outcome")


def reclassify_sensitivity(
    target: Warehouse,
    dataset_id: str,
    taxon_status: DataFrame,
    sensitive_list: SensitiveList,
    run_time: datetime,
) -> None:
    """Withhold one dataset's observations of the taxa on a sensitive list, now and in every later load."""
    with target.begin("reclassify") as txn:
        publication.activate_sensitive_list(
            txn, dataset_id, taxon_status, sensitive_list
        )
        reclassified = taxa.withhold_sensitive_taxa(
            txn.read("observations", [dataset_id]),
            taxon_status,
            sensitive_list,
            run_time,
        )
        txn.replace_datasets("observations", [dataset_id], reclassified)
        publication.republish(txn)


def refresh_zones(
    target: Warehouse,
    zones: DataFrame,
    dataset_ids: Sequence[str],
    relate_shapes: bool = False,
) -> int:
    """Rebuild the given datasets' zone relations. Returns the number of observations with an unsupported geometry."""
    with scratch_scope(target.spark), target.begin("relate zones") as txn:
        loading.refresh_zone_relations(
            txn, loading.get_or_build_zone_grid(txn, zones), dataset_ids, relate_shapes
        )
    return (
        txn.read("observations", dataset_ids)
        .filter(loading.has_unsupported_geometry(relate_shapes))
        .count()
    )


def repair_links(target: Warehouse) -> None:
    """Remove orphaned and duplicate links, which foreign key and unique constraints would have rejected."""
    with target.begin("repair links") as txn:
        tables = map(txn.read, ["observation_people", "observations", "people"])
        txn.replace_by_dataset("observation_people", people.get_valid_links(*tables))


def deduplicate_stored_people(target: Warehouse) -> None:
    """Merge duplicate people into their first record and remap the links and crosswalk to it.

    Every import reinserts accounts with an incomplete name, so duplicates accumulate over time.
    """
    with scratch_scope(target.spark), target.begin("consolidate people") as txn:
        txn.add_column_if_absent("people", schemas.PEOPLE["identifiant_origine"])
        duplicates = materialise(people.find_duplicate_people(txn.read("people")))
        if duplicates.isEmpty():
            return
        links = people.remap_person_ids(
            txn.read("observation_people"), "id_personne", duplicates
        )
        if "jdd_id" not in links.columns:
            links = people.with_link_dataset(links, txn.read("observations"))
        txn.replace_by_dataset("observation_people", links)
        txn.replace(
            "person_crosswalk",
            people.remap_person_ids(
                txn.read("person_crosswalk"), "target_id", duplicates
            ).distinct(),
        )
        txn.replace("people", people.deduplicate_people(txn.read("people"), duplicates))


def refresh_published(target: Warehouse, rule: Publication) -> None:
    """Recompute the published table using ``rule``. On failure, the previous version stays readable."""
    with target.begin("publish") as txn:
        publication.publish(txn, rule)


def export_open_data(target: Warehouse) -> str:
    """Export the open-data files and return their folder. Later jobs keep the export up to date."""
    with target.begin("export") as txn:
        return publication.export_open_data(txn)


def export_occurrences(
    target: Warehouse, taxon_list: DataFrame, zones: DataFrame
) -> str:
    """Export the open observations as denormalised records and return their folder."""
    with scratch_scope(target.spark), target.begin("export occurrences") as txn:
        return publication.export_occurrences(txn, taxon_list, zones)


def compact(target: Warehouse, table: str) -> None:
    """Compact a table's current rows into well-sized files, after many appends or to purge replaced datasets."""
    with target.begin("compact") as txn:
        df = txn.read(table)
        if table in schemas.TABLE_SCHEMAS and "jdd_id" in df.columns:
            txn.replace_by_dataset(table, df)
        else:
            txn.replace(table, df.hint("rebalance"))
