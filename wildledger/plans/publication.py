"""Public outputs of a warehouse: the published table, the exports, and the lists of taxa withheld from them."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.config import Publication, SensitiveList
from wildledger.operators import release
from wildledger.operators.taxa import filter_sensitive_statuses
from wildledger.sources.warehouse import Transaction

ACTIVE_RULE_KEY = "publication"
ACTIVE_LISTS_KEY = "sensitive_lists"


def publish(txn: Transaction, rule: Publication | None = None) -> None:
    """Activate ``rule`` and republish. If it is omitted, keep the active rule or fall back to the default."""
    if rule is not None or ACTIVE_RULE_KEY not in txn.notes:
        txn.note(ACTIVE_RULE_KEY, asdict(rule or Publication()))
    republish(txn)


def republish(txn: Transaction) -> None:
    """Refresh all existing public outputs so that they contain no withheld or withdrawn records.

    Rebuilding occurrences needs the lookup tables, so they are only filtered here; re-export them to add records.
    """
    if ACTIVE_RULE_KEY in txn.notes:
        txn.replace(
            "published",
            txn.read("observations").transform(
                Publication(**txn.notes[ACTIVE_RULE_KEY])
            ),
        )
    if "open_data" in txn.tables:
        export_open_data(txn)
    if "occurrences" in txn.tables:
        exportable = release.get_open_observations(txn.read("observations")).filter(
            "id_problem IS NULL"
        )
        txn.replace(
            "occurrences",
            txn.read("occurrences").join(exportable, "identifiant_permanent", "semi"),
        )


def activate_sensitive_list(
    txn: Transaction,
    dataset_id: str,
    taxon_status: DataFrame,
    sensitive_list: SensitiveList,
) -> None:
    """Store a sensitive list and its taxa, to be applied by every later load of the dataset."""
    statuses = filter_sensitive_statuses(taxon_status, sensitive_list).withColumn(
        "jdd_id", F.lit(dataset_id)
    )
    txn.replace_datasets("withheld_taxa", [dataset_id], statuses)
    txn.note(
        ACTIVE_LISTS_KEY,
        txn.notes.get(ACTIVE_LISTS_KEY, {}) | {dataset_id: asdict(sensitive_list)},
    )


def get_active_sensitive_list(
    txn: Transaction, dataset_id: str
) -> tuple[SensitiveList, DataFrame] | tuple[None, None]:
    """Return the dataset's sensitive list and the statuses of its taxa, or ``(None, None)`` if it has no list."""
    list_config = txn.notes.get(ACTIVE_LISTS_KEY, {}).get(dataset_id)
    return (
        (SensitiveList(**list_config), txn.read("withheld_taxa", [dataset_id]))
        if list_config
        else (None, None)
    )


def export_open_data(txn: Transaction) -> str:
    """Overwrite the open-data export, partitioned by year, and return its path."""
    # Rebalancing keeps the file count per year low while still splitting a year that is too large for one task.
    open_data = release.blur_positions(txn.read("observations")).hint(
        "rebalance", "obs_year"
    )
    txn.replace("open_data", open_data, partition_by=["obs_year"])
    return txn.folders("open_data")[0]


def export_occurrences(txn: Transaction, taxa: DataFrame, zones: DataFrame) -> str:
    """Overwrite the occurrence export for external portals and return its path.

    Open observations with a missing or duplicate public id are listed in ``occurrences_left_out`` instead.
    """
    observations = release.get_open_observations(txn.read("observations"))
    excluded = observations.filter("id_problem IS NOT NULL")
    txn.replace(
        "occurrences_left_out", excluded.select("cle_obs", "jdd_id", "id_problem")
    )
    tables = map(txn.read, ["datasets", "observation_people", "people"])
    txn.replace(
        "occurrences",
        release.occurrences(
            observations.filter("id_problem IS NULL"), taxa, zones, *tables
        ),
    )
    return txn.folders("occurrences")[0]
