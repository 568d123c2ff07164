"""Queries that run each of the jobs' table operations in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from wildledger import schemas
from wildledger.operators import ledger, people, taxa
from wildledger.operators.sightings import explode_observers
from wildledger.plans import loading, publication
from wildledger.queries.common import (
    CONFIG,
    DATASET,
    table,
    tables,
    create_scratch_warehouse,
)
from wildledger.reports.reconciliation import rows_per_dataset
from wildledger.sources import tables as declared


def source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw sightings with their declared schema."""
    return table(spark, folder, "src_sightings")


def snapshot_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a snapshot of the source accounts, excluding private columns."""
    with create_scratch_warehouse(spark, folder).begin("snapshot") as run:
        run.replace("src_people", table(spark, folder, "src_people"))
    return run.read("src_people")


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the source accounts to the people schema, filling missing columns with typed nulls."""
    accounts = people.normalise_accounts(table(spark, folder, "src_people"))
    return declared.conform_schema(
        accounts.withColumnRenamed("source_id", "identifiant_origine"), schemas.PEOPLE
    )


def reload_table(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the link table with a deduplicated copy of itself."""
    with create_scratch_warehouse(
        spark, folder, "observations", "observation_people"
    ).begin("reload") as run:
        links = run.read("observation_people").distinct()
        run.replace(
            "observation_people",
            people.with_link_dataset(links, run.read("observations")),
        )
    return run.read("observation_people")


def add_column_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Add source id and last-modified columns to the people table if missing; existing rows get nulls."""
    with create_scratch_warehouse(spark, folder, "people").begin("widen") as run:
        for field in (
            schemas.PEOPLE["identifiant_origine"],
            StructField("date_maj", schemas.DATE),
        ):
            run.add_column_if_absent("people", field)
    return run.read("people")


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append links from the source observer lists to the link table, without deduplicating."""
    raw_sightings, accounts, target_people = tables(
        spark, folder, "src_sightings", "src_people", "people"
    )
    with create_scratch_warehouse(
        spark, folder, "observations", "observation_people"
    ).begin("append") as run:
        bridge = explode_observers(raw_sightings)
        crosswalk = people.person_crosswalk(accounts, target_people)
        run.append(
            "observation_people",
            people.link_observers(
                run.read("observations", [DATASET]), bridge, crosswalk
            ),
        )
    return run.read("observation_people")


def register_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Register the dataset if needed and return its registry entry with its observation count."""
    with create_scratch_warehouse(spark, folder, "datasets", "observations").begin(
        "register"
    ) as run:
        loading.register_dataset(run, CONFIG)
    observation_counts = run.read("observations", [DATASET]).groupBy("jdd_id").count()
    entry = run.read("datasets", [DATASET]).join(observation_counts, "jdd_id", "left")
    return entry.selectExpr(
        *schemas.DATASETS.names, "coalesce(count, 0) AS n_observations"
    )


def filter_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Read the dataset's stored observations."""
    return create_scratch_warehouse(spark, folder, "observations").read(
        "observations", [DATASET]
    )


def delete_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the dataset's observations and return the remaining rows."""
    with create_scratch_warehouse(spark, folder, "observations").begin("delete") as run:
        run.delete_datasets("observations", [DATASET])
    return run.read("observations")


def replace_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite only this dataset's observations using the current taxon list, and return the full table."""
    with create_scratch_warehouse(spark, folder, "observations").begin(
        "replace"
    ) as run:
        observations = run.read("observations", [DATASET])
        taxon_list = table(spark, folder, "taxa")
        run.replace_datasets(
            "observations",
            [DATASET],
            taxa.upgrade_taxa(observations, taxon_list, CONFIG.taxon_list_version),
        )
    return run.read("observations")


def ordered_write(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the id ledger from the observations of all datasets, writing it in key order."""
    with create_scratch_warehouse(spark, folder, "observations").begin(
        "rebuild ledger"
    ) as run:
        run.replace("id_ledger", ledger.build_ledger_entries(run.read("observations")))
    return run.read("id_ledger")


def publish_run(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the ledger and publish in one run, then count the ledger entries visible before and after the commit."""
    target = create_scratch_warehouse(spark, folder, "observations", "id_ledger")
    with target.begin("refresh") as run:
        loading.refresh_ledger(run, DATASET)
        publication.publish(run)
        ledger_before_commit = target.read("id_ledger")
    return rows_per_dataset(ledger_before_commit, target.read("id_ledger"))
