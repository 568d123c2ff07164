"""End-to-end import jobs run against a scratch warehouse. Results are read back from each job's output tables."""

import uuid
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildledger.config import Publication, SensitiveList
from wildledger.operators import changes, harmonise, people, sightings
from wildledger.operators.keys import max_key
from wildledger.operators.ledger import ENTRY_KEY, MODIFIED, PUBLIC_ID, TRANSFORMED
from wildledger.operators.taxa import get_sensitive_taxa
from wildledger.plans import loading, maintenance, staging
from wildledger.plans.importing import import_dataset, resume_import
from wildledger.queries.common import (
    CONFIG,
    DATASET,
    table,
    tables,
    create_scratch_warehouse,
)
from wildledger.reports import audits, reconciliation
from wildledger.session import run_concurrently, materialise
from wildledger.sources.tables import ParquetSource
from wildledger.sources.versions import Version, in_datasets
from wildledger.sources.warehouse import Warehouse

SHARED_TABLES = (
    "datasets",
    "people",
    "observations",
    "id_ledger",
    "observation_people",
)
SOURCE_ID_COLUMN = "identifiant_origine"


def snapshot_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the four source tables and profile every copied column."""
    with create_scratch_warehouse(spark, folder).begin("snapshot") as txn:
        staging.snapshot_source_tables(txn, ParquetSource(spark, folder))
    return reconciliation.profile_sources(txn)


def validate_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Split the source into valid and quarantined sightings, and report the invalid values."""
    raw_sightings = table(spark, folder, "src_sightings")
    with create_scratch_warehouse(spark, folder).begin("validate") as txn:
        run_concurrently(
            spark,
            lambda: txn.replace(
                "loadable_sightings", sightings.get_valid_sightings(raw_sightings)
            ),
            lambda: txn.replace(
                "quarantine", sightings.get_invalid_sightings(raw_sightings)
            ),
        )
    return sightings.build_validation_report(txn.read("quarantine")).drop("reason")


def stage_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Run the staging job and return the existing or newly inserted people that each listed observer maps to."""
    target = create_scratch_warehouse(spark, folder, "people")
    existing_ids = target.read("people").selectExpr(
        "id_personne AS target_id", "id_personne AS stored_id"
    )
    staging.stage_sources(spark, folder, target, CONFIG)
    staged = target.version()
    people_df = (
        staged.read("people")
        .withColumnRenamed("id_personne", "target_id")
        .join(existing_ids, "target_id", "left")
    )
    return (
        staged.read("observer_bridge")
        .selectExpr("id_obs", "id_personne AS source_id")
        .join(
            staged.read("person_crosswalk").join(people_df, "target_id"),
            "source_id",
            "left",
        )
        .selectExpr(
            "id_obs",
            "source_id",
            "target_id",
            "stored_id",
            f"if(stored_id IS NULL, {SOURCE_ID_COLUMN}, NULL) AS added_from",
        )
    )


def conform_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Conform each valid sighting to the full observation schema, as the load would write it."""
    raw_sightings, places, observations, ledger_df = tables(
        spark, folder, "src_sightings", "src_places", "observations", "id_ledger"
    )
    with create_scratch_warehouse(spark, folder, "datasets").begin("register") as txn:
        lookups = loading.prepare_lookups(
            txn, places, ParquetSource(spark, folder), CONFIG
        )
    key_offset = max_key(observations.filter(~in_datasets([DATASET])), "cle_obs") or 0
    return harmonise.conform_observations(
        raw_sightings, lookups, ledger_df, CONFIG, key_offset
    )


def load_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Run the staging and load jobs, then return the main observation columns for all datasets."""
    target = create_scratch_warehouse(spark, folder, *SHARED_TABLES)
    staging.stage_sources(spark, folder, target, CONFIG)
    loading.load_observations(spark, target, folder, CONFIG)
    output_cols = [
        "cd_ref",
        "nom_cite",
        "statut_observation",
        "date_debut",
        "sensi_niveau",
        "validite_niveau",
        "geom",
    ]
    return target.read("observations").select(
        "cle_obs", *ENTRY_KEY, PUBLIC_ID, *output_cols
    )


def first_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import into an empty warehouse and summarise each observation's matching rows in the related tables."""
    target = create_scratch_warehouse(spark, folder)
    import_dataset(spark, folder, target, CONFIG)
    version = target.version()
    df = version.read("observations")
    join_keys = {
        "observation_people": "cle_obs",
        "observation_zones": "cle_obs",
        "id_ledger": PUBLIC_ID,
        "published": PUBLIC_ID,
    }
    for name, key in join_keys.items():
        df = df.join(
            version.read(name).groupBy(key).agg(F.count("*").alias(name)), key, "left"
        )
    return df.selectExpr(
        SOURCE_ID_COLUMN,
        "cle_obs",
        PUBLIC_ID,
        "id_ledger IS NOT NULL AS in_ledger",
        "coalesce(observation_people, 0) AS n_links",
        "coalesce(observation_zones, 0) AS n_zones",
        "published IS NOT NULL AS published",
    )


def _read_ledger_ids(version: Version, name: str) -> DataFrame:
    return (
        version.read("id_ledger", [DATASET])
        .groupBy(SOURCE_ID_COLUMN)
        .agg(F.max(PUBLIC_ID).alias(name))
    )


def reimport_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Import twice, with run times a month apart, to show that public ids and audit timestamps are stable."""
    target = create_scratch_warehouse(spark, folder, *SHARED_TABLES)
    existing_ids = _read_ledger_ids(target.version(), "reused_id")
    import_dataset(spark, folder, target, CONFIG)
    first_run_ids = target.read("observations", [DATASET]).selectExpr(
        SOURCE_ID_COLUMN, f"{PUBLIC_ID} AS first_id"
    )
    import_dataset(
        spark,
        folder,
        target,
        replace(CONFIG, run_time=CONFIG.run_time.replace(month=2)),
    )
    return (
        target.read("observations", [DATASET])
        .join(first_run_ids, SOURCE_ID_COLUMN, "left")
        .join(existing_ids, SOURCE_ID_COLUMN, "left")
        .selectExpr(
            SOURCE_ID_COLUMN,
            "cle_obs",
            "reused_id",
            "first_id",
            f"{PUBLIC_ID} AS second_id",
            f"{MODIFIED} AS modified",
            f"{TRANSFORMED} AS transformed",
            "sensi_date_attribution",
        )
    )


class _InterruptAfterLedgerWrite(Warehouse):
    def table_written(self, table: str) -> None:
        if table == "id_ledger":
            raise InterruptedError("Stopped on purpose between two table writes")


def resume_stopped_import(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt an import after the ledger write, then resume it to show that recovery preserves public ids."""
    target = create_scratch_warehouse(spark, folder, *SHARED_TABLES)
    warehouse_path = target.folder.path
    existing_ids = _read_ledger_ids(target.version(), "reused_id")
    with suppress(InterruptedError):
        import_dataset(
            spark, folder, _InterruptAfterLedgerWrite(spark, warehouse_path), CONFIG
        )
    uncommitted_ids = _read_ledger_ids(target.unfinished(), "id_at_stop")
    resume_import(spark, warehouse_path)
    ledger_counts = (
        target.read("id_ledger", [DATASET]).groupBy(SOURCE_ID_COLUMN, PUBLIC_ID).count()
    )
    return (
        target.read("observations", [DATASET])
        .join(existing_ids, SOURCE_ID_COLUMN, "left")
        .join(uncommitted_ids, SOURCE_ID_COLUMN, "left")
        .join(ledger_counts, [SOURCE_ID_COLUMN, PUBLIC_ID], "left")
        .selectExpr(
            SOURCE_ID_COLUMN,
            "cle_obs",
            "reused_id",
            "id_at_stop",
            PUBLIC_ID,
            "coalesce(count, 0) AS n_ledger_rows",
            f"{TRANSFORMED} AS transformed",
        )
    )


def detect_source_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview a re-import by classifying records as new, changed, unchanged or deleted."""
    raw_sightings, observations = tables(spark, folder, "src_sightings", "observations")
    return changes.detect_changes(
        raw_sightings, observations.filter(in_datasets([DATASET]))
    )


def incremental_import(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the source into the dataset, detecting changes on the core columns, and return each row's merge action."""
    source = ParquetSource(spark, folder)
    config = replace(CONFIG, incremental=True, compared=changes.CORE_COMPARE_COLUMNS)
    with create_scratch_warehouse(
        spark, folder, "observations", "datasets", "id_ledger"
    ).begin("merge") as txn:
        loading.store_observations(txn, source, source, config)
        loading.refresh_ledger(txn, DATASET, total_order=False)
    compare_expr = f"struct({', '.join(changes.CORE_COMPARE_COLUMNS)})"
    existing_df = txn.before.read("observations", [DATASET])
    previous_values = existing_df.selectExpr(
        "cle_obs", "cle_obs AS kept_key", f"{compare_expr} AS earlier"
    )
    action_expr = f"""CASE WHEN kept_key IS NULL THEN 'inserted' WHEN earlier = {compare_expr} THEN 'unchanged'
                      ELSE 'updated' END AS action"""
    output_cols = [
        "nom_cite",
        "date_debut",
        "date_fin",
        "commentaire",
        "geom",
        MODIFIED,
        PUBLIC_ID,
    ]
    merged_df = txn.read("observations", [DATASET]).join(
        previous_values, "cle_obs", "left"
    )
    return merged_df.selectExpr(
        SOURCE_ID_COLUMN, "cle_obs", "kept_key", action_expr, *output_cols
    )


def read_target_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Register the tables in the Spark catalog and count rows and distinct ids in SQL before and after an import."""
    target = create_scratch_warehouse(spark, folder, *SHARED_TABLES)
    database = f"trial_{uuid.uuid4().hex}"
    maintenance.refresh_published(target, Publication())
    target.name_tables(database)
    id_cols = dict.fromkeys(["observations", "id_ledger", "published"], PUBLIC_ID)
    id_cols |= {"people": "id_personne", "datasets": "jdd_id"}
    counts_sql = " UNION ALL ".join(
        f"""SELECT :moment AS moment, '{name}' AS table_name, count(*) AS n_rows, count(DISTINCT {key}) AS n_ids
            FROM {database}.{name}"""
        for name, key in id_cols.items()
    )
    before = materialise(spark.sql(counts_sql, {"moment": "before"}))
    import_dataset(spark, folder, target, CONFIG)
    after = materialise(spark.sql(counts_sql, {"moment": "after"}))
    spark.sql(f"DROP DATABASE {database} CASCADE")
    return before.union(after)


def withhold_listed_taxa(spark: SparkSession, folder: str) -> DataFrame:
    """Count records per taxon after applying the sensitive list, and again after an import whose config omits it."""
    target = create_scratch_warehouse(spark, folder, *SHARED_TABLES)
    taxon_status = table(spark, folder, "taxon_status")

    def count_by_taxon(step: str) -> DataFrame:
        counts = audits.summarise_withholding(
            target.read("observations"),
            target.read("published"),
            get_sensitive_taxa(taxon_status, SensitiveList()),
            DATASET,
        )
        return counts.select(F.lit(step).alias("moment"), "*")

    maintenance.refresh_published(target, Publication())
    maintenance.reclassify_sensitivity(
        target, DATASET, taxon_status, SensitiveList(), CONFIG.run_time
    )
    counts_before_import = materialise(count_by_taxon("listed"))
    import_dataset(spark, folder, target, CONFIG)
    return counts_before_import.union(count_by_taxon("imported"))


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile source row counts and compute the expected target row count after the load."""
    return reconciliation.load_counts(
        *tables(spark, folder, "src_sightings", "observations"), DATASET
    )


def withdraw_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Withdraw the dataset and return row counts per dataset before and after."""
    names = ("observations", "id_ledger", "observation_people")
    target = create_scratch_warehouse(spark, folder, *names)
    before = {name: target.read(name) for name in names}
    before["observation_people"] = people.with_link_dataset(
        before["observation_people"], before["observations"]
    )
    maintenance.withdraw_dataset(target, DATASET)
    counts = {
        name: reconciliation.rows_per_dataset(before[name], target.read(name))
        for name in names
    }
    return reconciliation.stack_by_table(counts)


def register_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Register any missing datasets and return the registry with new entries flagged."""
    target = create_scratch_warehouse(spark, folder, "datasets", "observations")
    existing_datasets = target.read("datasets").selectExpr("jdd_id", "false AS is_new")
    maintenance.register_datasets(target, CONFIG)
    return (
        target.read("datasets")
        .join(existing_datasets, "jdd_id", "left")
        .fillna({"is_new": True})
    )
