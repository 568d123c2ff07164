"""Queries that run each stream over all available sighting files and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildledger.config import SensitiveList
from wildledger.operators.ledger import PUBLIC_ID
from wildledger.queries.common import (
    CONFIG,
    DATASET,
    table,
    tables,
    create_scratch_warehouse,
)
from wildledger.sources.tables import ParquetSource
from wildledger.streaming import ingest, monitors
from wildledger.streaming.feed import Feed


def _create_feed(folder: str) -> Feed:
    # The streaming file source rejects a single-file path, but a glob can match either a file or a directory.
    return Feed(f"{folder}/{{src_sightings.parquet}}")


def stream_import_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming import and return the main columns of the appended observations."""
    target = create_scratch_warehouse(spark, folder)
    ingest.stream_observations(
        _create_feed(folder), target, ParquetSource(spark, folder), CONFIG
    ).awaitTermination()
    place_name_expr = "from_json(donnee_complementaire, 'map<string, string>')['lieu-dit'] AS place_name"
    columns = [
        "cd_ref",
        "nom_cite",
        "statut_observation",
        "date_debut",
        "sensi_niveau",
        place_name_expr,
        "geom",
    ]
    return target.read("observations").selectExpr("identifiant_origine", *columns)


def stream_id_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream that generates missing public ids and return the dataset's ledger with delivery counts."""
    join_key = "identifiant_origine"
    target = create_scratch_warehouse(spark, folder, "id_ledger")
    initial_ledger = target.read("id_ledger", [DATASET]).selectExpr(
        join_key, f"{PUBLIC_ID} AS reused_id"
    )
    ingest.stream_ledger(_create_feed(folder), target, DATASET).awaitTermination()
    final_ledger = target.read("id_ledger", [DATASET]).select(join_key, PUBLIC_ID)
    delivery_counts = (
        target.read("deliveries", [DATASET])
        .groupBy(join_key)
        .agg(F.sum("n_deliveries").alias("n"))
    )
    return (
        final_ledger.distinct()
        .join(initial_ledger.distinct(), join_key, "left")
        .join(delivery_counts, join_key, "left")
        .selectExpr(
            join_key,
            PUBLIC_ID,
            "reused_id",
            f"NOT {PUBLIC_ID} <=> reused_id AS minted",
            "coalesce(n, 0) AS n_deliveries",
        )
    )


def stream_monthly_taxon_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly totals per accepted taxon."""
    target = create_scratch_warehouse(spark, folder)
    monitors.stream_monthly_counts(
        _create_feed(folder), target, table(spark, folder, "taxa")
    ).awaitTermination()
    return target.read(monitors.MONTHLY_COUNTS)


def stream_threatened_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for threatened or protected taxa that were found dead or cleared for publication."""
    target = create_scratch_warehouse(spark, folder)
    taxa, taxon_status = tables(spark, folder, "taxa", "taxon_status")
    monitors.stream_alerts(
        _create_feed(folder), target, taxa, taxon_status, SensitiveList()
    ).awaitTermination()
    return target.read(monitors.ALERTS)


def stream_first_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest record per taxon and commune."""
    target = create_scratch_warehouse(spark, folder)
    monitors.stream_first_records(
        _create_feed(folder), target, table(spark, folder, "taxa")
    ).awaitTermination()
    return target.read(monitors.FIRST_RECORDS)


def stream_observer_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observer's field campaigns."""
    target = create_scratch_warehouse(spark, folder)
    monitors.stream_campaigns(_create_feed(folder), target).awaitTermination()
    return target.read(monitors.CAMPAIGNS)
