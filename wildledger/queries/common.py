"""Shared helpers for the built-in queries: default config, table readers and scratch warehouse setup."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wildledger.config import ImportConfig
from wildledger.functions import rules
from wildledger.operators.sightings import deduplicate_sightings
from wildledger.session import run_concurrently, create_scratch_folder
from wildledger.sources.tables import ParquetSource
from wildledger.sources.warehouse import Warehouse

DATASET = "main"

# A fixed run time and training cutoff keep results reproducible.
CONFIG = ImportConfig(DATASET, run_time=datetime(2025, 1, 1, tzinfo=UTC))
TRAIN_BEFORE = date(2022, 1, 1)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from ``folder`` using its declared schema."""
    return ParquetSource(spark, folder).read(name)


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``folder``, validating their schemas concurrently."""
    return run_concurrently(
        spark, *[partial(table, spark, folder, name) for name in names]
    )


def read_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Read and deduplicate the source sightings."""
    return deduplicate_sightings(table(spark, folder, "src_sightings"))


def select_per_sighting(
    spark: SparkSession, folder: str, columns: rules.Columns
) -> DataFrame:
    """Select the id and the given expressions for each deduplicated sighting, including invalid ones."""
    return read_sightings(spark, folder).select("id_obs", *rules.alias_columns(columns))


def create_scratch_warehouse(
    spark: SparkSession, folder: str, *seed_tables: str
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables from ``folder``, which is never modified."""
    target = Warehouse(spark, create_scratch_folder(spark, "warehouse").path)
    return target.adopt(folder, seed_tables) if seed_tables else target
