"""The append-only dataset registry. Each entry is created once, with a new UUID, and never updated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildledger.config import ImportConfig
from wildledger.functions import rules

DATASET_COLUMNS = ["jdd_id", "jdd_code", "jdd_metadonnee_dee_id"]


def build_dataset_candidate(spark: SparkSession, config: ImportConfig) -> DataFrame:
    """Build a candidate registry entry for the dataset being imported."""
    # Use an inline table: literal columns would be constant-folded into the join condition, forcing a nested loop join.
    query = "VALUES (string(?), string(?), string(?)) AS entry(jdd_id, jdd_code, jdd_description)"
    return spark.sql(query, args=[config.dataset_id, config.title, config.description])


def extract_dataset_candidates(observations: DataFrame) -> DataFrame:
    """Return the datasets referenced by ``observations`` as candidate registry entries."""
    return observations.filter("jdd_id IS NOT NULL").selectExpr(
        "jdd_id", "jdd_code", "string(NULL) AS jdd_description"
    )


def build_missing_entries(
    registry: DataFrame, candidates: DataFrame, programme: str
) -> DataFrame:
    """Build one registry row per unregistered candidate id, using its lexicographically smallest title."""
    return (
        candidates.groupBy("jdd_id")
        .agg(
            F.min("jdd_code").alias("jdd_code"),
            F.min("jdd_description").alias("jdd_description"),
        )
        .join(registry, "jdd_id", "anti")
        .withColumns({"jdd_metadonnee_dee_id": F.uuid(), "jdd_cadre": F.lit(programme)})
    )


def attach_dataset(
    sightings: DataFrame, registry: DataFrame, config: ImportConfig
) -> DataFrame:
    """Add the dataset's registry and provenance columns to sightings. Return no rows if it is not registered.

    The single registry row is collected and added as literals, which avoids joining or shuffling the sightings.
    """
    entry = (
        registry.filter(F.col("jdd_id") == config.dataset_id)
        .select(*DATASET_COLUMNS)
        .first()
    )
    registry_literals = {
        name: F.lit(entry and entry[name]).cast("string") for name in DATASET_COLUMNS
    }
    return sightings.filter(F.lit(entry is not None)).withColumns(
        registry_literals | rules.provenance_columns(config)
    )
