"""Queries for data quality checks and the sighting validation workflow."""

from pyspark.sql import DataFrame, SparkSession

from wildledger import schemas
from wildledger.models import rejection
from wildledger.operators import sightings
from wildledger.queries.common import TRAIN_BEFORE, table, tables
from wildledger.reports import audits, duplicates, source_quality, validation
from wildledger.sources.tables import ParquetSource


def check_castable(spark: SparkSession, folder: str) -> DataFrame:
    """Report taxon codes that cannot be cast to integers."""
    return sightings.build_validation_report(
        sightings.get_invalid_sightings(table(spark, folder, "src_sightings"), "cd_nom")
    )


def sighting_quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag missing or inconsistent values in the source."""
    return source_quality.build_quality_flags(
        *tables(spark, folder, "src_sightings", "src_places")
    )


def unmapped_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Find unmapped source labels that would silently fall back to a default code."""
    return source_quality.find_unmapped_labels(table(spark, folder, "src_sightings"))


def double_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate sightings entered under different ids."""
    return duplicates.find_duplicate_sightings(table(spark, folder, "src_sightings"))


def cross_dataset_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate observations across datasets."""
    return duplicates.cross_dataset_duplicates(table(spark, folder, "observations"))


def target_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count referential integrity violations and inconsistent values in the target, per dataset."""
    return audits.audit_integrity(
        *tables(
            spark,
            folder,
            "observations",
            "observation_people",
            "people",
            "datasets",
            "taxa",
        )
    )


def subject_attribute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count observations per dataset for each method, biological state, sex and life stage code."""
    return audits.count_subject_codes(table(spark, folder, "observations"))


def taxon_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count presence records and individuals per accepted taxon and validity level."""
    return validation.summarize_by_taxon(
        *tables(spark, folder, "src_sightings", "taxa")
    )


def validation_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise pending sightings and validation turnaround time per study and year."""
    return validation.summarize_validation_backlog(
        table(spark, folder, "src_sightings")
    )


def validation_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of five pending sightings per taxon."""
    return validation.sample_pending(*tables(spark, folder, "src_sightings", "taxa"))


def predict_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the rejection probability of every recent or pending sighting."""
    roles = ParquetSource(spark, folder).read("src_people", schemas.ACCOUNT_ROLES)
    return rejection.predict_rejection(
        table(spark, folder, "src_sightings"), roles, TRAIN_BEFORE
    )
