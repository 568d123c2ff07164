"""Queries for source accounts, people and observer links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildledger import schemas
from wildledger.models import linkage
from wildledger.operators import keys, people, release, sightings
from wildledger.plans import loading, maintenance, staging
from wildledger.queries.common import DATASET, table, tables, create_scratch_warehouse
from wildledger.reports import contributors, identity
from wildledger.session import run_concurrently
from wildledger.sources.tables import ParquetSource

_PEOPLE_TABLES = ("src_people", "src_organisations", "people")


def normalise_person(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise each account's names to the target format."""
    return people.normalise_accounts(table(spark, folder, "src_people")).select(
        "source_id", *people.NAME_COLUMNS, "identite"
    )


def organisation_label(spark: SparkSession, folder: str) -> DataFrame:
    """Count accounts per target organisation label."""
    return (
        attach_organisation(spark, folder)
        .groupBy("organisme")
        .agg(F.count("*").alias("n_accounts"))
    )


def attach_organisation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts that belong to a known organisation, with its label."""
    members = people.attach_organisation(
        *tables(spark, folder, "src_people", "src_organisations")
    )
    return members.selectExpr("id_personne AS source_id", "id_structure", "organisme")


def new_people(spark: SparkSession, folder: str) -> DataFrame:
    """Return the people that an import would insert."""
    return people.find_new_people(*tables(spark, folder, *_PEOPLE_TABLES))


def distinct_people(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct people in known organisations. Same-name rows are kept when their source ids differ."""
    return people.build_person_candidates(
        *tables(spark, folder, "src_people", "src_organisations")
    ).distinct()


def merge_people(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new people from the source and return the people table; ``stored_id`` is null for inserted rows."""
    with create_scratch_warehouse(spark, folder, "people").begin("merge people") as txn:
        staging.merge_people(txn, ParquetSource(spark, folder))
    existing_ids = txn.before.read("people").selectExpr(
        "id_personne", "id_personne AS stored_id"
    )
    return (
        txn.read("people")
        .join(existing_ids, "id_personne", "left")
        .select(*existing_ids.columns, *schemas.PEOPLE.names[1:])
    )


def merge_people_unique_mail(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new people using email as a unique key, and return the outcome for each candidate."""
    with create_scratch_warehouse(spark, folder, "people").begin("merge people") as txn:
        staging.merge_people(txn, ParquetSource(spark, folder), unique_key=["mail"])
    outcomes = keys.classify_conflicts(
        txn.before.read("people"),
        new_people(spark, folder),
        ["mail"],
        "identifiant_origine",
    )
    return outcomes.selectExpr("identifiant_origine AS source_id", "mail", "outcome")


def insert_skip_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Insert only the first new person per name, skipping conflicts, and return the people table."""
    with create_scratch_warehouse(spark, folder, "people").begin("merge people") as txn:
        staging.merge_people(
            txn, ParquetSource(spark, folder), unique_key=people.NAME_COLUMNS
        )
    return txn.read("people")


def person_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the crosswalk that maps accounts to people by name."""
    with create_scratch_warehouse(spark, folder, "people").begin("crosswalk") as txn:
        staging.rebuild_crosswalk(txn, ParquetSource(spark, folder))
    return txn.read("person_crosswalk")


def explode_observers(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the sighting-to-observer bridge table, quarantining rows with malformed observer lists."""
    raw_sightings = table(spark, folder, "src_sightings")
    with create_scratch_warehouse(spark, folder).begin("bridge") as txn:
        run_concurrently(
            spark,
            lambda: txn.replace(
                "observer_bridge", sightings.explode_observers(raw_sightings)
            ),
            lambda: txn.replace(
                "quarantine",
                sightings.get_invalid_sightings(raw_sightings, "observateur"),
            ),
        )
    return txn.read("observer_bridge")


def link_observers(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the dataset's observer links using the existing people table."""
    raw_sightings, accounts, people_df = tables(
        spark, folder, "src_sightings", "src_people", "people"
    )
    with create_scratch_warehouse(
        spark, folder, "observations", "observation_people"
    ).begin("link") as txn:
        loading.refresh_links(
            txn,
            DATASET,
            sightings.explode_observers(raw_sightings),
            people.person_crosswalk(accounts, people_df),
        )
    return txn.read("observation_people", [DATASET]).drop("jdd_id")


def repair_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the link table after removing orphaned and duplicate rows."""
    target = create_scratch_warehouse(
        spark, folder, "people", "observations", "observation_people"
    )
    maintenance.repair_links(target)
    return target.read("observation_people")


def consolidate_people(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the people table and return each remaining person with their link count."""
    target = create_scratch_warehouse(
        spark, folder, "people", "observations", "observation_people"
    )
    maintenance.deduplicate_stored_people(target)
    link_counts = (
        target.read("observation_people")
        .groupBy("id_personne")
        .agg(F.count("*").alias("n_links"))
    )
    return (
        target.read("people")
        .join(link_counts, "id_personne", "left")
        .fillna({"n_links": 0})
    )


def person_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each account matches zero, one or multiple people."""
    return identity.match_report(*tables(spark, folder, *_PEOPLE_TABLES))


def lost_observer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the observers that an import would leave unlinked."""
    return identity.lost_observers(
        *tables(spark, folder, "src_sightings", *_PEOPLE_TABLES)
    )


def similar_person_names(spark: SparkSession, folder: str) -> DataFrame:
    """Match accounts to people whose names are within an edit distance of 1, ignoring accents and case."""
    return identity.similar_names(*tables(spark, folder, "src_people", "people"))


def person_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster source accounts and people connected by shared names or emails to find merge candidates."""
    return identity.identity_clusters(*tables(spark, folder, "src_people", "people"))


def learned_person_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's best match among existing people, with the match probability."""
    return linkage.match_people(*tables(spark, folder, *_PEOPLE_TABLES))


def observer_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observation's public credit line."""
    return release.build_observer_credits(
        *tables(spark, folder, "observations", "observation_people", "people")
    )


def observer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each person's contributions and rank across all datasets."""
    return contributors.observer_activity(
        *tables(spark, folder, "people", "observation_people", "observations")
    )


def organisation_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sightings contributed by each organisation's members per year."""
    return contributors.count_organisation_contributions(
        *tables(spark, folder, "src_sightings", "src_people", "src_organisations")
    )


def observer_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Find networks of observers connected by shared observations."""
    return contributors.observer_networks(table(spark, folder, "observation_people"))
