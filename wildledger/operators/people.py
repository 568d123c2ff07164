"""Match source accounts to target people by name, and link observations to them.

Only the source side is normalised, and a null name part never matches. People with the same name cannot
be distinguished, so an account matches all of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildledger.functions import rules, text
from wildledger.functions import vocabulary as V
from wildledger.operators.keys import skip_conflicts, surrogate_keys
from wildledger.operators.skew import (
    salted_fanout_join,
    find_duplicate_keys,
    salted_join,
)
from wildledger.session import materialise

NAME_COLUMNS = ["nom", "prenom"]


def normalise_accounts(accounts: DataFrame) -> DataFrame:
    """Normalise the names of source accounts to the target format."""
    surname = text.normalize_surname(F.col("nom"))
    given_name = F.trim("prenom")
    return accounts.select(
        F.col("id_personne").alias("source_id"),
        surname.alias("nom"),
        given_name.alias("prenom"),
        text.display_name(surname, given_name).alias("identite"),
        F.col("email").alias("mail"),
        "id_structure",
    )


def organisation_label() -> Column:
    """Return the organisation name, replacing the source's placeholder for private individuals with a label."""
    name = F.col("nom_structure")
    return V.recode(name, V.ORGANISATION_LABELS, default=name)


def attach_organisation(df: DataFrame, organisations: DataFrame) -> DataFrame:
    """Add ``organisme``, dropping rows whose ``id_structure`` is null or unmatched."""
    return df.join(
        organisations.select("id_structure", organisation_label().alias("organisme")),
        "id_structure",
    )


def with_membership(df: DataFrame, organisations: DataFrame) -> DataFrame:
    """Add ``has_organisation``: whether ``id_structure`` exists in ``organisations``."""
    organisation_ids = organisations.selectExpr(
        "id_structure", "true AS has_organisation"
    )
    return df.join(organisation_ids, "id_structure", "left").fillna(
        {"has_organisation": False}
    )


def build_person_candidates(accounts: DataFrame, organisations: DataFrame) -> DataFrame:
    """Convert accounts that belong to a known organisation to ``people`` rows without an id."""
    return attach_organisation(normalise_accounts(accounts), organisations).selectExpr(
        "source_id AS identifiant_origine",
        *NAME_COLUMNS,
        "identite",
        "mail",
        "organisme",
        "false AS anonymiser",
    )


def find_new_people(
    accounts: DataFrame, organisations: DataFrame, people: DataFrame
) -> DataFrame:
    """Return the rows from ``build_person_candidates`` whose name is not yet in ``people``."""
    candidates = build_person_candidates(accounts, organisations)
    unmatched = salted_join(
        candidates,
        people.select(*NAME_COLUMNS).distinct(),
        NAME_COLUMNS,
        "identifiant_origine",
        "anti",
    )
    return unmatched.select(*candidates.columns)


def assign_person_ids(
    candidates: DataFrame,
    people: DataFrame,
    after_id: int,
    unique_key: Sequence[str] = (),
) -> DataFrame:
    """Assign ids to candidates, skipping conflicts on ``unique_key``. Within the batch, the lowest source id wins."""
    to_insert = materialise(
        skip_conflicts(people, candidates, unique_key, "identifiant_origine")
    )
    return surrogate_keys(to_insert, "identifiant_origine", "id_personne", after_id)


def person_crosswalk(accounts: DataFrame, people: DataFrame) -> DataFrame:
    """Map each ``source_id`` to every ``target_id`` with the same name."""
    targets = people.selectExpr("id_personne AS target_id", *NAME_COLUMNS)
    return salted_fanout_join(
        normalise_accounts(accounts), targets, NAME_COLUMNS, "source_id"
    ).select("source_id", "target_id")


def link_observers(
    observations: DataFrame, bridge: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return one link per observation, listed observer and matching person.

    Source ids collide across datasets, so ``observations`` must hold only the dataset that ``bridge`` describes.
    """
    keys = observations.select(
        "cle_obs",
        "jdd_id",
        rules.source_id(F.col("identifiant_origine")).alias("id_obs"),
    )
    return (
        keys.join(bridge.selectExpr("id_obs", "id_personne AS source_id"), "id_obs")
        .join(crosswalk, "source_id")
        .selectExpr(
            "cle_obs",
            "target_id AS id_personne",
            f"'{V.OBSERVER_ROLE}' AS role_personne",
            "jdd_id",
        )
    )


def filter_observer_links(links: DataFrame) -> DataFrame:
    """Return links with the observer role, excluding identifiers and validators. Duplicates are preserved."""
    return links.filter(F.col("role_personne") == V.OBSERVER_ROLE).select(
        "cle_obs", "id_personne"
    )


def with_link_dataset(links: DataFrame, observations: DataFrame) -> DataFrame:
    """Set each link's ``jdd_id`` from its observation, or to null if there is no match."""
    return links.drop("jdd_id").join(
        observations.select("cle_obs", "jdd_id"), "cle_obs", "left"
    )


def get_valid_links(
    links: DataFrame, observations: DataFrame, people: DataFrame
) -> DataFrame:
    """Return the distinct links whose observation and person both exist."""
    return (
        links.drop("jdd_id")
        .distinct()
        .join(people, "id_personne", "semi")
        .join(observations.select("cle_obs", "jdd_id"), "cle_obs")
    )


def find_duplicate_people(people: DataFrame) -> DataFrame:
    """Map each duplicate person id (``copy``) to the id of the first matching record (``original``).

    Records match if they have the same names and the same email address or, when it is missing, the same
    source id and organisation. Matching names alone are never sufficient.
    """
    email = text.empty_to_null(F.col("mail"))
    origin = F.when(email.isNull(), F.struct("identifiant_origine", "organisme"))
    match_keys = people.filter(
        email.isNotNull() | F.col("identifiant_origine").isNotNull()
    ).select(
        "id_personne",
        F.struct(*NAME_COLUMNS, email.alias("mail"), origin.alias("origin")).alias(
            "identity"
        ),
    )
    duplicates = match_keys.join(
        find_duplicate_keys(match_keys, ["identity"], "id_personne"), "identity"
    )
    return duplicates.selectExpr(
        "id_personne AS copy", "group_first AS original"
    ).filter("copy <> original")


def remap_person_ids(
    df: DataFrame, person_col: str, duplicates: DataFrame
) -> DataFrame:
    """Replace duplicate person ids in ``person_col`` with the ids of the surviving records."""
    joined = df.join(duplicates, F.col(person_col) == F.col("copy"), "left")
    return joined.withColumn(person_col, F.coalesce("original", person_col)).select(
        *df.columns
    )


def deduplicate_people(people: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Drop duplicate people. Mark a surviving record anonymous if any duplicate did not consent to being named."""
    duplicate_ids = duplicates.withColumnRenamed("copy", "id_personne")
    to_anonymise = (
        people.filter("anonymiser IS NOT FALSE")
        .join(duplicate_ids, "id_personne")
        .selectExpr("original AS id_personne", "true AS shielded")
        .distinct()
    )
    deduplicated = people.join(duplicate_ids, "id_personne", "anti").join(
        to_anonymise, "id_personne", "left"
    )
    return deduplicated.withColumn(
        "anonymiser", F.coalesce("shielded", "anonymiser")
    ).drop("shielded")
