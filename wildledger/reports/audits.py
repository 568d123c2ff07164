"""Audits of the target tables. These replace database constraints, which Parquet does not enforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.functions import vocabulary as V
from wildledger.operators.ledger import ENTRY_KEY, PUBLIC_ID
from wildledger.operators.skew import find_duplicate_keys

SUBJECT_ATTRIBUTES = (
    "obs_methode",
    "occ_etat_biologique",
    "occ_sexe",
    "occ_stade_de_vie",
)


def audit_ledger(observations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report public ids that are missing, ambiguous or out of sync with the ledger, per observation and issue."""
    records = observations.select("cle_obs", *ENTRY_KEY, PUBLIC_ID)
    ledger_entries = ledger.select(
        *ENTRY_KEY, F.col(PUBLIC_ID).alias("remembered")
    ).distinct()
    public_id = F.col(PUBLIC_ID)
    ledger_public_id = F.col("remembered")
    checks = {
        "no_public_id": public_id.isNull(),
        "not_in_ledger": ledger_public_id.isNull(),
        "ledger_differs": public_id != ledger_public_id,
    }
    violations = records.join(ledger_entries, ENTRY_KEY, "left").select(
        "cle_obs", F.explode(V.matching_labels(checks)).alias("issue"), "jdd_id"
    )
    for issue, key_columns in {
        "shared_public_id": [PUBLIC_ID],
        "repeated_source_id": ENTRY_KEY,
    }.items():
        duplicates = records.join(
            find_duplicate_keys(records, key_columns, "cle_obs"), key_columns, "semi"
        )
        violations = violations.union(
            duplicates.select("cle_obs", F.lit(issue), "jdd_id")
        )
    return violations


def audit_integrity(
    observations: DataFrame,
    links: DataFrame,
    people: DataFrame,
    registry: DataFrame,
    taxa: DataFrame,
) -> DataFrame:
    """Count failing rows per dataset and integrity check.

    Links are pre-aggregated per observation, so the two large tables are joined only once, on a unique key.
    """
    link_stats = (
        links.groupBy("cle_obs", "id_personne", "role_personne")
        .agg(F.count("*").alias("copies"))
        .join(
            people.selectExpr("id_personne", "true AS person_known"),
            "id_personne",
            "left",
        )
        .groupBy("cle_obs")
        .agg(
            F.expr("sum(copies) AS n_links"),
            F.expr("sum(copies - 1) AS n_repeats"),
            F.expr("sum(copies) FILTER (WHERE person_known IS NULL) AS n_personless"),
            F.expr(
                f"bool_or(person_known AND role_personne = '{V.OBSERVER_ROLE}') AS has_observer"
            ),
        )
    )
    checks = {
        "unregistered_dataset": "count(stored)",
        "unknown_taxon": "count_if(cd_ref >= 0 AND taxon_known IS NULL)",
        "reversed_dates": "count_if(date_debut > date_fin)",
        "reversed_counts": "count_if(denombrement_min > denombrement_max)",
        "no_observer": "count_if(stored AND has_observer IS NOT TRUE)",
        "link_without_observation": "sum(n_links) FILTER (WHERE stored IS NULL)",
        "link_without_person": "sum(n_personless)",
        "repeated_link": "sum(n_repeats)",
    }
    return (
        observations.withColumn("stored", F.lit(True))
        .join(
            taxa.selectExpr("cd_nom AS cd_ref", "true AS taxon_known"), "cd_ref", "left"
        )
        .join(link_stats, "cle_obs", "full")
        .groupBy("jdd_id")
        .agg(
            *[F.expr(f"{count_expr} AS {name}") for name, count_expr in checks.items()]
        )
        .join(registry.selectExpr("jdd_id", "true AS registered"), "jdd_id", "left")
        .withColumn(
            "unregistered_dataset", F.expr("if(registered, 0, unregistered_dataset)")
        )
        .unpivot("jdd_id", list(checks), "check_name", "n_failed")
        .filter("n_failed > 0")
    )


def count_by_sensitivity(observations: DataFrame) -> DataFrame:
    """Count observations by sensitivity level, treating null as a separate level."""
    return observations.groupBy("sensi_niveau").agg(F.count("*").alias("nb"))


def get_withheld_names(observations: DataFrame) -> DataFrame:
    """Return the cited names that have at least one withheld observation."""
    return (
        observations.filter(F.col("sensi_niveau") == V.WITHHELD_LEVEL)
        .select("nom_cite")
        .distinct()
    )


def count_subject_codes(observations: DataFrame) -> DataFrame:
    """Count observations per dataset, subject attribute and code. ``"2"`` and ``2`` count as the same code.

    Subject descriptions have low cardinality, so they are aggregated first to avoid parsing the JSON for every row.
    """
    variant_schema = ", ".join(f"{name} VARIANT" for name in SUBJECT_ATTRIBUTES)
    # json_tuple returns every value as text, so non-integers are re-parsed as VARIANT to check they are JSON strings.
    code_exprs = [
        rf"""CASE WHEN {name} RLIKE r'\A-?[0-9]+\z' OR {name} IS NULL THEN {name}
                  WHEN schema_of_variant(from_json(descriptif_sujet, '{variant_schema}').{name}) = 'STRING' THEN {name}
             END AS {name}""" for name in SUBJECT_ATTRIBUTES
    ]
    return (
        observations.groupBy("jdd_id", "descriptif_sujet")
        .count()
        .select(
            "*",
            F.json_tuple("descriptif_sujet", *SUBJECT_ATTRIBUTES).alias(
                *SUBJECT_ATTRIBUTES
            ),
        )
        .selectExpr("jdd_id", "count", *code_exprs)
        .unpivot(["jdd_id", "count"], None, "attribute", "code")
        .groupBy("jdd_id", "attribute", "code")
        .agg(F.sum("count").alias("n_observations"))
    )


def summarise_withholding(
    observations: DataFrame,
    published: DataFrame,
    listed_taxa: DataFrame,
    dataset_id: str,
) -> DataFrame:
    """Return each taxon's listed flag, total and withheld counts in the given dataset, and published row count."""
    in_dataset = F.col("jdd_id") == dataset_id
    is_withheld = in_dataset & (F.col("sensi_niveau") == V.WITHHELD_LEVEL)
    indicators = observations.select(
        "cd_ref", in_dataset.alias("n_main"), is_withheld.alias("n_withheld")
    ).unionByName(
        published.selectExpr("cd_ref", "true AS n_published"), allowMissingColumns=True
    )
    count_columns = indicators.columns[1:]
    totals = indicators.groupBy("cd_ref").agg(
        *[F.count_if(name).alias(name) for name in count_columns]
    )
    flagged = totals.join(
        listed_taxa.withColumn("is_listed", F.lit(True)), "cd_ref", "left"
    ).fillna({"is_listed": False})
    return flagged.select("cd_ref", "is_listed", *count_columns)
