"""Queries that show how the import parses and normalises raw source values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildledger.functions import rules, text
from wildledger.functions import vocabulary as V
from wildledger.queries.common import CONFIG, select_per_sighting, read_sightings, table


def string_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's raw surname and email with the normalised forms used for storage and matching."""
    surname = F.col("nom")
    columns = {
        "stored_surname": text.normalize_surname(surname),
        "folded_surname": text.fold_to_ascii_letters(surname),
        "entered_name": text.display_name(surname, F.col("prenom")),
        "compared_mail": text.empty_to_null(F.lower(F.trim("email"))),
    }
    return table(spark, folder, "src_people").select(
        "id_personne", "nom", "email", *rules.alias_columns(columns)
    )


def casts(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each sighting's id to string, taxon code to integer and elevation to decimal. Failed casts return null."""
    columns = {
        "id_text": F.col("id_obs").cast("string"),
        "taxon_code": text.parse_integer(F.col("cd_nom")),
        "altitude": rules.usable_elevation().cast(rules.ALTITUDE_TYPE),
    }
    return select_per_sighting(spark, folder, columns)


def array_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each sighting's organisation list into one row per entry, with its 1-based position."""
    explode_expr = F.posexplode(text.parse_id_list(F.col("structure"))).alias(
        "index", "id_structure"
    )
    exploded_df = read_sightings(spark, folder).select("id_obs", explode_expr)
    return exploded_df.selectExpr("id_obs", "index + 1 AS position", "id_structure")


def regex_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite each validator's note as its decision date (year-month-day). Notes without a date are unchanged."""
    note = F.col("decision_validation")
    return select_per_sighting(
        spark,
        folder,
        {"note": note, "rewritten": text.rewrite_decision_date(note, "$3-$2-$1")},
    )


def date_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sighting's observation date and decision date, with the run time as a constant column."""
    decision_date = text.parse_decision_date(F.col("decision_validation"))
    return select_per_sighting(
        spark,
        folder,
        {
            "seen_on": rules.sighting_day(),
            "decided_on": decision_date,
            "run_time": F.lit(CONFIG.run_time),
        },
    )


def null_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cited name, which treats an empty scientific name as non-null, and the first non-empty name."""
    first_non_empty = F.coalesce(
        *[text.empty_to_null(F.col(name)) for name in ("nom_complet", "nom_vern")]
    )
    return select_per_sighting(
        spark,
        folder,
        {"nom_cite": rules.cited_name(), "first_filled_name": first_non_empty},
    )


def null_aware_predicates(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the import's boolean predicates for each sighting.

    The first four are null-safe and always return true or false. The rest follow SQL three-valued logic:
    a null input yields null unless another operand determines the result.
    """
    count = F.col("effectif")
    lower_bound = F.col("effectif_min")
    predicates = {
        "is_present": rules.is_present(),
        "has_positive_count": rules.is_present(from_bounds=True),
        "is_publishable": rules.is_publishable(),
        "awaits_validation": rules.is_pending_validation(),
        "is_judged": F.col("statut_validation").isin(V.ACCEPTED, V.REJECTED),
        "note_lacks_date": ~F.col("decision_validation").like("%/%"),
        "counted_none": count == 0,
        "counted_below_bound": (count > 0) & (count < lower_bound),
    }
    return select_per_sighting(spark, folder, predicates)


def recode(spark: SparkSession, folder: str) -> DataFrame:
    """Map each distinct detection label, including null, to its observation method and biological state codes."""
    label_counts = (
        read_sightings(spark, folder)
        .groupBy("determination")
        .agg(F.count("*").alias("n_sightings"))
    )
    return label_counts.withColumns(
        {
            "obs_methode": V.OBSERVATION_METHOD.code(),
            "occ_etat_biologique": V.BIOLOGICAL_STATE.code(),
        }
    )


def json_object(spark: SparkSession, folder: str) -> DataFrame:
    """Serialise each sighting's free-text fields and count as JSON, keeping nulls and escaping special characters."""
    fields = {
        name: F.col(name) for name in ("localisation", "remarque_obs", "effectif")
    }
    return select_per_sighting(spark, folder, {"notes": rules.json_object(fields)})
