"""Harmonisation rules that map source sighting columns to target observation columns.

Each rule is a column expression over a source sighting. Related rules return a mapping from target
column to expression, so the import, the streaming jobs and the reports share one definition.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wildledger.config import Corrections, ImportConfig
from wildledger.functions import vocabulary as V
from wildledger.functions.text import parse_decision_date

Columns = dict[str, Column]

ALTITUDE_TYPE = "decimal(6,2)"
ALTITUDE_LIMIT = 10_000


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def json_object(fields: Mapping[str, Column]) -> Column:
    """Serialise the fields as a JSON object, including null fields."""
    return F.to_json(F.struct(*alias_columns(fields)), {"ignoreNullFields": "false"})


def cited_name() -> Column:
    """Return the scientific name, falling back to the common name."""
    return F.expr("coalesce(nom_complet, nom_vern)")


def is_present(from_bounds: bool = False) -> Column:
    """Check whether the count is positive. The legacy rule uses only the exact count and ignores the bounds."""
    count = (
        "greatest(effectif, effectif_min, effectif_max)" if from_bounds else "effectif"
    )
    return F.expr(f"coalesce({count}, 0) > 0")


def presence_status(from_bounds: bool = False) -> Column:
    """Return the observation status code: present or not seen."""
    return F.when(is_present(from_bounds), V.PRESENT).otherwise(V.NOT_SEEN)


def count_bounds() -> Columns:
    """Return the minimum and maximum counts, without correcting inconsistent values.

    A null or non-positive bound falls back to the exact count, then to the other bound.
    """
    exact = F.col("effectif")
    low = F.col("effectif_min")
    high = F.col("effectif_max")
    return {
        "denombrement_min": F.coalesce(F.when(low > 0, low), exact, high),
        "denombrement_max": F.coalesce(F.when(high > 0, high), exact, low),
    }


def count_unit() -> Column:
    """Return ``IND`` (individuals) if the sighting has an exact count or a non-zero bound, otherwise null."""
    return F.when(
        F.expr("effectif IS NOT NULL OR effectif_min <> 0 OR effectif_max <> 0"), "IND"
    )


def counts(corrections: Corrections) -> Columns:
    """Return the presence, count bound and unit columns. The source does not record the counting method."""
    return {
        "statut_observation": presence_status(corrections.presence_from_bounds),
        **count_bounds(),
        "objet_denombrement": count_unit(),
        "type_denombrement": F.lit("NSP"),
    }


def sighting_day() -> Column:
    """Return the exact sighting date, falling back to the start of the date range."""
    return F.expr("coalesce(date_obs, date_debut_obs)")


def date_range() -> Columns:
    """Use the exact date as both start and end, falling back to the source range without validating it."""
    return {
        "date_debut": sighting_day(),
        "date_fin": F.expr("coalesce(date_obs, date_fin_obs)"),
    }


def zoned_time(utc_offset: str) -> Columns:
    """Append the UTC offset to the local time of day, without time zone conversion."""
    return dict.fromkeys(
        ["heure_debut", "heure_fin"], F.concat(F.col("heure_obs"), F.lit(utc_offset))
    )


def dates(utc_offset: str) -> Columns:
    """Return the start and end dates and times. The source does not record when a taxon was identified."""
    return {
        **date_range(),
        **zoned_time(utc_offset),
        "date_determination": F.lit(None).cast("date"),
    }


def usable_elevation() -> Column:
    """Return the elevation, or null if it is out of range for the target altitude columns."""
    elevation = F.col("elevation")
    return F.when(
        (elevation > -ALTITUDE_LIMIT) & (elevation < ALTITUDE_LIMIT), elevation
    )


def altitude_range() -> Columns:
    """Use the recorded elevation as both the minimum and maximum altitude."""
    return dict.fromkeys(
        ["altitude_min", "altitude_max"], usable_elevation().cast(ALTITUDE_TYPE)
    )


def place_json(place_name: Column) -> Column:
    """Wrap the place name in a JSON object, keeping the key even if the name is null."""
    return json_object({"lieu-dit": place_name})


def location(place_name: Column) -> Columns:
    """Return the place name, altitude, precision and unchanged geometry, which is the exact sighting location."""
    null_columns = [
        "altitude_moy",
        "profondeur_min",
        "profondeur_moy",
        "profondeur_max",
    ]
    return {
        "donnee_complementaire": place_json(place_name),
        **altitude_range(),
        **dict.fromkeys(null_columns, F.lit(None).cast(ALTITUDE_TYPE)),
        "precision_geometrie": V.PRECISION_METRES.code(),
        "nature_objet_geo": F.lit("St"),
        "geom": F.col("geometrie"),
    }


def is_publishable() -> Column:
    """Check whether publication is explicitly allowed. Null is treated as false."""
    return F.col("diffusable").eqNullSafe(True)


def provisional_sensitivity(
    organisation: str, run_time: datetime, withheld_is_sensitive: bool = False
) -> Columns:
    """Mark a record as open if the producer allows publication, otherwise as withheld by the organisation.

    The legacy flag is inverted and marks open records as sensitive. Publication depends on the level, not the flag.
    """
    withheld = ~is_publishable()
    return {
        "sensible": F.when(
            withheld if withheld_is_sensitive else ~withheld, V.YES
        ).otherwise(V.NO),
        "sensi_date_attribution": F.when(withheld, F.lit(run_time)),
        "sensi_niveau": F.when(withheld, V.WITHHELD_LEVEL).otherwise(V.OPEN_LEVEL),
        "sensi_referentiel": F.when(withheld, organisation),
        "sensi_version_referentiel": F.when(withheld, f"{organisation} V1.0"),
    }


def is_pending_validation() -> Column:
    """Check whether the validation status is pending or null."""
    status = F.col("statut_validation")
    return status.isNull() | (status == V.PENDING)


def validation_columns() -> Columns:
    """Return the validity level and validation date columns."""
    return {
        "validite_niveau": V.VALIDITY.code(),
        "validite_date_validation": parse_decision_date(F.col("decision_validation")),
    }


def subject_columns(corrections: Corrections) -> Columns:
    """Return the subject description columns.

    The legacy rules leave the sex unknown and fill the two text fields with hard-coded strings.
    """
    null_string = F.lit(None).cast("string")
    return {
        "obs_methode": V.OBSERVATION_METHOD.code(),
        "occ_etat_biologique": V.BIOLOGICAL_STATE.code(),
        "occ_naturalite": F.lit("0"),
        "occ_sexe": (
            V.SEX.code() if corrections.sex_from_phenology else F.lit(V.SEX.default)
        ),
        "occ_stade_de_vie": V.LIFE_STAGE.code(),
        "occ_statut_biogeographique": F.lit("1"),
        "occ_statut_biologique": F.lit("1"),
        "preuve_existante": F.lit("0"),
        "preuve_numerique": null_string,
        "preuve_non_numerique": null_string,
        "obs_contexte": (
            F.col("localisation")
            if corrections.subject_texts
            else F.lit("localisation")
        ),
        "obs_description": (
            F.col("remarque_obs")
            if corrections.subject_texts
            else F.lit("remarques_obs")
        ),
        "occ_methode_determination": null_string,
    }


def provenance_columns(config: ImportConfig) -> Columns:
    """Return the provenance columns, including the source id, for an unblurred field record from a public body."""
    null_string = F.lit(None).cast("string")
    return {
        "identifiant_origine": F.col("id_obs").cast("string"),
        "commentaire": F.col("remarque_obs"),
        "code_idcnp_dispositif": F.lit(config.programme),
        "organisme_gestionnaire_donnees": F.lit(config.organisation),
        "org_transformation": F.lit(config.organisation),
        "dee_floutage": F.lit(V.NO),
        "diffusion_niveau_precision": F.lit("0"),
        "ds_publique": F.lit("Re"),
        "statut_source": F.lit("Te"),
        "jdd_source_id": null_string,
        "reference_biblio": null_string,
    }


def source_id(origin_id: Column) -> Column:
    """Parse ``origin_id`` as an ``id_obs``. Values that do not round-trip, such as ``012`` or ``R-7``, return null."""
    parsed_id = origin_id.try_cast("bigint")
    return F.when(parsed_id.cast("string") == origin_id, parsed_id)
