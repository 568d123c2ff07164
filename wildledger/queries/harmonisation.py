"""Queries that preview the harmonisation rules on all sightings, in related groups and individually."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildledger.config import Corrections
from wildledger.functions import rules
from wildledger.functions import vocabulary as V
from wildledger.operators import datasets, harmonise
from wildledger.operators.sightings import is_invalid
from wildledger.plans import loading
from wildledger.queries.common import (
    CONFIG,
    DATASET,
    select_per_sighting,
    read_sightings,
    table,
    create_scratch_warehouse,
)
from wildledger.reports.audits import SUBJECT_ATTRIBUTES


def _read_sightings_with_places(spark: SparkSession, folder: str) -> DataFrame:
    return harmonise.lookup_place(
        read_sightings(spark, folder), table(spark, folder, "src_places")
    )


def harmonise_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the presence status, count bounds and count unit."""
    return select_per_sighting(spark, folder, rules.counts(CONFIG.corrections))


def harmonise_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the start and end dates, and the corresponding times with their UTC offset."""
    return select_per_sighting(spark, folder, rules.dates(CONFIG.utc_offset))


def harmonise_location(spark: SparkSession, folder: str) -> DataFrame:
    """Derive place name, altitude, precision and geometry, flagging elevations that do not fit the target schema."""
    columns = rules.location(F.col("place_name")) | {
        "bad_elevation": is_invalid("elevation")
    }
    altitude_cols, depth_cols = (
        [f"{measure}_{suffix}" for suffix in ("min", "moy", "max")]
        for measure in ("altitude", "profondeur")
    )
    geom_cols = ["precision_geometrie", "nature_objet_geo", "geom"]
    location_df = _read_sightings_with_places(spark, folder).withColumns(columns)
    return location_df.select(
        "id_obs",
        "place_name",
        "donnee_complementaire",
        *altitude_cols,
        "bad_elevation",
        *depth_cols,
        *geom_cols,
    )


def provisional_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the provisional sensitivity from the producer's permission to publish."""
    return select_per_sighting(
        spark,
        folder,
        rules.provisional_sensitivity(CONFIG.organisation, CONFIG.run_time),
    )


def harmonise_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the validity level and decision date, flagging notes with an unparseable date."""
    return select_per_sighting(
        spark,
        folder,
        rules.validation_columns() | {"bad_date": is_invalid("decision_validation")},
    )


def subject_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return the subject description as JSON, along with its four mapped codes."""
    fields = rules.subject_columns(CONFIG.corrections)
    codes = {name: fields[name] for name in SUBJECT_ATTRIBUTES}
    return select_per_sighting(
        spark, folder, {"descriptif_sujet": rules.json_object(fields), **codes}
    )


def harmonise_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the affected columns with all opt-in corrections enabled."""
    corrections = Corrections.all()
    status = rules.counts(corrections)["statut_observation"]
    subject = rules.subject_columns(corrections)
    sensitivity = rules.provisional_sensitivity(
        CONFIG.organisation, CONFIG.run_time, corrections.withheld_is_sensitive
    )
    columns = {
        "statut_observation": status,
        "presence_changed": status != rules.presence_status(),
        "occ_sexe": subject["occ_sexe"],
        "sensible": sensitivity["sensible"],
        "obs_contexte": subject["obs_contexte"],
        "obs_description": subject["obs_description"],
    }
    return select_per_sighting(spark, folder, columns)


def attach_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sighting's source id, registry metadata and provenance."""
    source_id, *provenance = rules.provenance_columns(CONFIG)
    enriched_df = datasets.attach_dataset(
        read_sightings(spark, folder), table(spark, folder, "datasets"), CONFIG
    )
    return enriched_df.select(source_id, *datasets.DATASET_COLUMNS, *provenance)


def unpivot_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the detection method of the dataset's observations, unpivoted into parameter/value rows."""
    with create_scratch_warehouse(spark, folder, "observations").begin(
        "attributes"
    ) as txn:
        loading.refresh_attributes(
            txn,
            DATASET,
            table(spark, folder, "src_sightings"),
            {"determination": "détermination"},
        )
    return txn.read("observation_attributes").drop("jdd_id")


def presence_status(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each sighting as present or not observed."""
    return select_per_sighting(
        spark, folder, {"statut_observation": rules.presence_status()}
    )


def cited_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sighting's cited taxon name."""
    return select_per_sighting(spark, folder, {"nom_cite": rules.cited_name()})


def count_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lower and upper bounds of each sighting's count."""
    return select_per_sighting(spark, folder, rules.count_bounds())


def count_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sighting's count unit, if any."""
    return select_per_sighting(
        spark, folder, {"objet_denombrement": rules.count_unit()}
    )


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sighting's start and end dates."""
    return select_per_sighting(spark, folder, rules.date_range())


def zoned_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sighting's time of day with its UTC offset."""
    return select_per_sighting(spark, folder, rules.zoned_time(CONFIG.utc_offset))


def altitude_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sighting's minimum and maximum altitude."""
    return select_per_sighting(spark, folder, rules.altitude_range())


def validation_level(spark: SparkSession, folder: str) -> DataFrame:
    """Map each sighting's validation status to its validity code."""
    return select_per_sighting(spark, folder, {"validite_niveau": V.VALIDITY.code()})


def validation_date(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the decision date from the validator's note."""
    return select_per_sighting(spark, folder, rules.validation_columns()).drop(
        "validite_niveau"
    )


def observation_method(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sighting's detection method code."""
    return select_per_sighting(
        spark, folder, {"obs_methode": V.OBSERVATION_METHOD.code()}
    )


def biological_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sighting's biological state code (e.g. alive or dead)."""
    return select_per_sighting(
        spark, folder, {"occ_etat_biologique": V.BIOLOGICAL_STATE.code()}
    )


def sex_code(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sex code under both the legacy and corrected rules."""
    variants = {
        "occ_sexe": Corrections(),
        "corrected": Corrections(sex_from_phenology=True),
    }
    return select_per_sighting(
        spark,
        folder,
        {
            name: rules.subject_columns(variant)["occ_sexe"]
            for name, variant in variants.items()
        },
    )


def life_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sighting's life stage code."""
    return select_per_sighting(spark, folder, {"occ_stade_de_vie": V.LIFE_STAGE.code()})


def precision_metres(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sighting's positional accuracy in metres."""
    return select_per_sighting(
        spark, folder, {"precision_geometrie": V.PRECISION_METRES.code()}
    )


def lookup_place(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each sighting's place name."""
    return _read_sightings_with_places(spark, folder).select(
        "id_obs", "id_lieu_dit", "place_name"
    )


def place_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialise each sighting's place name as a JSON object."""
    place = rules.place_json(F.col("place_name"))
    return _read_sightings_with_places(spark, folder).select(
        "id_obs", place.alias("donnee_complementaire")
    )
