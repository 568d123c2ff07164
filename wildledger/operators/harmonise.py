"""Transform sightings into observations by applying lookups, mapping rules and id assignment."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger import schemas
from wildledger.config import ImportConfig, SensitiveList
from wildledger.functions import rules
from wildledger.operators.bucketing import choose_bucket_count, merge_by_key
from wildledger.operators.datasets import attach_dataset
from wildledger.operators.keys import surrogate_keys
from wildledger.operators.ledger import assign_public_ids
from wildledger.operators.sightings import get_valid_ids, verified_sightings
from wildledger.operators.taxa import resolve_taxon, withhold_sensitive_taxa
from wildledger.session import materialise

# Source columns that no rule reads. They are dropped before the wide rows are shuffled.
UNUSED_COLUMNS = (
    "date_textuelle",
    "regne",
    "effectif_textuel",
    "id_waypoint",
    "longitude",
    "latitude",
    "numerisateur",
    "validateur",
    "structure",
    "code_insee",
    "id_etude",
    "id_protocole",
    "url_photo",
    "commentaire_photo",
)


class Lookups(NamedTuple):
    """Small lookup tables used in harmonisation. ``taxon_status`` is required only with a ``sensitive_list``."""

    taxa: DataFrame
    places: DataFrame
    registry: DataFrame
    sensitive_list: SensitiveList | None = None
    taxon_status: DataFrame | None = None


def lookup_place(sightings: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``place_name`` and ``place_known`` (true or null). Places are deduplicated to avoid join fan-out."""
    # Deduplicating on both columns, not the id alone, keeps a plain shuffle in which Spark can split a skewed key.
    names = places.selectExpr("id AS id_lieu_dit", "nom AS place_name").distinct()
    return sightings.join(
        names.withColumn("place_known", F.lit(True)), "id_lieu_dit", "left"
    )


def taxon_columns(list_version: str) -> rules.Columns:
    """Return the target taxon columns for sightings with a resolved ``cd_ref``."""
    return {
        **dict.fromkeys(["cd_nom", "cd_ref"], F.col("cd_ref")),
        "version_taxref": F.lit(list_version),
        "nom_cite": rules.cited_name(),
    }


def harmonise(
    sightings: DataFrame, lookups: Lookups, config: ImportConfig
) -> DataFrame:
    """Add every observation column except the surrogate key, public id and audit timestamps."""
    corrections = config.corrections
    enriched = lookup_place(resolve_taxon(sightings, lookups.taxa), lookups.places)
    observations = attach_dataset(enriched, lookups.registry, config).withColumns(
        {
            **taxon_columns(config.taxon_list_version),
            **rules.counts(corrections),
            **rules.dates(config.utc_offset),
            **rules.location(F.col("place_name")),
            **rules.provisional_sensitivity(
                config.organisation, config.run_time, corrections.withheld_is_sensitive
            ),
            **rules.validation_columns(),
            "descriptif_sujet": rules.json_object(rules.subject_columns(corrections)),
        }
    )
    if lookups.sensitive_list is None:
        return observations
    return withhold_sensitive_taxa(
        observations, lookups.taxon_status, lookups.sensitive_list, config.run_time
    )


def conform_observations(
    deliveries: DataFrame,
    lookups: Lookups,
    ledger: DataFrame,
    config: ImportConfig,
    after_key: int,
    valid_ids: DataFrame | None = None,
) -> DataFrame:
    """Convert valid sightings to complete observations, with keys from ``after_key + 1`` in source id order.

    Surrogate keys are assigned on ``valid_ids`` alone, which are computed here unless supplied. The wide rows
    are partitioned once, by ``id_obs``: into compressed buckets for large inputs, otherwise by a shuffle.
    That partitioning is reused for deduplication, the surrogate key join and the ledger join.
    """
    valid_ids = (
        materialise(get_valid_ids(deliveries)) if valid_ids is None else valid_ids
    )
    keys = surrogate_keys(valid_ids, "id_obs", "cle_obs", after_key)
    pruned = deliveries.drop(*UNUSED_COLUMNS).filter("id_obs IS NOT NULL")
    num_buckets = choose_bucket_count(valid_ids)
    keyed = merge_by_key(pruned, "id_obs", verified_sightings, num_buckets).join(
        keys.hint("merge"), "id_obs"
    )
    with_public_ids = assign_public_ids(
        keyed, ledger, config.dataset_id, config.run_time, num_buckets
    )
    return harmonise(with_public_ids, lookups, config).selectExpr(
        *schemas.OBSERVATIONS.names
    )


def unpivot_attributes(
    deliveries: DataFrame, observations: DataFrame, labels: Mapping[str, str]
) -> DataFrame:
    """Unpivot source columns into one (``parametre``, ``valeur``) row per observation and non-null value.

    ``labels`` maps each column to its parameter name. ``observations`` must hold only the dataset of ``deliveries``.
    """
    attribute_map = F.create_map(
        *[
            part
            for name, label in labels.items()
            for part in (F.lit(label), F.col(name).cast("string"))
        ]
    )
    values = (
        deliveries.select(
            "id_obs", F.explode(attribute_map).alias("parametre", "valeur")
        )
        .dropna()
        .distinct()
    )
    keys = observations.select(
        "cle_obs",
        "jdd_id",
        rules.source_id(F.col("identifiant_origine")).alias("id_obs"),
    )
    return keys.join(values, "id_obs").select(*schemas.ATTRIBUTES.names)
