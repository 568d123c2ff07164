"""Detect and merge changes between a source and its stored dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildledger import schemas
from wildledger.config import ImportConfig
from wildledger.functions import rules
from wildledger.operators.harmonise import UNUSED_COLUMNS, Lookups, harmonise
from wildledger.operators.keys import surrogate_keys
from wildledger.operators.ledger import (
    MODIFIED,
    PUBLIC_ID,
    LEDGER_VALUE_COLUMNS,
    TRANSFORMED,
    assign_public_ids,
)
from wildledger.operators.sightings import deduplicate_sightings, verified_sightings
from wildledger.session import materialise

# Observer-entered columns. These pass through unchanged, so they can be compared with data loaded under older rules.
CORE_COMPARE_COLUMNS = ("commentaire", "date_debut", "date_fin", "geom", "nom_cite")

# All columns derived from the source and the config, excluding generated identifiers and run timestamps.
ALL_COMPARE_COLUMNS = tuple(
    name
    for name in schemas.OBSERVATIONS.names
    if name not in ("cle_obs", "sensi_date_attribution", *LEDGER_VALUE_COLUMNS)
)


def _get_first_stored_per_key(
    observations: DataFrame, key: Column, columns: Sequence[str]
) -> DataFrame:
    """Return the observation with the lowest ``cle_obs`` for each key, as a ``stored`` struct."""
    return observations.groupBy(key).agg(
        F.expr(f"min_by(struct({', '.join(columns)}), cle_obs) AS stored")
    )


def detect_changes(deliveries: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each source id's ``outcome`` (new, gone, changed or unchanged) and the core columns that differ."""
    core_columns = {
        "commentaire": F.col("remarque_obs"),
        **rules.date_range(),
        "geom": F.col("geometrie"),
        "nom_cite": rules.cited_name(),
    }
    origin_id = F.col("identifiant_origine")
    incoming = deliveries.select(
        F.col("id_obs").cast("string").alias("id_obs"),
        F.struct(*rules.alias_columns(core_columns)).alias("source"),
    )
    source = deduplicate_sightings(incoming).withColumnRenamed(
        "id_obs", "identifiant_origine"
    )
    stored = _get_first_stored_per_key(
        observations.filter(origin_id.isNotNull()),
        origin_id,
        ["cle_obs", *CORE_COMPARE_COLUMNS],
    )
    diff_exprs = ", ".join(
        f"if(source.{name} <=> stored.{name}, NULL, '{name}')"
        for name in sorted(CORE_COMPARE_COLUMNS)
    )
    return (
        source.join(stored, "identifiant_origine", "full")
        .withColumn("differing", F.expr(f"concat_ws(',', {diff_exprs})"))
        .selectExpr(
            "identifiant_origine",
            "stored.cle_obs",
            """CASE WHEN stored IS NULL THEN 'new' WHEN source IS NULL THEN 'gone'
                    WHEN differing = '' THEN 'unchanged' ELSE 'changed' END AS outcome""",
            "CASE WHEN outcome = 'changed' THEN differing END AS changed_columns",
        )
    )


def merge_observations(
    deliveries: DataFrame,
    observations: DataFrame,
    lookups: Lookups,
    ledger: DataFrame,
    config: ImportConfig,
    last_key: int,
    valid_ids: DataFrame,
) -> DataFrame:
    """Merge the source into ``observations``, returning one row per id in ``valid_ids``.

    Stored rows that match their sighting on ``config.compared`` are left unchanged. Rows that differ are updated
    with the source values and the run time, but keep their key and first-import time. Both keep their public id;
    a missing one is taken from the ledger or generated. New sightings are inserted with keys from ``last_key + 1``,
    and all other stored rows are dropped. If a sensitive list is active, the sensitivity level is always compared.
    """
    compare_columns = list(
        ALL_COMPARE_COLUMNS if config.compared is None else config.compared
    )
    if unknown := set(compare_columns) - set(ALL_COMPARE_COLUMNS):
        raise ValueError(
            f"These columns cannot be compared with the source: {', '.join(sorted(unknown))}"
        )
    if lookups.sensitive_list:
        compare_columns.append("sensi_niveau")
    source_id = rules.source_id(F.col("identifiant_origine")).alias("id_obs")
    new_ids = valid_ids.join(
        observations.select(source_id).distinct(), "id_obs", "anti"
    )
    new_keys = surrogate_keys(materialise(new_ids), "id_obs", "cle_obs", last_key)
    matched = (
        verified_sightings(deliveries.drop(*UNUSED_COLUMNS))
        .join(valid_ids.hint("merge"), "id_obs")
        .join(new_keys, "id_obs", "left")
        .join(
            _get_first_stored_per_key(
                observations, source_id, schemas.OBSERVATIONS.names
            ).hint("merge"),
            "id_obs",
            "left",
        )
    )
    incoming = harmonise(
        assign_public_ids(matched, ledger, config.dataset_id, config.run_time),
        lookups,
        config,
    )
    is_unchanged = " AND ".join(
        [
            "stored IS NOT NULL",
            *[f"{name} <=> stored.{name}" for name in compare_columns],
        ]
    )
    keep_conditions = dict.fromkeys(schemas.OBSERVATIONS.names, "unchanged")
    keep_conditions |= dict.fromkeys(["cle_obs", TRANSFORMED], "stored IS NOT NULL")
    keep_conditions[PUBLIC_ID] = f"stored.{PUBLIC_ID} IS NOT NULL"
    return incoming.withColumns(
        {"unchanged": F.expr(is_unchanged), MODIFIED: F.lit(config.run_time)}
    ).selectExpr(
        *[
            f"if({condition}, stored.{name}, {name}) AS {name}"
            for name, condition in keep_conditions.items()
        ]
    )
