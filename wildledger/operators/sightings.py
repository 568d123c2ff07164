"""Deduplicate delivered rows into sightings and validate that their values can be loaded into the target."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildledger.functions import rules, text


class ValidationCheck(NamedTuple):
    """A condition under which the value of ``column`` cannot be loaded."""

    column: str
    reason: str
    fails: Column


def get_validation_checks() -> list[ValidationCheck]:
    """Return the checks for sightings. Nulls other than the id pass, as do unknown but well-formed codes."""
    taxon_code = F.col("cd_nom")
    decision = F.col("decision_validation")
    return [
        ValidationCheck("id_obs", "missing", F.col("id_obs").isNull()),
        ValidationCheck(
            "cd_nom",
            "not an integer",
            taxon_code.isNotNull() & text.parse_integer(taxon_code).isNull(),
        ),
        ValidationCheck(
            "observateur",
            "not a list of integers",
            text.is_malformed_id_list(F.col("observateur")),
        ),
        ValidationCheck(
            "elevation",
            "out of range",
            F.col("elevation").isNotNull() & rules.usable_elevation().isNull(),
        ),
        ValidationCheck(
            "decision_validation",
            "no readable date",
            decision.isNotNull()
            & decision.contains("/")
            & text.parse_decision_date(decision).isNull(),
        ),
    ]


def _get_checks_for_columns(columns: tuple[str, ...]) -> list[ValidationCheck]:
    return [
        check
        for check in get_validation_checks()
        if not columns or check.column in columns
    ]


def is_invalid(*columns: str) -> Column:
    """Return a non-null flag for whether any check fails, limited to ``columns`` if given."""
    return reduce(
        Column.__or__, [check.fails for check in _get_checks_for_columns(columns)]
    )


def deduplicate_sightings(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by ``id_obs``. Duplicates are assumed identical, so only the columns in use are read and shuffled."""
    return deliveries.dropDuplicates(["id_obs"])


def verified_sightings(deliveries: DataFrame) -> DataFrame:
    """Like ``deduplicate_sightings``, but fail the job if rows with the same id differ. All columns are shuffled."""
    # xxhash64 skips nulls, so hash a null flag for each column too.
    row_hash = f"xxhash64({', '.join(f'`{name}`, isnull(`{name}`)' for name in deliveries.columns)})"
    error_message = "concat('Source id ', id_obs, ' does not identify one sighting')"
    return (
        deliveries.selectExpr(
            "id_obs", "struct(*) AS sighting", f"{row_hash} AS digest"
        )
        .groupBy("id_obs")
        .agg(
            F.expr("first(sighting) AS sighting"),
            F.expr("min(digest) = max(digest) AS all_copies"),
        )
        .filter(f"assert_true(all_copies, {error_message}) IS NULL")
        .selectExpr(
            *[
                name if name == "id_obs" else f"sighting.`{name}`"
                for name in deliveries.columns
            ]
        )
    )


def get_valid_sightings(deliveries: DataFrame) -> DataFrame:
    """Return the deduplicated sightings that pass validation."""
    return verified_sightings(deliveries.filter(~is_invalid()))


def filter_valid_deliveries(
    deliveries: DataFrame, quarantine: DataFrame | None = None
) -> DataFrame:
    """Return the valid deliveries. If ``quarantine`` is given, anti-join against it instead of revalidating."""
    if quarantine is None:
        return deliveries.filter(~is_invalid())
    return deliveries.filter("id_obs IS NOT NULL").join(
        quarantine.select("id_obs"), "id_obs", "anti"
    )


def get_valid_ids(
    deliveries: DataFrame, quarantine: DataFrame | None = None
) -> DataFrame:
    """Return the distinct ids of valid sightings, reading only the columns needed for validation."""
    return filter_valid_deliveries(deliveries, quarantine).select("id_obs").distinct()


def get_invalid_sightings(deliveries: DataFrame, *columns: str) -> DataFrame:
    """The faulty sightings, whole and each once, with their ``faults``. Naming columns applies only their checks."""
    checks = _get_checks_for_columns(columns)
    errors = [
        F.when(
            fails,
            F.expr(
                f"struct('{name}' AS column_name, string({name}) AS bad_value, '{reason}' AS reason)"
            ),
        )
        for name, reason, fails in checks
    ]
    invalid = deliveries.filter(
        reduce(Column.__or__, [check.fails for check in checks])
    )
    return invalid.distinct().withColumn("faults", F.array_compact(F.array(*errors)))


def build_validation_report(quarantine: DataFrame) -> DataFrame:
    """Return one row per quarantined sighting and validation error."""
    return quarantine.select("id_obs", F.inline("faults"))


def explode_observers(deliveries: DataFrame, delimiter: str = "&") -> DataFrame:
    """Return one row per sighting and listed observer, with its list position. Malformed lists produce no rows."""
    observer_lists = deliveries.select("id_obs", "observateur").distinct()
    exploded = F.posexplode(text.parse_id_list(F.col("observateur"), delimiter)).alias(
        "index", "id_personne"
    )
    return observer_lists.select("id_obs", exploded).selectExpr(
        "id_obs", "index + 1 AS position", "id_personne"
    )
