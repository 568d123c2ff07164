"""Validation reports for a source: totals by validity level, backlog metrics, and a stratified sample for review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildledger.functions import rules, text
from wildledger.functions import vocabulary as V
from wildledger.operators.taxa import resolve_taxon


def summarize_by_taxon(deliveries: DataFrame, taxa: DataFrame) -> DataFrame:
    """Count sightings, presences and individuals per accepted taxon and validity level."""
    derived_columns = {
        "validite_niveau": V.VALIDITY.code(),
        "present": rules.is_present(),
        **rules.count_bounds(),
    }
    return (
        resolve_taxon(deliveries, taxa)
        .select("id_obs", "cd_ref", *rules.alias_columns(derived_columns))
        .distinct()
        .groupBy("cd_ref", "validite_niveau")
        .agg(
            F.expr("count(*) AS n_sightings"),
            F.expr("count_if(present) AS n_present"),
            F.expr("sum(denombrement_min) AS individuals_min"),
            F.expr("sum(denombrement_max) AS individuals_max"),
        )
    )


def summarize_validation_backlog(deliveries: DataFrame) -> DataFrame:
    """Count pending sightings and compute the exact median and p90 validation delay per study and year.

    The quantiles are computed from a histogram of delays in days, which stays small regardless of study size.
    """
    group_keys = ["id_etude", "obs_year"]
    delay = F.datediff(
        text.parse_decision_date(F.col("decision_validation")), rules.sighting_day()
    )
    sightings = deliveries.select(
        "id_obs",
        "id_etude",
        F.year(rules.sighting_day()).alias("obs_year"),
        rules.is_pending_validation().alias("pending"),
        (F.col("statut_validation") == V.REJECTED).alias("rejected"),
        delay.alias("days"),
    ).distinct()
    window = Window.partitionBy(*group_keys)
    return (
        sightings.groupBy(*group_keys, F.expr("if(days >= 0, days, NULL) AS delay"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(pending) AS pending"),
            F.expr("count_if(rejected) AS rejected"),
            F.expr("count_if(days >= 0) AS timed"),
        )
        .withColumns(
            {
                "so_far": F.sum("timed").over(window.orderBy("delay")),
                "total": F.sum("timed").over(window),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(n) AS n_sightings"),
            F.expr("sum(pending) AS n_pending"),
            F.expr("sum(rejected) AS n_rejected"),
            F.expr("sum(timed) AS n_delays"),
            F.expr("min(delay) FILTER (WHERE 2 * so_far >= total) AS median_delay"),
            F.expr("min(delay) FILTER (WHERE 10 * so_far >= 9 * total) AS p90_delay"),
        )
    )


def sample_pending(
    deliveries: DataFrame, taxa: DataFrame, per_taxon: int = 5, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of up to ``per_taxon`` pending sightings for each taxon.

    Rows are ranked by a hash of the id, so the sample is deterministic and independent of row order and
    duplicate deliveries. Each task keeps only its local top-k rows per taxon before the shuffle.
    """
    pending = (
        resolve_taxon(deliveries.filter(rules.is_pending_validation()), taxa)
        .filter("cd_ref IS NOT NULL")
        .select("cd_ref", "id_obs")
        .distinct()
    )
    sample_window = Window.partitionBy("cd_ref").orderBy(
        F.xxhash64(F.lit(seed), "id_obs"), "id_obs"
    )
    sampled = pending.withColumn("slot", F.row_number().over(sample_window)).filter(
        F.col("slot") <= per_taxon
    )
    totals = pending.groupBy("cd_ref").agg(F.count("*").alias("n_pending"))
    return sampled.join(totals, "cd_ref").select(
        "cd_ref", "slot", "id_obs", "n_pending"
    )
