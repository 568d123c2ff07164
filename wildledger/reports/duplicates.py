"""Duplicate detection within a source and across datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.functions import text
from wildledger.operators.proximity import search_within_radius
from wildledger.operators.skew import find_duplicate_keys
from wildledger.operators.spatial import points
from wildledger.session import materialise


def find_duplicate_sightings(raw_sightings: DataFrame) -> DataFrame:
    """Find sightings with the same taxon, date, time, geometry and observer set. The smallest id is the one to keep."""
    observers = F.sort_array(F.array_distinct(text.parse_id_list(F.col("observateur"))))
    keyed_sightings = (
        raw_sightings.withColumn("observers", observers)
        .dropna(subset=["cd_nom", "date_obs", "geometrie", "observers"])
        .selectExpr(
            "id_obs",
            "struct(cd_nom, date_obs, heure_obs, geometrie, observers) AS event",
        )
    )
    duplicates = keyed_sightings.join(
        find_duplicate_keys(keyed_sightings.distinct(), ["event"], "id_obs"), "event"
    )
    return duplicates.selectExpr(
        "id_obs", "group_first AS keep_id_obs", "group_size"
    ).distinct()


def cross_dataset_duplicates(observations: DataFrame, radius: float = 100) -> DataFrame:
    """Find observations that match one in another dataset: same taxon, same date and within ``radius``.

    Matches are identical for a given taxon, date, dataset and position, so each such group is searched as one site.
    """
    match_keys = ["cd_ref", "date_debut"]
    site_keys = [*match_keys, "jdd_id", "x", "y"]
    observation_points = points(
        observations.dropna(subset=[*match_keys, "jdd_id"]), "geom"
    ).select("cle_obs", *site_keys)
    sites = materialise(
        observation_points.groupBy(*site_keys).agg(
            F.min("cle_obs").alias("site"), F.count("*").alias("weight")
        )
    ).withColumn("owner", F.col("jdd_id"))
    # Few sites share a taxon and date, so large cells add few comparisons and avoid a second pass for many probes.
    matches = search_within_radius(
        sites.withColumnRenamed("site", "probe"),
        sites,
        radius,
        match_keys,
        first_side=5 * radius,
    )
    matched_sites = sites.selectExpr("site AS probe", *site_keys).join(matches, "probe")
    return observation_points.join(matched_sites, site_keys).selectExpr(
        "cle_obs",
        "weight AS n_matches",
        "nearest AS nearest_cle_obs",
        "distance AS distance_m",
    )
