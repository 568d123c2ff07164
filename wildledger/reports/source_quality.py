"""Source data quality reports: issues that do not fail an import but that the data producer should review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.functions import geometry, rules, text
from wildledger.functions import vocabulary as V
from wildledger.operators import spatial
from wildledger.operators.harmonise import lookup_place
from wildledger.operators.proximity import search_within_radius
from wildledger.operators.taxa import resolve_taxon
from wildledger.session import materialise


def build_quality_flags(raw_sightings: DataFrame, places: DataFrame) -> DataFrame:
    """Flag missing or inconsistent values, returning one row per sighting and flag."""
    dates = rules.date_range()
    counts = rules.count_bounds()
    checks = {
        "no_date": dates["date_debut"].isNull() & dates["date_fin"].isNull(),
        "reversed_dates": dates["date_debut"] > dates["date_fin"],
        "negative_count": F.expr("least(effectif, effectif_min, effectif_max) < 0"),
        "reversed_counts": counts["denombrement_min"] > counts["denombrement_max"],
        "absent_with_count": rules.is_present(from_bounds=True) & ~rules.is_present(),
        "no_geometry": ~geometry.has_coordinates("geometrie"),
        "unknown_place": F.expr("id_lieu_dit IS NOT NULL AND place_known IS NULL"),
    }
    flagged = lookup_place(raw_sightings, places).select(
        "id_obs", F.explode(V.matching_labels(checks)).alias("flag")
    )
    return flagged.distinct()


def find_unmapped_labels(raw_sightings: DataFrame) -> DataFrame:
    """Find labels that have no vocabulary mapping and fall back to a default code, with their sighting counts."""
    unmapped_labels = {
        v.column: F.when(~F.col(v.column).isin(*v.codes), F.col(v.column))
        for v in V.VOCABULARIES
    }
    return (
        raw_sightings.select("id_obs", *rules.alias_columns(unmapped_labels))
        .unpivot("id_obs", None, "column_name", "label")
        .filter("label IS NOT NULL")
        .groupBy("column_name", "label")
        .agg(
            F.count_distinct("id_obs").alias("n_sightings"),
            F.min("id_obs").alias("first_id_obs"),
        )
    )


def find_unresolved_taxon_names(raw_sightings: DataFrame, taxa: DataFrame) -> DataFrame:
    """Find the taxon names of sightings with an unresolved code, suggesting an accepted code if exactly one matches."""

    def normalise_name(column: str):
        return text.empty_to_null(F.lower(F.trim(column))).alias("name_key")

    unresolved = (
        resolve_taxon(raw_sightings, taxa)
        .filter("cd_ref IS NULL")
        .groupBy(normalise_name("nom_complet"))
        .agg(F.count_distinct("id_obs").alias("n_sightings"))
    )
    candidates = taxa.groupBy(normalise_name("lb_nom")).agg(
        F.count_distinct("cd_ref").alias("n"), F.min("cd_ref").alias("code")
    )
    return unresolved.join(candidates, "name_key", "left").selectExpr(
        "name_key",
        "n_sightings",
        "coalesce(n, 0) AS n_candidates",
        "if(n = 1, code, NULL) AS suggested_cd_ref",
    )


def check_commune_codes(raw_sightings: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare each sighting's declared commune with the one covering its point. On a shared border, either matches."""
    position = F.when(geometry.is_point("geometrie"), geometry.parse_point("geometrie"))
    sighting_points = raw_sightings.select(
        "id_obs", "code_insee", F.inline(F.array(position))
    )
    return (
        spatial.join_covering_polygons(
            sighting_points, spatial.build_commune_grid(zones), keep_all=True
        )
        .groupBy("id_obs", "code_insee")
        .agg(
            F.expr(
                "coalesce(min(if(code = code_insee, code, NULL)), min(code)) AS found_code"
            ),
            F.expr("count(x) > 0 AS is_point"),
        )
        .selectExpr(
            "id_obs",
            "code_insee",
            "found_code",
            """CASE WHEN NOT is_point THEN 'no_point'
                    WHEN found_code IS NULL THEN 'outside'
                    WHEN coalesce(code_insee, '') = '' THEN 'undeclared'
                    WHEN found_code = code_insee THEN 'match'
                    ELSE 'mismatch' END AS verdict""",
        )
    )


def suggest_nearest_places(
    raw_sightings: DataFrame, places: DataFrame, radius: float = 2000
) -> DataFrame:
    """Suggest the nearest named place within ``radius`` for each point sighting whose place is missing or unknown."""
    unmatched_sightings = raw_sightings.join(
        places.selectExpr("id AS id_lieu_dit"), "id_lieu_dit", "anti"
    )
    sighting_points = spatial.points(unmatched_sightings, "geometrie").selectExpr(
        "id_obs AS probe", "x", "y"
    )
    probes = materialise(sighting_points.distinct()).withColumn(
        "owner", F.lit("sighting")
    )
    sites = (
        spatial.points(places, "geometrie")
        .groupBy("x", "y")
        .agg(F.expr("min(struct(id, nom)) AS site"))
        .selectExpr("*", "'place' AS owner", "1 AS weight")
    )
    return probes.join(
        search_within_radius(probes, sites, radius, count=False), "probe", "left"
    ).selectExpr(
        "probe AS id_obs",
        "nearest.id AS place_id",
        "nearest.nom AS place_name",
        "distance AS distance_m",
    )
