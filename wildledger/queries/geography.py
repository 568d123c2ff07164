"""Geospatial queries over locations, zones and atlas grids."""

from pyspark.sql import DataFrame, SparkSession

from wildledger.models import habitat, terrain
from wildledger.operators import spatial
from wildledger.plans import maintenance
from wildledger.queries.common import (
    DATASET,
    TRAIN_BEFORE,
    read_sightings,
    table,
    tables,
    create_scratch_warehouse,
)
from wildledger.reports import atlas, estimates, source_quality


def geometry_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sighting's geometry type, vertex count and bounding box."""
    geometries = read_sightings(spark, folder).select("id_obs", "geometrie")
    return spatial.with_geometry_profile(geometries, "geometrie").drop("geometrie")


def spatial_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the zones that cover each point observation in the dataset."""
    target = create_scratch_warehouse(spark, folder, "observations")
    maintenance.refresh_zones(target, table(spark, folder, "zones"), [DATASET])
    return target.read("observation_zones").drop("jdd_id")


def shape_zone_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zones that intersect each transect, area or multi-point observation."""
    observations, zones = tables(spark, folder, "observations", "zones")
    return spatial.join_shapes_to_zones(
        observations, spatial.build_zone_grid(zones)
    ).select("cle_obs", "zone_id", "kind")


def nearest_place(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest named place for sightings that have none."""
    return source_quality.suggest_nearest_places(
        *tables(spark, folder, "src_sightings", "src_places")
    )


def commune_code_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each sighting's declared commune against its coordinates."""
    return source_quality.check_commune_codes(
        *tables(spark, folder, "src_sightings", "zones")
    )


def zone_taxon_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the species list for each zone."""
    return atlas.build_zone_inventory(*tables(spark, folder, "observations", "zones"))


def grid_atlas(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sampling effort and species richness on the 1 km and 10 km grids."""
    return atlas.build_grid_atlas(
        *tables(spark, folder, "observations", "observation_people")
    )


def taxon_yearly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of surveyed grid cells occupied by each taxon per year."""
    return atlas.compute_yearly_occupancy(table(spark, folder, "observations"))


def taxon_range_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the contiguous patches of each taxon's range."""
    return atlas.find_range_patches(table(spark, folder, "observations"))


def approx_commune_richness(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of taxa and observers per commune, by year and overall."""
    return estimates.estimate_commune_richness(
        *tables(spark, folder, "src_sightings", "taxa")
    )


def approx_altitude_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate elevation quantiles for each taxon."""
    return estimates.estimate_altitude_quantiles(
        *tables(spark, folder, "src_sightings", "taxa")
    )


def approx_dataset_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the intersection and union of atlas coverage for each pair of datasets."""
    return estimates.estimate_dataset_overlap(table(spark, folder, "observations"))


def estimate_elevation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict elevation for recent sightings and those missing it, using a terrain model trained on earlier records."""
    return terrain.estimate_elevations(
        table(spark, folder, "src_sightings"), TRAIN_BEFORE
    )


def habitat_suitability(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability of occurrence of each threatened taxon in each 5 km grid cell."""
    return habitat.habitat_suitability(
        *tables(spark, folder, "observations", "taxon_status")
    )
