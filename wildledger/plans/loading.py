"""Load staged sightings into their dataset and refresh all dependent tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wildledger.config import ImportConfig
from wildledger.operators import (
    changes,
    datasets,
    harmonise,
    ledger,
    people,
    sightings,
    spatial,
)
from wildledger.operators.skew import broadcast_if_small
from wildledger.plans import publication
from wildledger.plans.staging import N_QUARANTINED, STAGED_DATASET
from wildledger.reports.reconciliation import holdings
from wildledger.session import run_concurrently, materialise, scratch_scope
from wildledger.sources.tables import Source, open_source
from wildledger.sources.warehouse import Transaction, Warehouse, open_warehouse

log = logging.getLogger(__name__)

# Keys of the metadata that a load's writes record in ``Transaction.notes``.
N_LOADED = "n_loaded"
N_UNSUPPORTED = "n_unsupported_geometry"
ZONES_DIGEST = "zones_digest"
ZONE_SIDES = "zone_sides"


@dataclass(frozen=True)
class LoadReport:
    """Row counts of a load. The first three describe the whole observation table."""

    n_before_delete: int
    n_after_delete: int
    n_after_load: int
    n_loaded: int
    n_quarantined: int
    n_unsupported_geometry: int


def load_observations(
    spark: SparkSession,
    target: Warehouse | str,
    lookups: Source | str,
    config: ImportConfig,
) -> LoadReport:
    """Load the data staged by ``stage_sources``. ``lookups`` holds the taxon list and the zones.

    All tables are committed atomically. Other datasets are not rewritten.
    """
    with scratch_scope(spark), open_warehouse(spark, target).begin("load") as txn:
        return load(txn, open_source(spark, lookups), config)


def load(
    txn: Transaction,
    lookups: Source,
    config: ImportConfig,
    *staging_tasks: Callable[[], None],
) -> LoadReport:
    """Run all load steps. Public ids are random, so downstream tables are derived from the written observations.

    Observations need only the quarantine step, so any remaining ``staging_tasks`` run concurrently with their write.
    """
    dataset_id = config.dataset_id
    if txn.notes.get(STAGED_DATASET) != dataset_id:
        raise ValueError(
            f"The staged sources are not those of {dataset_id!r}; stage them first"
        )
    stats_before, zone_grid, *_ = run_concurrently(
        txn.spark,
        lambda: store_observations(txn, txn, lookups, config, txn.read("quarantine")),
        lambda: get_or_build_zone_grid(txn, lookups.read("zones")),
        lambda: backfill_link_datasets(txn),
        *staging_tasks,
    )
    run_concurrently(
        txn.spark,
        lambda: refresh_zone_relations(
            txn, zone_grid, [dataset_id], config.relate_shapes
        ),
        lambda: _refresh_ledger_and_publish(txn, config),
        lambda: refresh_links(
            txn, dataset_id, txn.read("observer_bridge"), txn.read("person_crosswalk")
        ),
        lambda: drop_links_to_reused_keys(
            txn, dataset_id, _get_max_key_in_use(stats_before, config)
        ),
        lambda: refresh_attributes(
            txn, dataset_id, txn.read("src_sightings"), config.attributes
        ),
    )
    report = LoadReport(
        n_before_delete=stats_before.n_dataset + stats_before.n_kept,
        n_after_delete=stats_before.n_kept,
        n_after_load=stats_before.n_kept + txn.notes[N_LOADED],
        n_loaded=txn.notes[N_LOADED],
        n_quarantined=txn.notes[N_QUARANTINED],
        n_unsupported_geometry=txn.notes[N_UNSUPPORTED],
    )
    log.info("Loaded %s: %s", dataset_id, report)
    return report


def store_observations(
    txn: Transaction,
    source: Source,
    lookups: Source,
    config: ImportConfig,
    quarantine: DataFrame | None = None,
) -> Row:
    """Overwrite the dataset with the source's valid sightings, or merge them in. Returns pre-load table statistics."""
    dataset_ids = [config.dataset_id]
    source_sightings = source.read("src_sightings")
    ledger_entries = txn.before.read("id_ledger", dataset_ids)
    stats_before, lookup_tables, valid_ids = run_concurrently(
        txn.spark,
        lambda: holdings(txn.before.read("observations"), config.dataset_id).first(),
        lambda: prepare_lookups(txn, source.read("src_places"), lookups, config),
        lambda: materialise(sightings.get_valid_ids(source_sightings, quarantine)),
    )
    max_key = _get_max_key_in_use(stats_before, config)
    if config.incremental:
        existing = txn.before.read("observations", dataset_ids)
        observations = changes.merge_observations(
            source_sightings,
            existing,
            lookup_tables,
            ledger_entries,
            config,
            max_key,
            valid_ids,
        )
    else:
        observations = harmonise.conform_observations(
            source_sightings, lookup_tables, ledger_entries, config, max_key, valid_ids
        )
    counts = {
        N_LOADED: F.count("*"),
        N_UNSUPPORTED: F.count(
            F.when(has_unsupported_geometry(config.relate_shapes), 1)
        ),
    }
    txn.replace_datasets("observations", dataset_ids, observations, counts)
    return stats_before


def get_or_build_zone_grid(txn: Transaction, zones: DataFrame) -> spatial.PolygonGrid:
    """Return the zone grid index cached in the warehouse, rebuilding it only when the zones have changed."""
    polygons = spatial.get_zone_polygons(zones)
    digest = polygons.selectExpr(
        "string(coalesce(sum(CAST(xxhash64(*) AS decimal(38))), 0))"
    ).first()[0]
    if txn.notes.get(ZONES_DIGEST) != digest:
        measures = {ZONES_DIGEST: F.lit(digest), ZONE_SIDES: F.collect_set("side")}
        txn.replace(
            "zone_cells",
            spatial.build_grid_cells(polygons, "geometrie"),
            measures=measures,
        )
    return spatial.PolygonGrid(polygons, txn.read("zone_cells"), txn.notes[ZONE_SIDES])


def _get_max_key_in_use(stats_before: Row, config: ImportConfig) -> int:
    """Return the highest key still in use. A full load frees the dataset's keys; an incremental load keeps them."""
    return (
        stats_before.max_key if config.incremental else stats_before.max_kept_key
    ) or 0


def _refresh_ledger_and_publish(txn: Transaction, config: ImportConfig) -> None:
    # The next import joins the ledger by hash, so a global sort across its files is not worth a shuffle.
    refresh_ledger(txn, config.dataset_id, config.retain_absent_ids, total_order=False)
    publication.publish(txn, config.publication)


def append_missing_datasets(
    txn: Transaction, candidates: DataFrame, programme: str
) -> None:
    """Append the candidate datasets that are not yet in the registry."""
    missing = datasets.build_missing_entries(
        txn.read("datasets"), candidates, programme
    )
    if not missing.isEmpty():
        txn.append("datasets", missing)


def register_dataset(txn: Transaction, config: ImportConfig) -> None:
    """Register the configured dataset if it is not already registered."""
    append_missing_datasets(
        txn, datasets.build_dataset_candidate(txn.spark, config), config.programme
    )


def prepare_lookups(
    txn: Transaction, places: DataFrame, lookups: Source, config: ImportConfig
) -> harmonise.Lookups:
    """Register the dataset if needed and return the lookup tables used for harmonisation."""
    # Measuring the lookups for broadcast avoids two shuffles of the wide rows when Spark overestimates their size.
    taxa, places, _ = run_concurrently(
        txn.spark,
        lambda: broadcast_if_small(lookups.read("taxa").select("cd_nom", "cd_ref")),
        lambda: broadcast_if_small(places.select("id", "nom")),
        lambda: register_dataset(txn, config),
    )
    if config.sensitive_list:
        publication.activate_sensitive_list(
            txn, config.dataset_id, lookups.read("taxon_status"), config.sensitive_list
        )
    return harmonise.Lookups(
        taxa,
        places,
        txn.read("datasets"),
        *publication.get_active_sensitive_list(txn, config.dataset_id),
    )


def refresh_ledger(
    txn: Transaction,
    dataset_id: str,
    retain_absent: bool = False,
    total_order: bool = True,
) -> None:
    """Rebuild the dataset's ledger from its observations, dropping absent records unless ``retain_absent`` is set."""
    observations = txn.read("observations", [dataset_id])
    if retain_absent:
        entries = ledger.merge_ledger(txn.read("id_ledger", [dataset_id]), observations)
    else:
        entries = ledger.build_ledger_entries(observations, total_order)
    txn.replace_datasets("id_ledger", [dataset_id], entries)


def backfill_link_datasets(txn: Transaction) -> None:
    """Backfill ``jdd_id`` on pre-existing links from their observations. Needed only once per warehouse."""
    if "jdd_id" not in txn.schema("observation_people").names:
        backfilled = people.with_link_dataset(
            txn.read("observation_people"), txn.before.read("observations")
        )
        txn.replace_by_dataset("observation_people", backfilled)


def refresh_links(
    txn: Transaction, dataset_id: str, bridge: DataFrame, crosswalk: DataFrame
) -> None:
    """Rebuild the dataset's observation-person links from its observer lists."""
    backfill_link_datasets(txn)
    links = people.link_observers(
        txn.read("observations", [dataset_id]), bridge, crosswalk
    )
    txn.replace_datasets("observation_people", [dataset_id], links)


def drop_links_to_reused_keys(
    txn: Transaction, dataset_id: str, after_key: int
) -> None:
    """Drop orphaned links whose key was just reassigned, so that new records do not inherit unrelated observers."""
    orphaned_links = txn.read("observation_people", [None])
    new_keys = txn.read("observations", [dataset_id]).select("cle_obs")
    if (
        not orphaned_links.filter(F.col("cle_obs") > after_key)
        .join(new_keys, "cle_obs")
        .isEmpty()
    ):
        txn.replace_datasets(
            "observation_people",
            [None],
            orphaned_links.join(new_keys, "cle_obs", "anti"),
        )


def has_unsupported_geometry(relate_shapes: bool) -> Column:
    """Return a predicate for non-empty geometries of a type that ``refresh_zone_relations`` skips."""
    return spatial.has_geometry_other_than(
        ["POINT", *spatial.SHAPE_KINDS] if relate_shapes else ["POINT"]
    )


def refresh_zone_relations(
    txn: Transaction,
    zone_grid: spatial.PolygonGrid,
    dataset_ids: Sequence[str],
    relate_shapes: bool = False,
) -> None:
    """Rebuild the zone relations of the given datasets."""
    observations = txn.read("observations", dataset_ids)
    relations = spatial.join_points_to_zones(observations, zone_grid)
    if relate_shapes:
        relations = relations.unionByName(
            spatial.join_shapes_to_zones(observations, zone_grid).drop("kind")
        )
    txn.replace_datasets("observation_zones", dataset_ids, relations)


def refresh_attributes(
    txn: Transaction,
    dataset_id: str,
    source_sightings: DataFrame,
    labels: Mapping[str, str],
) -> None:
    """Rebuild the dataset's attribute rows from the source columns in ``labels``, or delete them if it is empty."""
    if labels:
        attributes = harmonise.unpivot_attributes(
            source_sightings, txn.read("observations", [dataset_id]), labels
        )
        txn.replace_datasets("observation_attributes", [dataset_id], attributes)
    else:
        txn.delete_datasets("observation_attributes", [dataset_id])
