"""Tests that compare distributed algorithms with brute-force results on inputs that exercise uncommon code paths."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import assert_rows, row_multiset, make_df, settings
from wildledger import schemas
from wildledger.operators import (
    graph,
    keys,
    proximity,
    release,
    sets,
    sightings,
    skew,
    spatial,
    taxa,
)
from wildledger.reports import contributors

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def draw():
    return random.Random(7)


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_consecutive_in_id_order_for_sparse_ids(
    spark, draw, partitions
):
    ids = {
        -(2**63),
        -1,
        0,
        2**63 - 1,
        *range(16_000, 34_000, 3),
        *(draw.randrange(-(2**63), 2**63) for _ in range(500)),
    }
    df = make_df(spark, "id long", [(row_id,) for row_id in ids]).repartition(
        partitions
    )
    assert_rows(
        keys.surrogate_keys(df, "id", "key", after=60),
        enumerate(sorted(ids), start=61),
        "key",
        "id",
    )


def test_running_total(spark, draw):
    weights = {
        draw.randrange(-(10**12), 10**12): draw.randrange(100) for _ in range(300)
    }
    totals_df = keys.with_running_total(
        make_df(spark, "id long, weight long", weights.items()), "id", "weight", "total"
    )
    assert_rows(
        totals_df,
        zip(sorted(weights), accumulate(weights[key] for key in sorted(weights))),
        "id",
        "total",
    )


def test_classifies_conflicts_on_composite_key(spark):
    existing_df = make_df(
        spark, "a string, b string", [("x", "y"), ("x", "y"), ("x", None)]
    )
    cases = [
        (1, "x", "y", "clash_stored"),
        (2, "x", None, "inserted"),
        (3, "x", None, "inserted"),
        (4, "", "", "inserted"),
        (5, "", "", "clash_batch"),
    ]
    assert_rows(
        keys.classify_conflicts(
            existing_df,
            make_df(spark, "id long, a string, b string", cases),
            ["a", "b"],
            "id",
        ),
        cases,
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, draw, how):
    left_df = make_df(
        spark,
        "id long, key long",
        [(i, draw.choice([0, 0, 0, None, i])) for i in range(3000)],
    )
    right_df = make_df(
        spark,
        "key long, value long",
        [(0, 1), (0, 2), (None, 3), *[(key, key) for key in range(1, 3000, 2)]],
    )
    expected_df = left_df.join(right_df, "key", how)
    assert row_multiset(
        skew.salted_join(left_df, right_df, ["key"], "id", how), *expected_df.columns
    ) == row_multiset(expected_df)


def test_conflicting_sightings_with_same_id_raise_error(spark):
    raw_df = make_df(
        spark, "id_obs long, a string, b string", [(1, None, "a"), (1, "a", None)]
    )
    with pytest.raises(
        SparkRuntimeException, match="Source id 1 does not identify one sighting"
    ):
        sightings.verified_sightings(raw_df).collect()


def test_all_rows_with_null_id_are_quarantined(spark):
    raw_df = make_df(
        spark, schemas.SIGHTINGS, [{"id_obs": 1}, {"effectif": 1}, {"effectif": 2}]
    )
    assert_rows(sightings.get_valid_sightings(raw_df), [(1,)], "id_obs")
    assert_rows(
        sightings.build_validation_report(sightings.get_invalid_sightings(raw_df)),
        [(None, "id_obs", None, "missing")] * 2,
    )


def test_connected_components_with_long_path_hub_and_isolated_nodes(spark, draw):
    path = draw.sample(range(600), 600)
    edges = [*pairwise(path), *[(600, spoke) for spoke in range(601, 900)], (905, 905)]
    edges += [
        (draw.randrange(910, 1200), draw.randrange(910, 1200)) for _ in range(150)
    ]
    draw.shuffle(edges)
    repartitioned_df = make_df(spark, "a long, b long", edges).repartition(5)
    edges_df = repartitioned_df.selectExpr(
        "struct(a AS id) AS node", "struct(b AS id) AS neighbour"
    )
    with settings(
        spark, NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        labelled_df = graph.with_connected_component(
            spark.range(1200).selectExpr("struct(id) AS node"),
            edges_df,
            edges_in_memory=80,
        )
        components = (
            labelled_df.groupBy("component").agg(F.collect_list("node.id")).collect()
        )
    assert {frozenset(members) for _, members in components} == reference_components(
        range(1200), edges
    )
    assert sum(len(members) for _, members in components) == 1200


@pytest.mark.parametrize("busy_above", [0, 1, 100])
def test_observer_networks_with_overlapping_large_teams(spark, draw, busy_above):
    teams = [
        draw.sample(range(150), size)
        for size in (70, 60, 12, 12, 8, 6, *[draw.randint(1, 4) for _ in range(60)])
    ]
    teams += [[200], [201, 202], list(range(210, 220))]
    co_observers = defaultdict(set)
    for team in teams:
        for person in team:
            co_observers[person] |= set(team) - {person}
    networks = reference_components(
        co_observers, [(team[0], person) for team in teams for person in team]
    )
    links_df = make_df(
        spark,
        schemas.OBSERVATION_PEOPLE,
        [(key, person, "Obs") for key, team in enumerate(teams) for person in team * 2],
    )
    expected = [
        (person, len(co_observers[person]), min(network), len(network))
        for network in networks
        for person in network
    ]
    assert_rows(
        contributors.observer_networks(links_df, crowd_above=4, busy_above=busy_above),
        expected,
    )


def test_observer_networks_avoid_pairwise_join_for_large_teams(spark):
    # A pairwise self-join of these teams would produce 135 million rows. Person -1 is in every team.
    members_df = spark.range(1500 * 300).selectExpr(
        "id DIV 300 AS cle_obs", "if(id % 300 = 0, -1, id) AS id_personne"
    )
    networks_df = contributors.observer_networks(
        members_df.withColumn("role_personne", F.lit("Obs"))
    )
    assert_rows(
        networks_df.groupBy("n_companions", "network_id").count(),
        [(299, -1, 1500 * 299), (1500 * 299, -1, 1)],
    )


@pytest.mark.parametrize("n_sets, block_size", [(6, 1), (300, 70), (300, 4096)])
def test_sums_weights_of_disjoint_sets(spark, draw, n_sets, block_size):
    random_sets = {
        (
            draw.randrange(2),
            tuple(sorted(draw.sample(range(-4, 12), draw.randrange(5)))),
        )
        for _ in range(n_sets)
    }
    rows = [
        (group, list(items), draw.randrange(1, 2**40))
        for group, items in sorted(random_sets | {(2, ()), (3, (1,))})
    ]
    expected = [
        (
            group,
            items,
            sum(
                weight
                for other_group, other_items, weight in rows
                if other_group == group and not {*items} & {*other_items}
            ),
        )
        for group, items, _ in rows
    ]
    df = make_df(spark, "crowd long, held array<long>, weight long", rows)
    assert_rows(sets.sum_disjoint_weights(df, "crowd", "held", block_size), expected)


@pytest.mark.parametrize("in_memory", [30, 1000])
@pytest.mark.parametrize("count", [True, False])
def test_radius_search_in_dense_cluster(spark, draw, count, in_memory):
    points = {
        (draw.choice("abc"), round(draw.gauss(0, stddev)), round(draw.gauss(0, stddev)))
        for stddev in (3, 60, 300) * 250
    }
    sites = [
        (i, owner, float(x), float(y), draw.randint(1, 3))
        for i, (owner, x, y) in enumerate(sorted(points))
    ]
    expected = []
    for probe, owner, x, y, _ in sites:
        candidates = [
            ((x - sx) ** 2 + (y - sy) ** 2, site, weight)
            for site, site_owner, sx, sy, weight in sites
            if site_owner != owner
        ]
        if neighbours := sorted(
            candidate for candidate in candidates if candidate[0] <= 100**2
        ):
            expected.append(
                (
                    probe,
                    neighbours[0][1],
                    math.sqrt(neighbours[0][0]),
                    sum(weight for *_, weight in neighbours),
                )[: 3 + count]
            )
    sites_df = make_df(
        spark, "site long, owner string, x double, y double, weight long", sites
    )
    probes_df = sites_df.withColumnRenamed("site", "probe")
    result_df = proximity.search_within_radius(
        probes_df, sites_df, 100, count=count, crowded_above=8, in_memory=in_memory
    )
    assert_rows(result_df, expected)


def reference_covers(ring, x, y) -> bool:
    """Return whether the point is inside or on the ring, using the winding number in exact arithmetic."""
    winding = 0
    for (x1, y1), (x2, y2) in pairwise(ring):
        if y1 == y2 == y and min(x1, x2) <= x <= max(x1, x2):
            return True
        if y1 != y2 and min(y1, y2) <= y <= max(y1, y2):
            crossing_x = x1 + Fraction((x2 - x1) * (y - y1), y2 - y1)
            if crossing_x == x:
                return True
            winding += (crossing_x < x and y > min(y1, y2)) * (1 if y2 > y1 else -1)
    return winding != 0


@pytest.mark.parametrize("cells_across", [1, 16, 200])
def test_point_in_polygon_join_handles_concave_polygons_at_any_grid_size(
    spark, draw, cells_across
):
    def make_star_ring():
        polar_coords = [
            (draw.randint(8, 24), step * math.tau / 14) for step in range(14)
        ]
        ring = [
            (round(radius * math.cos(angle)), round(radius * math.sin(angle)))
            for radius, angle in polar_coords
        ]
        return (ring + ring[:1])[:: draw.choice([1, -1])]

    rings = [
        make_star_ring(),
        make_star_ring(),
        make_star_ring(),
        [(-16, -8), (16, -8), (16, 8), (-16, 8), (-16, -8)],
    ]
    polygons = [
        (i, f"POLYGON(({','.join(f'{x} {y}' for x, y in ring)}))")
        for i, ring in enumerate(rings)
    ]
    points = [(x, y) for x in range(-25, 26) for y in range(-25, 26)]
    grid = spatial.build_polygon_grid(
        make_df(spark, "zone int, wkt string", polygons), "wkt", cells_across
    )
    expected = [
        (x, y, i)
        for x, y in points
        for i, ring in enumerate(rings)
        if reference_covers(ring, x, y)
    ]
    assert_rows(
        spatial.join_covering_polygons(
            make_df(spark, "x double, y double", points), grid
        ),
        expected,
    )


def test_oversized_zone_does_not_change_grid_cells_of_other_zones(spark):
    def make_square_wkt(x, y, side):
        return f"POLYGON(({x} {y},{x + side} {y},{x + side} {y + side},{x} {y + side},{x} {y}))"

    tiles = [
        (10 * x + y, make_square_wkt(1000 * x, 1000 * y, 1000))
        for x in range(10)
        for y in range(10)
    ]
    baseline_grid, mixed_grid = (
        spatial.build_polygon_grid(make_df(spark, "zone int, wkt string", zones), "wkt")
        for zones in (tiles, [*tiles, (-1, make_square_wkt(-2e7, -2e7, 4e7))])
    )
    assert row_multiset(mixed_grid.cells.filter("zone >= 0")) == row_multiset(
        baseline_grid.cells
    )
    max_candidates_df = (
        mixed_grid.cells.groupBy("side", *spatial.CELL_KEY)
        .count()
        .groupBy("side")
        .max("count")
    )
    assert sorted(row[1] for row in max_candidates_df.collect()) == [1, 4]
    points_df = make_df(spark, "x double, y double", [(1500, 2500), (-5, -5), (3e7, 0)])
    assert_rows(
        spatial.join_covering_polygons(points_df, mixed_grid),
        [(1500, 12), (1500, -1), (-5, -1)],
        "x",
        "zone",
    )


def test_lineages_use_nearest_ancestor_per_rank_and_handle_cycles(spark):
    cycle = [(3, 4, "GN", "c"), (4, 5, "FM", "d"), (5, 3, "OR", "e")]
    tree = [(1, 2, "ES", "a"), (2, 3, "GN", None), *cycle, (6, 9, "GN", "f")]
    taxa_df = make_df(
        spark, "cd_nom long, cd_sup long, rang string, lb_nom string", tree
    )
    expected = [
        (1, None, "d"),
        (2, None, "d"),
        (3, "c", "d"),
        (4, "c", "d"),
        (5, "c", "d"),
        (6, "f", None),
    ]
    assert_rows(
        taxa.resolve_lineages(taxa_df, {"genus": "GN", "family": "FM"}), expected
    )


def test_spatial_join_handles_zone_with_hole(spark):
    zone = {
        "zone_id": 1,
        "geometrie": "POLYGON((0 0,100 0,100 100,0 100,0 0),(40 40,60 40,60 60,40 60,40 40))",
    }
    cases = {
        "LINESTRING(-10 20,110 20)": True,
        "LINESTRING(-1e15 20,1e15 20)": True,
        "LINESTRING(-10 10,10 -10)": True,
        "LINESTRING(-10 9,9 -10)": False,
        "LINESTRING(10 10,20 20)": True,
        "LINESTRING(45 45,55 55)": False,
        "LINESTRING(45 45,60 50)": True,
        "LINESTRING(101 0,200 0)": False,
        "MULTIPOINT((50 50),(-1 0))": False,
        "MULTIPOINT(50 50,100 100)": True,
        "POLYGON((-9 -9,300 -9,-9 300,-9 -9))": True,
        "POLYGON((45 45,55 45,50 55,45 45))": False,
        "POLYGON((30 30,70 30,70 70,30 70,30 30))": True,
        "POLYGON((-9 -9,900 -9,-9 900,-9 -9),(-1 -1,101 -1,101 101,-1 101,-1 -1))": False,
    }
    observations_df = make_df(
        spark, "cle_obs long, geom string, jdd_id string", enumerate(cases)
    )
    result_df = spatial.join_shapes_to_zones(
        observations_df, spatial.build_zone_grid(make_df(spark, schemas.ZONES, [zone]))
    )
    assert_rows(
        result_df,
        [(key,) for key, intersects in enumerate(cases.values()) if intersects],
        "cle_obs",
    )


def test_synonym_resolution_handles_long_chains_and_cycles(spark):
    chain = [(code, max(code - 1, 0)) for code in range(70)]
    broken_chain = [(code, code + 1) for code in range(100, 140)]
    cyclic_chain = [(code, code + 1) for code in range(200, 230)] + [(230, 215)]
    expected = [(code, 0, code, "resolved") for code, _ in chain]
    expected += [(code, None, None, "broken") for code, _ in broken_chain]
    expected += [(code, None, None, "loop") for code, _ in cyclic_chain]
    assert_rows(
        taxa.resolve_synonym_chains(
            make_df(spark, schemas.TAXA, chain + broken_chain + cyclic_chain)
        ),
        expected,
    )


def test_roll_up_handles_deep_branches_and_cycles(spark, draw):
    parents = {code: code - 1 for code in range(40)} | {
        code: draw.randrange(100, 200) for code in range(100, 200)
    }
    obs_counts = Counter(draw.choices([*parents, None, 999], k=150))
    subtree_counts = defaultdict(list)
    for code in obs_counts:
        ancestor, seen = code, set()
        while ancestor in parents and ancestor not in seen:
            seen.add(ancestor)
            subtree_counts[ancestor].append(obs_counts[code])
            ancestor = parents[ancestor]
    taxa_df = make_df(
        spark, schemas.TAXA, [(code, code, parent) for code, parent in parents.items()]
    )
    result_df = taxa.roll_up_tree(
        make_df(spark, "cd_ref long", [(code,) for code in obs_counts.elements()]),
        taxa_df,
    )
    assert_rows(
        result_df,
        [
            (code, None, obs_counts[code], sum(counts), len(counts))
            for code, counts in subtree_counts.items()
        ],
    )


def test_observer_credits_preserve_id_order_for_sparse_ids(spark):
    ids = [-(2**40), -1, 0, 70_000, 2**50]
    people_df = make_df(
        spark,
        schemas.PEOPLE,
        [
            {"id_personne": key, "identite": f"p{key}", "anonymiser": False}
            for key in ids
        ],
    )
    links_df = make_df(
        spark,
        schemas.OBSERVATION_PEOPLE,
        [(1, key, "Obs") for key in reversed(ids * 2)],
    )
    credits_df = release.build_observer_credits(
        make_df(spark, "cle_obs long", [(1,), (2,)]), links_df, people_df
    )
    assert_rows(credits_df, [(1, 5, ", ".join(f"p{key}" for key in ids)), (2, 0, None)])
