"""Contributor reports: observer activity, organisation contributions and co-observer networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.functions import rules, text
from wildledger.operators.graph import with_connected_component
from wildledger.operators.keys import with_running_total
from wildledger.operators.people import attach_organisation, filter_observer_links
from wildledger.operators.sets import sum_disjoint_weights
from wildledger.operators.skew import (
    salted_fanout_join,
    salted_join,
    with_group_summary,
)
from wildledger.session import materialise

# These thresholds select the strategy for counting co-observers. All strategies are exact, so results are unaffected.
LARGE_TEAM_THRESHOLD = 32
HIGH_DEGREE_THRESHOLD = 32


def observer_activity(
    people: DataFrame, links: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return each person's observer totals and their rank by observation count.

    Ranks are derived from a histogram of observation counts, which avoids a global sort of all people.
    """
    count_columns = ["n_observations", "n_taxa", "n_datasets", "n_days"]
    totals = (
        filter_observer_links(links)
        .distinct()
        .join(observations, "cle_obs")
        .groupBy("id_personne")
        .agg(
            F.expr("count(*) AS n_observations"),
            F.expr("count(DISTINCT cd_ref) AS n_taxa"),
            F.expr("count(DISTINCT jdd_id) AS n_datasets"),
            F.expr("count(DISTINCT date_debut) AS n_days"),
            F.expr("min(date_debut) AS first_date"),
            F.expr("max(date_debut) AS last_date"),
        )
    )
    activity = materialise(
        people.select("id_personne")
        .join(totals, "id_personne", "left")
        .fillna(0, count_columns)
    )
    histogram = (
        activity.groupBy("n_observations")
        .count()
        .withColumn("most_first", -F.col("n_observations"))
    )
    ranks = with_running_total(
        histogram, "most_first", "count", "at_least_as_active"
    ).selectExpr("n_observations", "at_least_as_active - count + 1 AS activity_rank")
    return salted_join(activity, ranks, ["n_observations"], "id_personne").select(
        *activity.columns, "activity_rank"
    )


def count_organisation_contributions(
    raw_sightings: DataFrame, accounts: DataFrame, organisations: DataFrame
) -> DataFrame:
    """Count the distinct sightings that list an organisation's members as observers, per organisation and year."""
    sighting_observers = raw_sightings.select(
        "id_obs",
        F.year(rules.sighting_day()).alias("obs_year"),
        rules.is_publishable().alias("publishable"),
        F.explode(text.parse_id_list(F.col("observateur"))).alias("id_personne"),
    )
    totals = (
        sighting_observers.join(
            accounts.select("id_personne", "id_structure"), "id_personne"
        )
        .groupBy("id_structure", "obs_year")
        .agg(
            F.expr("count(DISTINCT id_obs) AS n_sightings"),
            F.expr(
                "count(DISTINCT id_obs) FILTER (WHERE publishable) AS n_publishable"
            ),
            F.expr("count(DISTINCT id_personne) AS n_observers"),
        )
    )
    return attach_organisation(totals, organisations).select(
        "id_structure",
        "obs_year",
        "organisme",
        "n_sightings",
        "n_publishable",
        "n_observers",
    )


def observer_networks(
    links: DataFrame,
    crowd_above: int = LARGE_TEAM_THRESHOLD,
    busy_above: int = HIGH_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return each observer's number of direct co-observers and their connected component in the co-observer graph.

    A team is the set of observers on one observation. One edge from each member to the team's first member is
    enough to connect them. Co-observer pairs are enumerated only for teams of up to ``crowd_above`` members,
    which bounds the fan-out per link. For larger teams (the ``crowd`` column), people who belong to exactly the
    same large teams form one weighted equivalence class, and co-observers are counted between classes. Each
    class's large teams are collected into an array unless the class is high-degree (the ``busy`` column),
    meaning it belongs to more than ``busy_above`` of them.
    """
    members = materialise(
        with_group_summary(
            filter_observer_links(links).distinct(), ["cle_obs"], "id_personne"
        )
    )
    observers = (
        members.select("id_personne")
        .distinct()
        .selectExpr("id_personne", "struct(id_personne AS id) AS node")
    )
    edges = members.filter("id_personne <> group_first").selectExpr(
        "struct(id_personne AS id) AS node", "struct(group_first AS id) AS neighbour"
    )
    networks = with_group_summary(
        with_connected_component(observers, edges.distinct()),
        ["component"],
        "id_personne",
    )
    return networks.join(
        _count_co_observers(members, crowd_above, busy_above), "id_personne", "left"
    ).selectExpr(
        "id_personne",
        "coalesce(n, 0) AS n_companions",
        "group_first AS network_id",
        "group_size AS network_size",
    )


def _count_co_observers(
    members: DataFrame, crowd_above: int, busy_above: int
) -> DataFrame:
    team_size = F.col("group_size")
    small_team_pairs = (
        members.filter(team_size.between(2, crowd_above))
        .groupBy("cle_obs")
        .agg(F.expr("sort_array(collect_list(id_personne)) AS team"))
        .select("team")
        .distinct()
        .selectExpr("explode(team) AS id_personne", "team")
        .selectExpr(
            "id_personne", "explode(array_remove(team, id_personne)) AS companion"
        )
        .distinct()
    )
    large_team_members = members.filter(team_size > crowd_above).selectExpr(
        "id_personne", "cle_obs AS crowd", "group_size AS size"
    )
    if large_team_members.isEmpty():
        return small_team_pairs.groupBy("id_personne").agg(F.count("*").alias("n"))
    person_classes = materialise(
        _assign_equivalence_classes(large_team_members, busy_above)
    )
    class_memberships = materialise(
        large_team_members.join(
            person_classes.filter("id_personne = class"), "id_personne"
        )
    )
    teams_by_size_desc = F.expr(
        "sort_array(collect_list(struct(size, crowd)), false).crowd AS crowds"
    )
    class_teams = materialise(
        class_memberships.filter("NOT busy")
        .groupBy("class", "weight")
        .agg(teams_by_size_desc)
    )
    high_degree_pairs = materialise(_count_high_degree_cooccurrences(class_memberships))

    cooccurrences = _count_first_cooccurrences(class_teams).union(
        high_degree_pairs.select("class", "met")
    )
    class_totals = cooccurrences.groupBy("class").agg((F.sum("met") - 1).alias("n"))
    large_team_counts = salted_join(
        person_classes, class_totals, ["class"], "id_personne"
    ).select("id_personne", "n")
    person_teams = person_classes.join(class_teams, "class", "left").select(
        "id_personne", "class", "crowds"
    )
    small_team_only_counts = (
        small_team_pairs.join(person_teams, "id_personne", "left")
        .join(
            person_teams.toDF("companion", "other", "their_crowds"), "companion", "left"
        )
        .filter("arrays_overlap(crowds, their_crowds) IS NOT TRUE")
        .join(high_degree_pairs, ["class", "other"], "anti")
        .selectExpr("id_personne", "1 AS n")
    )
    return (
        small_team_only_counts.union(large_team_counts)
        .groupBy("id_personne")
        .agg(F.sum("n").alias("n"))
    )


def _assign_equivalence_classes(
    large_team_members: DataFrame, busy_above: int
) -> DataFrame:
    """Group people by a 128-bit digest of their set of large teams. ``class`` is the id of the group's first member."""
    digest = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "crowd")) for seed in (1, 2)]
    ).alias("digest")
    person_digests = large_team_members.groupBy("id_personne").agg(
        digest, (F.count("*") > busy_above).alias("busy")
    )
    return with_group_summary(person_digests, ["digest"], "id_personne").selectExpr(
        "id_personne", "busy", "group_first AS class", "group_size AS weight"
    )


def _count_high_degree_cooccurrences(class_memberships: DataFrame) -> DataFrame:
    """Return class pairs that share a large team and include a high-degree class. ``met`` is the size of ``other``."""
    other_classes = class_memberships.selectExpr(
        "crowd", "class AS other", "weight AS met", "busy AS also_busy"
    )
    high_degree_classes = class_memberships.filter("busy").select(
        "crowd", "class", "weight"
    )
    pairs = (
        salted_fanout_join(other_classes, high_degree_classes, ["crowd"], "other")
        .drop("crowd")
        .distinct()
    )
    symmetric_pairs_expr = "array(struct(class, other, met), struct(other AS class, class AS other, weight AS met))"
    return pairs.selectExpr(
        f"inline(slice({symmetric_pairs_expr}, 1, if(also_busy, 1, 2)))"
    )


def _count_first_cooccurrences(class_teams: DataFrame) -> DataFrame:
    """For each class and each of its teams, count the members (``met``) who share no larger team with the class.

    Each class's teams are sorted by descending size. Within a team, classes with the same prefix of larger teams
    are grouped, and a pair of groups is counted only if their prefixes are disjoint. The largest team therefore
    needs a single comparison.
    """
    prefixes = class_teams.selectExpr(
        "*", "posexplode(crowds) AS (index, crowd)"
    ).selectExpr("class", "weight", "crowd", "slice(crowds, 1, index) AS larger")
    prefix_weights = materialise(
        prefixes.groupBy("crowd", "larger").agg(F.sum("weight").alias("weight"))
    )
    first_cooccurrences = sum_disjoint_weights(
        prefix_weights, "crowd", "larger"
    ).withColumnRenamed("weight", "met")
    return salted_join(
        prefixes, first_cooccurrences, ["crowd", "larger"], "class"
    ).select("class", "met")
