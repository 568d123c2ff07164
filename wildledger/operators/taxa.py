"""Taxon codes: accepted names, synonym chains, the taxonomic tree and conservation lists."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.config import SensitiveList
from wildledger.functions import text
from wildledger.functions import vocabulary as V
from wildledger.operators.graph import with_connected_component
from wildledger.operators.skew import broadcast_if_small
from wildledger.session import materialise


def resolve_taxon(sightings: DataFrame, taxa: DataFrame) -> DataFrame:
    """Add the accepted taxon code as ``cd_ref``, or null if unknown. Local (negative) codes pass through unchanged."""
    code = F.col("_code")
    accepted_codes = taxa.selectExpr("cd_nom AS _code", "cd_ref AS _accepted")
    if sightings.isStreaming:
        # Stateful streaming queries have no adaptive execution to handle skewed taxon keys.
        accepted_codes = broadcast_if_small(accepted_codes)
    return (
        sightings.withColumn("_code", text.parse_integer(F.col("cd_nom")))
        .join(accepted_codes, "_code", "left")
        .withColumn("cd_ref", F.when(code < 0, code).otherwise(F.col("_accepted")))
        .drop("_code", "_accepted")
    )


def upgrade_taxa(
    observations: DataFrame, taxa: DataFrame, list_version: str
) -> DataFrame:
    """Migrate stored codes to the current taxon list, adding ``outcome``: local, unresolved, confirmed or replaced."""
    code_lookup = taxa.filter("cd_nom >= 0").selectExpr("cd_nom", "cd_ref AS _accepted")
    accepted_code = F.col("_accepted")
    upgraded = observations.join(code_lookup, "cd_nom", "left").withColumns(
        {
            "outcome": F.when(F.col("cd_nom") < 0, "local")
            .when(accepted_code.isNull(), "unresolved")
            .when(accepted_code == F.col("cd_ref"), "confirmed")
            .otherwise("replaced"),
            "cd_nom": F.coalesce(accepted_code, "cd_nom"),
            "cd_ref": F.coalesce(accepted_code, "cd_ref"),
            "version_taxref": F.when(accepted_code.isNotNull(), list_version).otherwise(
                F.col("version_taxref")
            ),
        }
    )
    return upgraded.select(*observations.columns, "outcome")


def filter_sensitive_statuses(
    taxon_status: DataFrame, sensitive_list: SensitiveList
) -> DataFrame:
    """Filter to the statuses whose threat or protection category is on the sensitive list."""
    is_sensitive = F.col("threat").isin(*sensitive_list.threats) | F.col(
        "protection"
    ).isin(*sensitive_list.protections)
    return taxon_status.filter(is_sensitive)


def get_sensitive_taxa(
    taxon_status: DataFrame, sensitive_list: SensitiveList
) -> DataFrame:
    """Return the distinct ``cd_ref`` codes of the taxa on the sensitive list."""
    return broadcast_if_small(
        filter_sensitive_statuses(taxon_status, sensitive_list)
        .select("cd_ref")
        .distinct()
    )


def withhold_sensitive_taxa(
    observations: DataFrame,
    taxon_status: DataFrame,
    sensitive_list: SensitiveList,
    run_time: datetime,
) -> DataFrame:
    """Mark the observations of listed taxa as sensitive and withheld. Other rows are unchanged."""
    updates = {
        "sensible": V.YES,
        "sensi_date_attribution": run_time,
        "sensi_niveau": V.WITHHELD_LEVEL,
        "sensi_referentiel": sensitive_list.name,
        "sensi_version_referentiel": sensitive_list.version,
    }
    sensitive_taxa = get_sensitive_taxa(taxon_status, sensitive_list).withColumn(
        "_listed", F.lit(True)
    )
    return (
        observations.join(sensitive_taxa, "cd_ref", "left")
        .withColumns(
            {
                name: F.when(F.col("_listed"), value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        .select(*observations.columns)
    )


def resolve_synonym_chains(taxa: DataFrame) -> DataFrame:
    """Resolve each name to its ``accepted_code``, with ``hops`` and ``status`` (resolved, broken or loop).

    Uses pointer doubling: each iteration extends every open path with the path starting at its endpoint.
    If an iteration closes no paths, those still open must lead into cycles.
    """
    paths = taxa.selectExpr(
        "cd_nom",
        "cd_ref AS reached",
        "CASE WHEN cd_ref = cd_nom THEN 0L ELSE 1L END AS hops",
        "CASE WHEN cd_ref = cd_nom THEN 'resolved' ELSE 'open' END AS status",
    )
    prev_n_open = None
    n_open = paths.filter("status = 'open'").count()
    while n_open and n_open != prev_n_open:
        next_paths = paths.selectExpr(
            "cd_nom AS reached",
            "reached AS next",
            "hops AS more_hops",
            "status AS next_status",
        )
        extended = (
            paths.filter("status = 'open'")
            .join(next_paths, "reached", "left")
            .selectExpr(
                "cd_nom", "next", "hops + more_hops", "coalesce(next_status, 'broken')"
            )
        )
        paths = materialise(paths.filter("status <> 'open'").union(extended))
        prev_n_open = n_open
        n_open = paths.filter("status = 'open'").count()
    return paths.selectExpr(
        "cd_nom",
        "CASE WHEN status = 'resolved' THEN reached END AS accepted_code",
        "CASE WHEN status = 'resolved' THEN int(hops) END AS hops",
        "CASE WHEN status = 'open' THEN 'loop' ELSE status END AS status",
    )


def resolve_lineages(taxa: DataFrame, ranks: Mapping[str, str]) -> DataFrame:
    """Return each ``cd_nom`` with a column per key of ``ranks``, naming its nearest ancestor (or itself) of that rank.

    Each iteration doubles the number of levels searched. If one finds nothing new, no later iteration can,
    so cycles and unknown parents terminate the search just as a root does.
    """
    rank_exprs = [
        f"CASE WHEN rang = '{code}' THEN struct(lb_nom) END AS {name}"
        for name, code in ranks.items()
    ]
    tree = taxa.selectExpr("cd_nom", "cd_sup AS ancestor", *rank_exprs)
    n_resolved = -1
    while n_resolved < (n_resolved := sum(tree.agg(*map(F.count, ranks)).first())):
        ancestors = tree.select(
            F.col("cd_nom").alias("ancestor"), F.struct("*").alias("above")
        )
        nearest = [f"coalesce({name}, above.{name}) AS {name}" for name in ranks]
        tree = materialise(
            tree.join(ancestors, "ancestor", "left").selectExpr(
                "cd_nom", "above.ancestor", *nearest
            )
        )
    return tree.selectExpr("cd_nom", *[f"{name}.lb_nom AS {name}" for name in ranks])


def roll_up_tree(observations: DataFrame, taxa: DataFrame) -> DataFrame:
    """Count observations (``n_total``) and observed codes (``n_taxa``) at or below each taxon.

    Observations are pre-aggregated by code, so the traversal runs on the taxon list alone. Each iteration
    adds a taxon's totals to the ancestor it points to and then applies pointer doubling, which avoids
    building the transitive closure of taxon-ancestor pairs.
    """
    direct_counts = observations.groupBy(F.col("cd_ref").alias("cd_nom")).agg(
        F.count("*").alias("n")
    )
    tree = materialise(
        taxa.join(direct_counts, "cd_nom", "left").selectExpr(
            "cd_nom",
            "rang",
            "cd_sup AS ancestor",
            "coalesce(n, 0) AS n_direct",
            "coalesce(n, 0) AS n_total",
            "bigint(n IS NOT NULL) AS n_taxa",
        )
    )
    prev_n_ancestors, n_ancestors = -1, None
    while n_ancestors not in (0, prev_n_ancestors):
        tree = materialise(_propagate_to_ancestors(tree))
        prev_n_ancestors = n_ancestors
        n_ancestors = tree.agg(F.count_distinct("ancestor")).first()[0]
    if n_ancestors:
        tree = _resolve_cycles(tree, taxa)
    return tree.filter("n_total > 0").select(
        "cd_nom", "rang", "n_direct", "n_total", "n_taxa"
    )


def _propagate_to_ancestors(tree: DataFrame) -> DataFrame:
    descendant_totals = tree.groupBy(F.col("ancestor").alias("cd_nom")).agg(
        F.sum("n_total").alias("more_total"), F.sum("n_taxa").alias("more_taxa")
    )
    return (
        tree.join(descendant_totals, "cd_nom", "left")
        .join(
            tree.selectExpr("cd_nom AS ancestor", "ancestor AS next"),
            "ancestor",
            "left",
        )
        .selectExpr(
            "cd_nom",
            "rang",
            "next AS ancestor",
            "n_direct",
            "n_total + coalesce(more_total, 0) AS n_total",
            "n_taxa + coalesce(more_taxa, 0) AS n_taxa",
        )
    )


def _resolve_cycles(tree: DataFrame, taxa: DataFrame) -> DataFrame:
    """Correct the totals of taxa in cycles, the only ones still referenced as ancestors when the roll-up stops.

    Each one's totals count every taxon in its cycle and every descendant of the cycle exactly once.
    """
    cycle_nodes = (
        tree.filter("ancestor IS NOT NULL").selectExpr("ancestor AS cd_nom").distinct()
    )
    edges = taxa.join(cycle_nodes, "cd_nom").selectExpr(
        "struct(cd_nom) AS node", "struct(cd_sup AS cd_nom) AS neighbour"
    )
    cycles = with_connected_component(edges.select("node"), edges).select(
        "node.cd_nom", "component"
    )
    totals = (
        tree.join(cycles.withColumnRenamed("cd_nom", "ancestor"), "ancestor")
        .groupBy("component")
        .agg(
            F.sum("n_direct").alias("loop_total"),
            F.expr("count_if(n_direct > 0) AS loop_taxa"),
        )
    )
    return tree.join(cycles.join(totals, "component"), "cd_nom", "left").withColumns(
        {
            "n_total": F.coalesce("loop_total", "n_total"),
            "n_taxa": F.coalesce("loop_taxa", "n_taxa"),
        }
    )
