"""Distributed connected components.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020): each iteration draws a new random ranking and merges every node into its
lowest-ranked neighbour, so the expected number of iterations is logarithmic in the graph size regardless
of diameter. Each task first contracts its local components, which saves most iterations and reduces a
high-degree node's edges to one row per task before the shuffle.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildledger.operators.skew import salted_join
from wildledger.session import materialise

MAX_EDGES_IN_MEMORY = 1_000_000


def with_connected_component(
    nodes: DataFrame, edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Add ``component`` to ``nodes``: the representative node of each node's connected component.

    ``nodes`` has a column ``node``, a struct of non-null numbers. ``edges`` has ``node`` and
    ``neighbour`` of that type; edges are undirected and may be duplicated. Each task holds about
    ``edges_in_memory`` edges in memory at a time.
    """
    mappings = []
    for seed in count():
        local_components = materialise(
            _find_local_components(edges, seed, edges_in_memory)
        )
        if local_components.isEmpty():
            break
        lowest_root = F.min_by("root", _hash_ranked_node("root", seed))
        mappings.append(
            local_components.groupBy("node").agg(lowest_root.alias("component"))
        )
        # Keep the nodes of a local component connected after each is contracted into its lowest-ranked root.
        edges = (
            local_components.withColumn(
                "merged", lowest_root.over(Window.partitionBy("node"))
            )
            .withColumn(
                "neighbour", F.min("merged").over(Window.partitionBy("task", "root"))
            )
            .selectExpr("merged AS node", "neighbour")
            .where("node <> neighbour")
            .distinct()
        )
    components = None
    for mapping in reversed(mappings):
        components = (
            mapping
            if components is None
            else _compose_component_mappings(mapping, components)
        )
    if components is None:
        return nodes.withColumn("component", F.col("node"))
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _compose_component_mappings(
    mapping: DataFrame, next_mapping: DataFrame
) -> DataFrame:
    final_components = next_mapping.selectExpr(
        "node AS component", "component AS final"
    )
    joined = salted_join(mapping, final_components, ["component"], "node", "left")
    return joined.selectExpr("node", "coalesce(final, component) AS component")


def _hash_ranked_node(node_col: str, seed: int) -> Column:
    return F.expr(f"struct(xxhash64({seed}, {node_col}) AS _rank, {node_col}.*)")


def _find_local_components(
    edges: DataFrame, seed: int, edges_in_memory: int
) -> DataFrame:
    """Return one row per node and chunk of edges, with ``root``, the lowest-ranked node reachable in that chunk."""

    # Nested functions are pickled by value, so the package need not be installed on the executors.
    def find_roots(batches):
        endpoints = pa.concat_arrays([batch["ends"].flatten() for batch in batches])
        fields = pa.Table.from_struct_array(endpoints).to_pandas()
        codes = fields.groupby(list(fields.columns)).ngroup().to_numpy()
        nodes = endpoints.take(np.unique(codes, return_index=True)[1])
        root = np.arange(len(nodes))
        left, right = codes[0::2], codes[1::2]
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
            roots_differ = root[left] != root[right]
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
        return pa.record_batch({"node": nodes, "root": nodes.take(root)})

    def find_roots_by_chunk(batches):
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_in_memory:
                yield find_roots(buffer)
                buffer = []
        if buffer:
            yield find_roots(buffer)

    ranked = edges.select(
        F.array(
            _hash_ranked_node("node", seed), _hash_ranked_node("neighbour", seed)
        ).alias("ends")
    )
    node_type = ranked.schema["ends"].dataType.elementType.simpleString()
    local_components = ranked.mapInArrow(
        find_roots_by_chunk, f"node {node_type}, root {node_type}"
    )
    return local_components.select(
        *[F.col(name).dropFields("_rank").alias(name) for name in ("node", "root")],
        F.spark_partition_id().alias("task"),
    )
