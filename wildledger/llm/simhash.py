"""Near-duplicate detection using SimHash fingerprints and exact radius search with vantage-point trees.

Identical documents share a fingerprint, so fingerprints are deduplicated before the search. The top levels of
one vantage-point tree partition them into shards. Each fingerprint is indexed in its own shard and sent as a
query to every other shard that its search radius overlaps. Each shard builds a subtree over its own
fingerprints and streams the queries through it. The top levels are fitted on a sample, which only affects
shard balance.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.llm.arrays import parent_indices, concat_ranges
from wildledger.llm.corpus import select_texts, with_duplicate_group
from wildledger.llm.tasks import (
    WorkerSingleton,
    flat_map_batches,
    map_batches,
    map_shards,
    pack_records,
    make_records,
    unpack_records,
)
from wildledger.llm.texts import WHITESPACE_TO_SPACE, WordBatch, hash_slices
from wildledger.llm.vantage import VantagePointTree
from wildledger.operators.graph import with_connected_component
from wildledger.session import materialise, repartition_small_scan

HASH_SEED = 42
MAX_SHARD_SIZE = 2**20

_MIN_SHARD_SIZE = 2**12
_SAMPLES_PER_SHARD = 32
_LEAF_SIZE = 24
_MAX_BUFFERED_PAIRS = 2**18
_PROBE_DTYPE = np.dtype([("fingerprint", "u8"), ("slack", "i1")])

Pairs = Iterable[tuple[np.ndarray, np.ndarray]]


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_shard_size: int = MAX_SHARD_SIZE,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the smallest id in the document's connected component. Each shard reduces its pairs to a
    spanning forest, which avoids writing out every pair in a group.

    Texts that are null or contain no words have fingerprint zero and are linked as usual. Missing and duplicate
    ids are handled as described in ``corpus``. Empty input returns no rows.
    """
    fingerprints = materialise(compute_fingerprints(documents, shingle_words))
    pairs = materialise(
        _search_pairs(fingerprints, max_distance, max_shard_size, _spanning_forests)
    )
    edges = pairs.selectExpr(
        "struct(fingerprint) AS node", "struct(neighbour AS fingerprint) AS neighbour"
    )
    members = materialise(
        with_connected_component(
            fingerprints.withColumn("node", F.struct("fingerprint")), edges
        ).drop("node")
    )
    return with_duplicate_group(members, "component", "doc_id").selectExpr(
        "doc_id",
        "fingerprint",
        "group_first AS component_id",
        "group_size AS component_size",
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each document's ``doc_id`` and 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on ASCII whitespace
    and A-Z is lowercased. A shingle is ``shingle_words`` consecutive words (or all words of a shorter text)
    joined by spaces. Every shingle in the full text is counted, including duplicates.
    """
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)

    def fingerprint_batch(batch):
        words = WordBatch(batch["text"], WHITESPACE_TO_SPACE.lower())
        joined, offsets = words.joined()
        n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        text_idx = parent_indices(n_shingles)
        first_word = concat_ranges(words.offsets[:-1], n_shingles)
        end_word = np.minimum(first_word + shingle_words, words.offsets[text_idx + 1])
        hashes = hash_slices(
            joined.tobytes(), offsets[first_word], offsets[end_word] - 1, HASH_SEED
        )
        fingerprint_bytes = []
        for byte in hashes.view(np.uint8).reshape(-1, 8).T:
            histogram = np.bincount(
                256 * text_idx + byte, minlength=256 * len(batch)
            ).reshape(-1, 256)
            fingerprint_bytes.append(
                np.packbits(
                    2 * (histogram @ byte_to_bits) > n_shingles[:, None], axis=1
                )
            )
        return [batch["doc_id"], np.hstack(fingerprint_bytes).view(np.int64).ravel()]

    return map_batches(
        repartition_small_scan(select_texts(documents)),
        fingerprint_batch,
        "doc_id long, fingerprint long",
    )


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int = 4, max_shard_size: int = MAX_SHARD_SIZE
) -> DataFrame:
    """Return one ``(fingerprint, neighbour)`` row per pair of distinct fingerprints within ``max_distance`` bits."""
    return _search_pairs(fingerprints, max_distance, max_shard_size, iter)


def _search_pairs(
    fingerprints: DataFrame,
    radius: int,
    max_shard_size: int,
    reduce_pairs: Callable[[Pairs], Pairs],
) -> DataFrame:
    spark = fingerprints.sparkSession
    distinct = materialise(fingerprints.select("fingerprint").dropna().distinct())
    rows_per_core = max(
        _MIN_SHARD_SIZE, distinct.count() // spark.sparkContext.defaultParallelism
    )
    stride = max(1, min(max_shard_size, rows_per_core) // _SAMPLES_PER_SHARD)
    sampled = distinct.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(stride)) == 0)
    sample = _as_uint64(sampled.toArrow()["fingerprint"])
    routing_tree = WorkerSingleton(spark, VantagePointTree, sample, _SAMPLES_PER_SHARD)

    def route_to_shards(batch):
        queries = _as_uint64(batch["fingerprint"])
        for query, leaf, slack in routing_tree.get().descend(
            queries, np.full(len(queries), radius), radius
        ):
            probes = make_records(_PROBE_DTYPE, fingerprint=query, slack=slack)
            routing_key, payload = pack_records(
                2 * np.searchsorted(routing_tree.get().leaves, leaf) + (slack < radius),
                probes,
            )
            yield [routing_key // 2, routing_key % 2 == 1, payload]

    def search_shard(shard, batches):
        first_level = int(routing_tree.get().level[routing_tree.get().leaves[shard]])
        for left, right in reduce_pairs(
            _find_pairs_in_shard(batches, first_level, radius)
        ):
            yield [left.view(np.int64), right.view(np.int64)]

    routed_probes = flat_map_batches(
        distinct, route_to_shards, "shard long, visiting boolean, parcel binary"
    )
    n_shards = len(VantagePointTree(sample, _SAMPLES_PER_SHARD).leaves)
    return map_shards(
        routed_probes,
        search_shard,
        "fingerprint long, neighbour long",
        n_shards,
        ["visiting"],
    )


def _find_pairs_in_shard(
    batches: Iterator[pa.RecordBatch], first_level: int, radius: int
) -> Pairs:
    """Build a tree from the shard's own fingerprints and yield the pairs within ``radius``.

    The shard's own fingerprints must come first. Queries from other shards may far outnumber them and are streamed.
    """
    probe_batches = (
        unpack_records(batch["parcel"], _PROBE_DTYPE)[0] for batch in batches
    )
    buffer = []
    for probes in probe_batches:
        buffer.append(probes)
        if probes["slack"][-1] < radius:
            break
    buffer = np.concatenate(buffer)
    tree = VantagePointTree(
        buffer["fingerprint"][buffer["slack"] == radius], _LEAF_SIZE, first_level
    )
    yield from tree.pairs(buffer["fingerprint"], buffer["slack"], radius)
    for probes in probe_batches:
        yield from tree.pairs(probes["fingerprint"], probes["slack"], radius)


def _spanning_forests(pairs: Pairs) -> Pairs:
    """Reduce ``pairs`` to spanning forests that preserve the connected components."""
    buffer, n_buffered = [], 0
    for pair_batch in pairs:
        buffer.append(np.stack(pair_batch))
        n_buffered += len(pair_batch[0])
        if n_buffered > _MAX_BUFFERED_PAIRS:
            buffer = [_star_edges(np.hstack(buffer))]
            n_buffered = buffer[0].shape[1]
            if n_buffered > _MAX_BUFFERED_PAIRS // 2:
                yield tuple(buffer.pop())
                n_buffered = 0
    if buffer:
        yield tuple(_star_edges(np.hstack(buffer)))


def _star_edges(pairs: np.ndarray) -> np.ndarray:
    """Link each fingerprint to the smallest fingerprint in its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges[:, root[edges[0]] != root[edges[1]]]]
    return np.stack([nodes, nodes[root]])[:, root != np.arange(len(nodes))].copy(
        order="C"
    )


def _as_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)
