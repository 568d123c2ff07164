"""Exact substring deduplication using the LCP interval tree of an enhanced suffix array.

``passages`` shards the corpus's suffixes so that those sharing their first ``min_bytes`` bytes are
co-located, each truncated at the end of its passage. Each shard sorts its suffixes and scans the LCP array
with a stack to visit every node of the interval tree (Abouelhoda, Kurtz and Ohlebusch, 2004). A node is a
right-maximal repeat. If the bytes preceding its suffixes differ (it is left-diverse), it is also
left-maximal and therefore a maximal repeat. The suffixes under the node are its occurrences.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.llm.arrays import (
    merge_spans,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
    build_struct_lists,
)
from wildledger.llm.corpus import select_texts
from wildledger.llm.passages import (
    MATCH_FIELDS,
    POSITION_HASH_BASE,
    DocumentBlock,
    PassageIndex,
    Passages,
    ShardingConfig,
    search_passages,
)
from wildledger.llm.suffixes import SuffixArray, build_suffix_arrays
from wildledger.llm.tasks import Columns, flat_map_batches, make_records
from wildledger.llm.texts import ByteBatch, remove_spans
from wildledger.session import materialise

_MATCH_DTYPE = np.dtype(MATCH_FIELDS)
_MEMBER_DTYPE = np.dtype(
    [*MATCH_FIELDS, ("n_occurrences", "i8"), ("places", "u8"), ("later", "?")]
)
_GROUP_KEYS = ["first_doc_id", "first_start", "length"]
_INVERSE_POSITION_HASH_BASE = np.uint64(pow(int(POSITION_HASH_BASE), -1, 2**64))
_BRANCH_BYTES = 2**21
_NODE_BATCH_SIZE = 2**16


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 100,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove all but the first occurrence of every maximal repeat of at least ``min_bytes`` UTF-8 bytes.

    A byte is removed if it lies in a substring of that length that also starts earlier, either in a document
    with a smaller id or in the same document. Occurrences may overlap, never span documents, and are matched
    against the original input. Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, the removed
    ``spans`` and the ``kept`` bytes. Removal can split a character, so ``kept`` may not be valid UTF-8.

    Null texts are treated as empty, and texts are never truncated. Missing and duplicate ids are handled as
    described in ``corpus``. Empty input returns no rows.
    """
    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    index = PassageIndex(ByteBatch, min_bytes, sharding)
    match_fn = partial(_find_duplicate_occurrences, min_length=min_bytes)
    return search_passages(
        index,
        select_texts(documents),
        match_fn,
        _MATCH_DTYPE,
        _remove_matched_spans,
        schema,
    )


def find_repeat_groups(
    documents: DataFrame,
    min_bytes: int = 100,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return one row per occurrence, including the first, of each maximal repeat that ``remove_repeats`` targets.

    ``first_doc_id``, ``first_start`` and ``length`` form the group key, and each group has ``n_occurrences`` rows.
    ``doc_id`` and ``start`` locate the occurrence. Repeats truncated at a passage boundary are merged and extended
    until they are maximal in the documents, then split wherever their occurrences diverge, so every maximal
    repeat of at least ``min_bytes`` is returned, however long. Output can be quadratic: a run of n equal bytes
    has about n maximal repeats and n^2/2 rows in total. Input is handled as in ``remove_repeats``.
    """
    schema = "first_doc_id long, first_start long, length long, n_occurrences long, doc_id long, start long"
    index = PassageIndex(ByteBatch, min_bytes, sharding)
    match_fn = partial(_find_all_occurrences, min_length=min_bytes)
    texts = select_texts(documents)
    occurrences = materialise(
        search_passages(
            index,
            texts,
            match_fn,
            _MEMBER_DTYPE,
            _merge_overlapping_occurrences,
            schema,
        )
    )
    return _expand_interval_trees(_extend_repeats(occurrences, texts), texts)


def lcp_intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """Yield (common prefix length, start index, end index) for each non-root LCP interval, in post-order."""
    stack = [(0, 0)]
    for index, prefix_length in enumerate([*lcp[1:], 0], 1):
        start = index - 1
        while stack[-1][0] > prefix_length:
            depth, start = stack.pop()
            yield depth, start, index
        if stack[-1][0] < prefix_length:
            stack.append((prefix_length, start))


def _find_maximal_repeats(passages: Passages, suffixes: SuffixArray) -> np.ndarray:
    """Return one record per suffix of each left-diverse interval, with the interval's first occurrence as source."""
    prev_codes = passages.codes[
        passages.offsets[suffixes.passage] + suffixes.offset - 1
    ]
    # A suffix at the start of its passage cannot be extended left, so give it a unique sentinel.
    left_context = np.where(
        suffixes.offset > 0, prev_codes, -1 - np.arange(len(prev_codes))
    )
    left_changes = np.cumsum(run_start_mask(left_context))

    # Skip top-level intervals that are not left-diverse, since none of their descendants can be.
    top_starts, sizes = run_starts_and_lengths(suffixes.lcp == 0)
    is_left_diverse = left_changes[top_starts + sizes - 1] > left_changes[top_starts]
    candidates = concat_ranges(top_starts[is_left_diverse], sizes[is_left_diverse])
    length, first, end = np.fromiter(
        lcp_intervals(suffixes.lcp[candidates].tolist()), np.dtype((np.int64, 3))
    ).T
    is_left_diverse = (
        left_changes[candidates[end - 1]] > left_changes[candidates[first]]
    )
    length, first, sizes = (
        length[is_left_diverse],
        first[is_left_diverse],
        (end - first)[is_left_diverse],
    )

    passage = suffixes.passage[candidates]
    offset = suffixes.offset[candidates]
    is_later_copy = suffixes.later[candidates]
    records = passages.records[passage]
    start = records["start"] + offset
    corpus_order = np.lexsort((start, records["doc_id"]))
    member_idx = concat_ranges(first, sizes)
    group_idx = parent_indices(sizes)
    group_starts = counts_to_offsets(sizes)[:-1]
    earliest = corpus_order[
        np.minimum.reduceat(np.argsort(corpus_order)[member_idx], group_starts)
    ]
    position_hashes = np.add.reduceat(
        (~is_later_copy * records["places"] * POSITION_HASH_BASE ** offset.view("u8"))[
            member_idx
        ],
        group_starts,
    )
    return make_records(
        _MEMBER_DTYPE,
        passage=passage[member_idx],
        start=offset[member_idx],
        length=length[group_idx],
        source_id=records["doc_id"][earliest][group_idx],
        source_start=start[earliest][group_idx],
        n_occurrences=np.add.reduceat(
            (~is_later_copy * records["copies"])[member_idx], group_starts
        )[group_idx],
        places=(
            position_hashes * _INVERSE_POSITION_HASH_BASE ** start[earliest].view("u8")
        )[group_idx],
        later=is_later_copy[member_idx],
    )


def _find_all_occurrences(passages: Passages, min_length: int) -> np.ndarray:
    batches = [
        _find_maximal_repeats(passages, suffixes)
        for suffixes in build_suffix_arrays(passages, min_length)
    ]
    return np.concatenate(
        [
            np.zeros(0, _MEMBER_DTYPE),
            *(occurrences[~occurrences["later"]] for occurrences in batches),
        ]
    )


def _find_duplicate_occurrences(passages: Passages, min_length: int) -> np.ndarray:
    """Return all but the first occurrence of each repeat, dropping those nested inside another."""
    batches = [np.zeros(0, _MEMBER_DTYPE)]
    for suffixes in build_suffix_arrays(passages, min_length):
        occurrences = _find_maximal_repeats(passages, suffixes)
        records = passages.records[occurrences["passage"]]
        start_in_doc = records["start"] + occurrences["start"]
        is_first = (occurrences["source_id"] == records["doc_id"]) & (
            occurrences["source_start"] == start_in_doc
        )
        batches.append(
            _drop_nested_occurrences(occurrences[occurrences["later"] | ~is_first])
        )
    occurrences = _drop_nested_occurrences(np.concatenate(batches))
    return make_records(
        _MATCH_DTYPE, **{name: occurrences[name] for name in _MATCH_DTYPE.names}
    )


def _drop_nested_occurrences(occurrences: np.ndarray) -> np.ndarray:
    start_key = (
        (2 * occurrences["passage"].astype(np.int64) + occurrences["later"]) << 32
    ) + occurrences["start"]
    order = np.lexsort((-occurrences["length"], start_key))
    return occurrences[
        order[
            run_start_mask(
                np.maximum.accumulate((start_key + occurrences["length"])[order])
            )
        ]
    ]


def _remove_matched_spans(block: DocumentBlock) -> Columns:
    matches = block.matches
    doc_id = block.rows["doc_id"].to_numpy()[block.text]
    n_rows = len(block.rows)
    # Matches for later copies of a passage are also attached to its first copy, so filter out self-matches.
    is_duplicate = (matches["source_id"] != doc_id) | (
        matches["source_start"] != matches["start"]
    )
    text_idx = block.text[is_duplicate]
    matches = matches[is_duplicate]
    first_idx, end = merge_spans(
        text_idx, matches["start"], matches["start"] + matches["length"]
    )
    text_idx = text_idx[first_idx]
    start = matches["start"][first_idx].astype(np.int64)
    return [
        block.rows["doc_id"],
        block.symbols.counts,
        np.bincount(text_idx, end - start, n_rows).astype(np.int64),
        build_struct_lists(text_idx, n_rows, start=start, end=end),
        remove_spans(block.rows["text"], text_idx, start, end),
    ]


def _merge_overlapping_occurrences(block: DocumentBlock) -> Columns:
    """Merge overlapping occurrences whose groups have the same positions up to a constant shift."""
    matches = block.matches
    keys = (block.text, matches["places"], matches["start"] - matches["source_start"])
    order = np.lexsort(keys)
    text_idx = block.text[order]
    matches = matches[order]
    run_id = np.cumsum(run_start_mask(*(key[order] for key in keys)))
    first_idx, end = merge_spans(
        run_id, matches["start"], matches["start"] + matches["length"]
    )
    matches = matches[first_idx]
    group_columns = [
        matches["source_id"],
        matches["source_start"],
        end - matches["start"],
        matches["n_occurrences"],
    ]
    return [
        *group_columns,
        block.rows["doc_id"].take(text_idx[first_idx]),
        matches["start"],
    ]


def _extend_repeats(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each repeat group left and right by the bytes that all its occurrences share.

    The common prefix of a set of strings equals that of its min and max, so groups of any size can be partially
    aggregated before the shuffle. Only groups that match across the full lookahead get another, longer pass.
    """

    def common_prefix_length_sql(side: str) -> str:
        bytes_match = f"at <= length(min({side})) AND substring(min({side}), at, 1) = substring(max({side}), at, 1)"
        return f"array_position(transform(sequence(1, length(min({side})) + 1), at -> {bytes_match}), false) - 1 AS {side}"

    doc_bytes = texts.selectExpr("doc_id", "binary(text) AS data")
    maximal_repeats = []
    lookahead = 64
    while not maximal_repeats or not occurrences.isEmpty():
        occurrences_by_doc = occurrences.groupBy("doc_id").agg(
            F.collect_list(F.struct(*_GROUP_KEYS, "start")).alias("held")
        )
        joined = doc_bytes.join(occurrences_by_doc, "doc_id").select(
            "data", F.inline("held")
        )
        before_sql = f"substring(data, greatest(start - {lookahead}, 0) + 1, least(start, {lookahead}))"
        after_sql = f"substring(data, start + length + 1, {lookahead})"
        contexts = joined.selectExpr(
            *_GROUP_KEYS,
            f"unhex(reverse(hex({before_sql}))) AS before",
            f"{after_sql} AS after",
        )
        extensions = materialise(
            contexts.groupBy(*_GROUP_KEYS).agg(
                F.expr(common_prefix_length_sql("before")),
                F.expr(common_prefix_length_sql("after")),
            )
        )
        shifted_starts = {
            name: F.expr(f"{name} - before") for name in ("first_start", "start")
        }
        extended = occurrences.join(extensions, _GROUP_KEYS).withColumns(
            shifted_starts | {"length": F.expr("before + length + after")}
        )
        extended = materialise(extended)
        is_maximal = F.greatest("before", "after") < lookahead
        maximal_repeats.append(extended.filter(is_maximal).select(*occurrences.columns))
        occurrences = extended.filter(~is_maximal).select(*occurrences.columns)
        lookahead = 32 * lookahead
    return reduce(DataFrame.union, maximal_repeats).distinct()


def _expand_interval_trees(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Fully expand each group's interval subtree to find all maximal repeats that have the group as a prefix.

    Every maximal repeat is prefixed by the group of its first window, and every node between the two is
    left-diverse, so other subtrees are pruned. Occurrences with the same continuation are aggregated into one
    branch before the shuffle. Larger groups use a shorter lookahead per pass, which bounds their branch size.
    """
    node_fields = "first_doc_id: long, first_start: long, length: long, n_occurrences: long, settled: boolean"
    schema = f"first_doc_id long, first_start long, length long, after binary, nodes array<struct<{node_fields}>>"
    columns = occurrences.columns
    group_columns = [*_GROUP_KEYS, "n_occurrences"]
    shortest = occurrences.groupBy("doc_id", "start").agg(
        F.min_by(F.struct(*group_columns), "length").alias("root")
    )
    occurrences = shortest.select("root.*", "doc_id", "start")

    doc_bytes = texts.selectExpr("doc_id", "binary(text) AS data")
    maximal_repeats = []
    lookahead = 256
    while not maximal_repeats or not occurrences.isEmpty():
        occurrences_by_doc = occurrences.groupBy("doc_id").agg(
            F.collect_list(F.struct(*group_columns, "start")).alias("held")
        )
        joined = doc_bytes.join(occurrences_by_doc, "doc_id").select(
            "doc_id", "data", F.inline("held")
        )
        joined = joined.withColumn(
            "reach",
            F.expr(f"least({lookahead}, 1 + {_BRANCH_BYTES} div n_occurrences)"),
        )
        before_sql = "if(start = 0, -1, int(conv(hex(substring(data, start, 1)), 16, 10))) AS before"
        after_sql = "substring(data, start + length + 1, reach) AS after"
        contexts = materialise(
            joined.selectExpr(
                *_GROUP_KEYS, "doc_id", "start", "reach", before_sql, after_sql
            )
        )
        branches = contexts.groupBy(*_GROUP_KEYS, "reach", "after").agg(
            F.expr("if(min(before) = max(before), min(before), -1) AS before"),
            F.expr("min(array(doc_id, start)) AS first"),
            F.expr("count(*) AS n"),
        )
        trees = branches.groupBy(*_GROUP_KEYS, "reach").agg(
            F.collect_list(F.struct("after", "before", "first", "n"))
        )
        paths = contexts.join(
            flat_map_batches(trees, _branch_ancestors, schema), [*_GROUP_KEYS, "after"]
        )
        expanded = materialise(paths.select(F.inline("nodes"), "doc_id", "start"))
        maximal_repeats.append(expanded.filter("settled").select(*columns))
        occurrences = expanded.filter("NOT settled").select(*columns)
        lookahead = min(32 * lookahead, _BRANCH_BYTES)
    return reduce(DataFrame.union, maximal_repeats)


def _branch_ancestors(trees: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the left-diverse ancestor nodes of each branch in each group."""
    rows, n_nodes = [], 0
    for *group_key, lookahead, branches in zip(*trees.to_pydict().values()):
        continuations, prev_bytes, first_positions, counts = zip(
            *sorted(tuple(branch.values()) for branch in branches)
        )
        # Include the group's last byte in the LCP so that the group itself is a non-root node.
        lcp = [0, *(len(commonprefix(pair)) + 1 for pair in pairwise(continuations))]
        nodes = [(depth - 1, start, end) for depth, start, end in lcp_intervals(lcp)]
        for i, next_lcp in enumerate([*lcp[1:], 0]):
            if counts[i] > 1 and next_lcp <= len(continuations[i]):
                nodes.append((len(continuations[i]), i, i + 1))
        paths = [[] for _ in continuations]
        for depth, start, end in nodes:
            if prev_bytes[start] < 0 or len(set(prev_bytes[start:end])) > 1:
                node = (
                    *min(first_positions[start:end]),
                    group_key[-1] + depth,
                    sum(counts[start:end]),
                    depth < lookahead,
                )
                n_nodes += end - start
                for path in paths[start:end]:
                    path.append(node)
        rows += [
            (*group_key, branch, path)
            for branch, path in zip(continuations, paths)
            if path
        ]
        if n_nodes > _NODE_BATCH_SIZE:
            yield list(zip(*rows))
            rows, n_nodes = [], 0
    if rows:
        yield list(zip(*rows))
