"""Format conversations as prefix trees, so that a trainer computes shared prefixes only once.

Conversations that begin with the same turns are merged into a tree whose nodes are turns. The tree is flattened
depth-first into one token sequence. Each branch resumes position ids from its parent, and every turn lists the
token spans of its ancestors. A turn may attend only to those spans and itself, so each token has exactly the
same context as in its original conversation.

Deduplication and tree assignment use hashes, so text is shuffled only for the turns that will be emitted.
When too much text shares a prefix, such as a common system prompt, that prefix is replicated across several
trees of bounded size. A conversation too long for one record is split across tasks into a chain of records.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildledger.llm.arrays import counts_to_offsets, batch_slices, concat_ranges
from wildledger.llm.corpus import with_duplicate_group
from wildledger.llm.tasks import Columns, flat_map_batches, map_shards
from wildledger.llm.tokenizer import Tokenizer
from wildledger.operators.keys import with_running_total
from wildledger.operators.skew import broadcast_if_small
from wildledger.session import materialise, get_shuffle_partitions

_ENCODE_BATCH_CHARS = 2**20
_MARKER_BYTES = 16
_TURN_ORDER = ["unnumbered", "turn", "role", "text"]
_TREE_SCHEMA = """tree_id long, token_ids array<int>, position_ids array<long>, loss_mask array<boolean>, turns
    array<struct<start: long, end: long, ancestors: array<struct<start: long, end: long>>, path_ids: array<long>>>"""
_PATH_SCHEMA = """path_id long, offset long, formatted string, turns array<struct<role: string, text: string>>,
    learned string"""


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``role_open``, the role, ``role_close``, the text and ``turn_close``.

    Within roles and texts, the first character of each marker, ``reserved`` string or ``&#`` is escaped as
    ``&#<code point>;``. This prevents content from injecting a turn or being encoded as a special token.
    """

    role_open: str = "[INST]"
    role_close: str = "[/INST]"
    turn_close: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<|endoftext|>", "<|startoftext|>")
    learned_role: str = "assistant"

    def escape(self, text: str) -> str:
        pattern = "|".join(
            map(
                re.escape,
                (
                    "&#",
                    self.role_open,
                    self.role_close,
                    self.turn_close,
                    *self.reserved,
                ),
            )
        )
        if not re.search(pattern, text):
            return text
        return re.sub(f"(?s)(?={pattern}).", lambda match: f"&#{ord(match[0])};", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"&#([0-9]+);", lambda match: chr(int(match[1])), text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the header, body and end marker of a turn."""
        return (
            f"{self.role_open}{self.escape(role)}{self.role_close}",
            self.escape(text),
            self.turn_close,
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into one (role, text) pair per turn."""
        turns = [
            turn.removeprefix(self.role_open)
            for turn in formatted.split(self.turn_close)[:-1]
        ]
        return [
            tuple(map(self.unescape, turn.split(self.role_close))) for turn in turns
        ]


class ChatForest(NamedTuple):
    """Conversations formatted as prefix trees.

    ``trees`` has one row per record: ``tree_id``, ``token_ids``, ``position_ids``, ``loss_mask`` and ``turns``. A
    tree is one training sequence stored in ``n_records`` records (almost always one), and ``offset`` is the
    record's token offset within the tree. Each turn holds its token span in the tree, the spans of its
    ``ancestors``, and the ``path_ids`` of the conversations for which it is the last turn in the record.

    ``members`` maps each ``conv_id`` to its ``path_id`` and the number of ``copies`` that share that path.
    """

    trees: DataFrame
    members: DataFrame


def format_conversations(
    turns: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    tree_bytes: int = 2**17,
    record_bytes: int = 2**20,
) -> ChatForest:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as tokenized prefix trees.

    The loss mask covers the text of the template's ``learned_role``. Conversations are merged into trees of up to
    roughly ``tree_bytes`` of text. A conversation larger than ``record_bytes`` gets its own tree, split into records
    of up to that size, so only a single turn has to fit in task memory.

    A null role or text is treated as an empty string. Null turn numbers sort last, ties are broken by role and then
    text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` are dropped and extra columns
    are ignored. Empty input produces no trees.
    """
    rows = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id)",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    conversations = with_duplicate_group(
        materialise(_summarise_conversations(rows)), "digest", "conv_id"
    )
    paths = conversations.filter("conv_id = group_first")
    fits_in_record = F.col("n_bytes") <= record_bytes
    members = conversations.selectExpr(
        "conv_id", "group_first AS path_id", "group_size AS copies"
    )

    trees = _build_tree_records(
        _join_conversations(
            rows, _assign_trees(rows, paths.filter(fits_in_record), tree_bytes)
        ),
        tokenizer,
        template,
    )
    if not paths.filter(~fits_in_record).isEmpty():
        oversized = _join_conversations(
            rows, paths.filter(~fits_in_record).select("conv_id")
        )
        trees = trees.unionByName(
            _build_chained_records(oversized, tokenizer, template, record_bytes)
        )
    return ChatForest(trees, members)


def decode_conversations(
    forest: ChatForest, tokenizer: Tokenizer, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each path from the tokens that its last turn attends to. Requires a lossless tokenizer.

    Return one row per ``path_id`` and record ``offset``, with the path's ``formatted`` text in that record, the
    ``turns`` parsed from it, and the unescaped ``learned`` text covered by the loss mask.
    """

    def decode(batch):
        decoded_rows = []
        layouts = batch.select(["offset", "turns"]).to_pydict().values()
        for token_ids, loss_mask, offset, turns in zip(
            batch["token_ids"], batch["loss_mask"], *layouts
        ):
            token_ids = token_ids.values.to_numpy()
            loss_mask = loss_mask.values.to_numpy(zero_copy_only=False)
            for last_turn in filter(itemgetter("path_ids"), turns):
                spans = (*last_turn["ancestors"], last_turn)
                indices = (
                    np.concatenate(
                        [
                            np.arange(max(span["start"], offset), span["end"])
                            for span in spans
                        ]
                    )
                    - offset
                )
                ids, path_mask = token_ids[indices].tolist(), loss_mask[indices]
                boundaries = [0, *(np.flatnonzero(np.diff(path_mask)) + 1), len(ids)]
                segments = [
                    tokenizer.decode(ids[start:end])
                    for start, end in zip(boundaries, boundaries[1:])
                ]
                formatted, loss_text = "".join(segments), "".join(
                    map(template.unescape, segments[1::2])
                )
                decoded_rows += [
                    (path_id, offset, formatted, template.parse(formatted), loss_text)
                    for path_id in last_turn["path_ids"]
                ]
        yield list(map(list, zip(*decoded_rows)))

    return flat_map_batches(
        forest.trees.select("token_ids", "loss_mask", "offset", "turns"),
        decode,
        _PATH_SCHEMA,
    )


def _hash_turns(rows: DataFrame) -> DataFrame:
    """Replace each turn's role and text with two independent hashes and a size in bytes."""
    return rows.withColumns(
        {
            "hash": F.xxhash64("role", "text"),
            "check": F.expr(
                "bigint(conv(left(sha2(concat(length(role), ':', role, text), 256), 15), 16, 10))"
            ),
            "size": F.octet_length("role").cast("long")
            + F.octet_length("text")
            + _MARKER_BYTES,
        }
    ).drop("role", "text")


def _summarise_conversations(rows: DataFrame) -> DataFrame:
    """Compute each conversation's ``n_bytes``, ``root`` turn hash and a 128-bit ``digest`` of its turns and their numbers.

    Only sums and minima are used, so conversations of any length are partially aggregated before the shuffle.
    """
    hash_sums = [
        F.sum(F.xxhash64(F.isnull("turn"), "turn", hash_col).cast("decimal(28)"))
        for hash_col in ("hash", "check")
    ]
    first_turn = F.min(F.struct(F.isnull("turn"), "turn", "hash"))
    return (
        _hash_turns(rows)
        .groupBy("conv_id")
        .agg(
            F.sum("size").alias("n_bytes"),
            first_turn["hash"].alias("root"),
            F.struct(*hash_sums).alias("digest"),
        )
    )


def _join_conversations(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Join turns to ``conversations`` on ``conv_id``.

    ``conversations`` is materialised to check its size and broadcast if small. Otherwise Spark can split skewed keys.
    """
    return rows.join(broadcast_if_small(materialise(conversations)), "conv_id")


def _assign_trees(rows: DataFrame, paths: DataFrame, tree_bytes: int) -> DataFrame:
    """Assign each ``conv_id`` a ``tree_id`` based on its first turn, or on the branch after its longest hot prefix.

    A prefix is hot if several conversations share it and their total size exceeds ``tree_bytes``. Hashes only
    determine which conversations are grouped together; turns are merged by comparing their text. Every path fits
    in one record, which bounds the size of each window partition.
    """

    def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
        key_stats = df.groupBy(key).agg(
            F.sum("n_bytes").alias("weight"), F.count("*").alias("n_paths")
        )
        return materialise(key_stats.filter(f"n_paths > 1 AND weight > {tree_bytes}"))

    hot_root_paths = paths.join(find_hot_keys(paths, "root"), "root", "semi").select(
        "conv_id", "n_bytes"
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "hash"
    )
    prefix_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefixes = materialise(
        _join_conversations(_hash_turns(rows), hot_root_paths)
        .withColumn("depth", F.row_number().over(turn_window))
        .withColumn(
            "branch",
            F.coalesce(F.lead("hash").over(turn_window), F.xxhash64("conv_id")),
        )
        .withColumn(
            "prefix", F.bit_xor(F.xxhash64("depth", "hash")).over(prefix_window)
        )
        .select("conv_id", "n_bytes", "depth", "prefix", "branch")
    )
    split_id = F.expr(
        f"max_by(xxhash64(prefix, pmod(branch, ceil(weight / {tree_bytes}))), depth) AS split_id"
    )
    splits = (
        prefixes.join(find_hot_keys(prefixes, "prefix"), "prefix")
        .groupBy("conv_id")
        .agg(split_id)
    )
    return paths.join(splits, "conv_id", "left").selectExpr(
        "conv_id", "coalesce(split_id, root) AS tree_id"
    )


def _build_tree_records(
    assigned_turns: DataFrame, tokenizer: Tokenizer, template: ChatTemplate
) -> DataFrame:
    """Merge and encode the turns of each ``tree_id`` into one record."""

    def encode_shard(_, batches):
        rows = (
            row
            for batch in batches
            for row in batch.select(["tree_id", "conv_id", "role", "text"]).to_pylist()
        )
        buffer, n_chars = [], 0
        for tree_id, group in groupby(rows, itemgetter("tree_id")):
            buffer.append((tree_id, _build_preorder_nodes(group)))
            n_chars += sum(len(node.text) + 64 for node in buffer[-1][1])
            if n_chars > _ENCODE_BATCH_CHARS:
                yield _encode_trees(buffer, tokenizer, template)
                buffer, n_chars = [], 0
        if buffer:
            yield _encode_trees(buffer, tokenizer, template)

    n_shards = get_shuffle_partitions(assigned_turns.sparkSession)
    sharded = assigned_turns.withColumns(
        {"shard": F.pmod("tree_id", F.lit(n_shards)), "unnumbered": F.isnull("turn")}
    )
    trees = map_shards(
        sharded,
        encode_shard,
        _TREE_SCHEMA,
        n_shards,
        ["tree_id", "conv_id", *_TURN_ORDER],
    )
    return trees.selectExpr("*", "0L AS offset", "1L AS n_records")


def _build_chained_records(
    rows: DataFrame, tokenizer: Tokenizer, template: ChatTemplate, record_bytes: int
) -> DataFrame:
    """Encode each conversation as a single-path tree, using its ``conv_id`` as the ``tree_id``.

    Turns are range-partitioned and each record is encoded with positions starting at zero. A running total of
    the record lengths then shifts the position ids and spans to their final offsets.
    """

    def encode(batch):
        for conv_id, group in groupby(batch.to_pylist(), itemgetter("conv_id")):
            turns = list(group)
            sizes = np.array(
                [
                    len((turn["role"] + turn["text"]).encode()) + _MARKER_BYTES
                    for turn in turns
                ]
            )
            for record_slice in batch_slices(sizes, record_bytes):
                yield _encode_trees(
                    [(conv_id, _build_preorder_nodes(turns[record_slice]))],
                    tokenizer,
                    template,
                )

    # Add a unique tiebreaker so that range partitioning can split duplicate rows across tasks.
    numbered = rows.withColumns(
        {"unnumbered": F.isnull("turn"), "repeat": F.monotonically_increasing_id()}
    )
    sort_keys = ["conv_id", *_TURN_ORDER, "repeat"]
    partitioned = materialise(numbered).repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *sort_keys
    )
    encoded = flat_map_batches(
        partitioned.sortWithinPartitions(*sort_keys), encode, _TREE_SCHEMA
    )
    records = materialise(
        encoded.selectExpr(
            "*", "size(token_ids) AS n", "monotonically_increasing_id() AS record"
        )
    )

    running_totals = materialise(
        with_running_total(
            records.select("tree_id", "record", "n"), "record", "n", "total"
        )
    )
    tree_stats = materialise(
        running_totals.groupBy("tree_id").agg(
            F.expr("min(total - n) AS base"), F.count("*").alias("n_records")
        )
    )
    record_offsets = running_totals.join(tree_stats, "tree_id").selectExpr(
        "record", "total - n - base AS offset", "n_records"
    )
    ancestors_sql = "filter(array(struct(0L AS start, turn.start + offset AS end)), span -> span.end > 0) AS ancestors"
    shifted_turn_sql = f"struct(turn.start + offset AS start, turn.end + offset AS end, {ancestors_sql}, turn.path_ids AS path_ids)"
    return (
        records.join(broadcast_if_small(materialise(record_offsets)), "record")
        .withColumn(
            "position_ids", F.expr("transform(position_ids, at -> at + offset)")
        )
        .withColumn("turns", F.expr(f"transform(turns, turn -> {shifted_turn_sql})"))
        .drop("record", "n")
    )


@dataclass
class _Node:
    role: str = ""
    text: str = ""
    path_ids: tuple[int, ...] = ()
    children: dict[tuple[str, str], "_Node"] = field(default_factory=dict)
    position: int = 0
    ancestors: tuple[tuple[int, int], ...] = ()


def _build_preorder_nodes(turns: Iterable[dict]) -> list[_Node]:
    """Merge sorted conversation turns into a prefix tree and return its nodes in preorder."""
    root = _Node()
    for conv_id, conversation in groupby(turns, itemgetter("conv_id")):
        node = root
        for turn_key in map(itemgetter("role", "text"), conversation):
            node = node.children.setdefault(turn_key, _Node(*turn_key))
        node.path_ids += (conv_id,)
    preorder, stack = [], [root]
    while stack:
        preorder.append(stack.pop())
        stack += reversed(preorder[-1].children.values())
    return preorder[1:]


def _encode_trees(
    trees: list[tuple[int, list[_Node]]], tokenizer: Tokenizer, template: ChatTemplate
) -> Columns:
    nodes = [node for _, tree in trees for node in tree]
    # Encode the header, body and end marker separately so that no token crosses a loss mask boundary.
    encoded = tokenizer.encode(
        pa.array(
            [part for node in nodes for part in template.render(node.role, node.text)]
        )
    )
    part_sizes = encoded.value_lengths().to_numpy()
    part_loss_mask = [
        (False, node.role == template.learned_role, False) for node in nodes
    ]
    sizes = part_sizes.reshape(-1, 3).sum(axis=1)

    turns, remaining_sizes = [], iter(sizes.tolist())
    for _, tree in trees:
        turns.append([])
        end = 0
        for node, size in zip(tree, remaining_sizes):
            start, end = end, end + size
            turns[-1].append((start, end, list(node.ancestors), node.path_ids))
            if node.ancestors and node.ancestors[-1][1] == start:
                attention_spans = (*node.ancestors[:-1], (node.ancestors[-1][0], end))
            else:
                attention_spans = (*node.ancestors, (start, end))
            for child in node.children.values():
                child.position, child.ancestors = node.position + size, attention_spans

    offsets = counts_to_offsets([tree[-1][1] for tree in turns])
    positions = concat_ranges(
        np.array([node.position for node in nodes]), sizes
    ).astype(np.int32)
    token_columns = [
        encoded.values,
        positions,
        np.repeat(np.ravel(part_loss_mask), part_sizes),
    ]
    return [
        [tree_id for tree_id, _ in trees],
        *(pa.ListArray.from_arrays(offsets, column) for column in token_columns),
        turns,
    ]
