"""Bringing together the parts of a corpus that may repeat each other, without shuffling every window.

The *anchor* of a window is its short substring with the lowest hash (winnowing: Schleimer, Wilkerson and
Aiken, SIGMOD 2003). It depends on nothing but the window, so equal windows have equal anchors. Consecutive
windows that share their anchor form a *passage*, so each window lies in exactly one passage, and all its
copies lie in passages of the same anchor. Hashes only route: what is compared is always the text.

Documents are shuffled once, into blocks of a bounded size. A block then talks twice to the shards that
anchors are dealt to. First it learns which of its anchors occur more than once. Then it sends the passages
of those, each distinct one once however many copies it holds, and gets back what they match.

An anchor with very many different passages is *crowded*. Its passages are cut into single windows that are
their own anchors, so the crowd spreads over all shards.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from zstandard import ZstdCompressor, ZstdDecompressor

from wildledger.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
    mix64,
)
from wildledger.llm.tasks import (
    Columns,
    repartition_by_index,
    map_cogroups,
    map_groups,
    pack_records,
    make_records,
    unpack_records,
)
from wildledger.llm.texts import (
    ByteBatch,
    WordBatch,
    binary_array,
    flatten_bytes,
    hash_slices,
)
from wildledger.session import get_shuffle_partitions

# The fields that every kind of match begins with: a stretch of a passage, and where else that text starts.
MATCH_FIELDS = [
    ("passage", "i4"),
    ("start", "i4"),
    ("length", "i4"),
    ("source_id", "i8"),
    ("source_start", "i4"),
]

# The base of ``places``, a hash of a set of occurrences that can be added up and shifted. Any odd number serves.
POSITION_HASH_BASE = np.uint64(0x100000001B3)

_SHARD_BITS = 24
_SHARD_MASK = np.uint64(2**_SHARD_BITS - 1)
_TILE_SYMBOLS = 2**15
_MATCH_BATCH_BYTES = 2**19
_MIN_BLOCK_BYTES = 2**18

# A sighting is an anchor whose shard number has made way for a hash of the block's set of passages and, lowest,
# their variety: 0 for a single occurrence, else 1 more than the rounded binary logarithm of the distinct ones.
_SIGHTING, _VARIETY_BITS = np.dtype("u8"), 5
_ANCHOR_STATUS_DTYPE = np.dtype([("anchor", "u8"), ("crowded", "?")])
_OCCURRENCE_DTYPE = np.dtype([("passage", "i4"), ("start", "i4")])
_PASSAGE_DTYPE = np.dtype(
    [
        ("anchor", "u4"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("copies", "i8"),
        ("places", "u8"),
        ("n_bytes", "i4"),
    ]
)


class Passages(NamedTuple):
    """All distinct passages of some anchors, ordered by anchor.

    Passage ``p`` is ``codes[offsets[p]:offsets[p + 1]]``. Its record holds the ``anchor``, the ``doc_id`` and
    ``start`` of its first occurrence, its number of ``copies``, and their ``places``.
    """

    codes: np.ndarray
    offsets: np.ndarray
    records: np.ndarray


class DocumentBlock(NamedTuple):
    """Some documents in order of id, with the ``matches`` of all their passages.

    ``text`` tells the row that each match lies in, and its ``start`` counts from the start of that row's text.
    """

    rows: pa.Table
    symbols: WordBatch | ByteBatch
    text: np.ndarray
    matches: np.ndarray


@dataclass(frozen=True)
class ShardingConfig:
    """How much one task holds at a time. No result depends on it.

    A passage that very many blocks hold reaches its shard once from each, so raise ``block_bytes`` with the
    corpus as far as memory allows; a task needs about twenty times as much.
    """

    block_bytes: int = 4 * 2**20
    crowded_above: int = 20_000


@dataclass(frozen=True)
class PassageIndex:
    """An index of the windows of ``window`` symbols, by anchors of a third of that length.

    Its methods are the steps that ``search_passages`` runs inside tasks.
    """

    read: type[WordBatch] | type[ByteBatch]
    window: int
    sharding: ShardingConfig

    def _cut(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The start, end and anchor hash of each passage of a block's texts."""
        anchor_length = math.ceil(self.window / 3)
        n_windows = len(values) - self.window + 1
        borders = np.zeros(len(values) + 1, bool)
        borders[offsets] = borders[
            np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        ] = True
        starts = [np.zeros(0, np.int64)]
        hashes = [np.zeros(0, np.uint64)]
        for tile in range(0, n_windows, _TILE_SYMBOLS):
            first = max(tile - 1, 0)
            grams = ngram_hashes(
                values[first : tile + _TILE_SYMBOLS + self.window - 1], anchor_length
            )
            lowest = _sliding_reduce(
                grams,
                self.window - anchor_length + 1,
                lambda left, right, _: np.minimum(left, right),
            )
            opens = borders[first : first + len(lowest)].copy()
            opens[1:] |= (lowest[1:] != lowest[:-1]) | (
                grams[: len(lowest) - 1] == lowest[:-1]
            )
            opens[: tile - first] = False
            starts.append(first + np.flatnonzero(opens))
            hashes.append(lowest[opens])
        starts = np.concatenate(starts)
        hashes = np.concatenate(hashes)
        ends = np.append(starts, n_windows)[1:] + self.window - 1
        within_text = ends <= offsets[np.searchsorted(offsets, starts, "right")]
        return starts[within_text], ends[within_text], hashes[within_text]

    def census(self, n_shards: int, rows: pa.Table) -> Columns:
        """One sighting for each anchor of a block, however many passages have it."""
        symbols = self.read(rows["text"])
        values = symbols.hashes()
        starts, ends, hashes = self._cut(values, symbols.offsets)
        anchors = _encode_anchors(hashes, n_shards)
        wording = _hash_spans(values, starts, ends)
        order = np.lexsort((wording, anchors))
        anchors, wording = anchors[order], wording[order]
        (firsts, n_passages), is_new = run_starts_and_lengths(
            run_start_mask(anchors)
        ), run_start_mask(anchors, wording)
        variety = np.rint(
            np.log2(np.add.reduceat(is_new, firsts, dtype=np.int64))
        ).astype(np.uint64) + (n_passages > 1)
        summary = (
            np.add.reduceat(wording * is_new, firsts) << _VARIETY_BITS & _SHARD_MASK
            | variety
        )
        shards, parcel = pack_records(
            anchors[firsts] & _SHARD_MASK, anchors[firsts] & ~_SHARD_MASK | summary
        )
        return [shards, pa.repeat(rows["block"][0], len(shards)), parcel]

    def judge_anchors(self, mail: pa.Table) -> Columns:
        """Tell each block which of its anchors recur in the corpus, and which of those are crowded."""
        sightings, sizes = unpack_records(mail["parcel"], _SIGHTING)
        order = np.argsort(sightings)
        sightings = sightings[order]
        senders = np.repeat(mail["sender"].to_numpy(), sizes)[order]
        anchors = sightings & ~_SHARD_MASK | np.uint64(mail["shard"][0].as_py())
        variety = (sightings % 2**_VARIETY_BITS).astype(np.int64)
        firsts, n_blocks = run_starts_and_lengths(run_start_mask(anchors))
        # Blocks with the same passages count once, so copies alone never make a crowd.
        n_distinct = np.add.reduceat(
            run_start_mask(sightings >> _VARIETY_BITS) << np.maximum(variety - 1, 0),
            firsts,
        )
        crowded = np.repeat(n_distinct > self.sharding.crowded_above, n_blocks)
        recurs = np.repeat(n_blocks > 1, n_blocks) | (variety > 0)
        return pack_records(
            senders[recurs],
            make_records(
                _ANCHOR_STATUS_DTYPE, anchor=anchors[recurs], crowded=crowded[recurs]
            ),
        )

    def send_passages(self, n_shards: int, rows: pa.Table, mail: pa.Table) -> Columns:
        """The distinct passages of a block's recurring anchors, numbered in order of shard."""
        if not len(mail):
            return [[]] * 6
        rows = rows.sort_by("doc_id")
        symbols = self.read(rows["text"])
        starts, ends, anchors = self._recurring(
            symbols, unpack_records(mail["parcel"], _ANCHOR_STATUS_DTYPE)[0], n_shards
        )
        order = np.lexsort((starts, anchors & _SHARD_MASK))
        starts, ends, anchors = starts[order], ends[order], anchors[order]
        numbers: dict[bytes, int] = {}
        passage = np.fromiter(
            (
                numbers.setdefault(text, len(numbers))
                for text in symbols.spell(starts, ends)
            ),
            int,
        )

        text = np.searchsorted(symbols.offsets, starts, "right") - 1
        doc_ids = rows["doc_id"].to_numpy()[text]
        in_text = starts - symbols.offsets[text]
        _, first, copies = np.unique(passage, return_index=True, return_counts=True)
        places = np.zeros(len(numbers), np.uint64)
        np.add.at(
            places,
            passage,
            (mix64(doc_ids.view("u8")) | np.uint64(1))
            * POSITION_HASH_BASE ** in_text.view("u8"),
        )
        spelled, offsets = flatten_bytes(pa.array(list(numbers), pa.binary()))
        records = make_records(
            _PASSAGE_DTYPE,
            anchor=anchors[first] >> np.uint64(32),
            doc_id=doc_ids[first],
            start=in_text[first],
            copies=copies,
            places=places,
            n_bytes=np.diff(offsets),
        )
        shards, parcel = pack_records(anchors[first] & _SHARD_MASK, records)
        parcel_starts = np.searchsorted(anchors[first] & _SHARD_MASK, shards)
        # The block's own note of where each passage occurs rides along with one parcel and comes back unopened.
        notes = [None] * len(shards)
        notes[rows["block"][0].as_py() % len(shards)] = make_records(
            _OCCURRENCE_DTYPE, passage=passage, start=starts
        ).tobytes()
        sender = pa.repeat(rows["block"][0], len(shards))
        texts = map(
            ZstdCompressor(level=1).compress,
            np.split(spelled, offsets[parcel_starts[1:]]),
        )
        return [shards, sender, parcel_starts, parcel, list(texts), notes]

    def _recurring(
        self, symbols: WordBatch | ByteBatch, verdicts: np.ndarray, n_shards: int
    ) -> list[np.ndarray]:
        """The start, end and anchor of each passage with a verdict; of each window instead where that is crowded."""
        values = symbols.hashes()
        starts, ends, hashes = self._cut(values, symbols.offsets)
        anchors = _encode_anchors(hashes, n_shards)
        whole = np.isin(anchors, verdicts["anchor"][~verdicts["crowded"]])
        crowded = np.isin(anchors, verdicts["anchor"][verdicts["crowded"]])
        windows = concat_ranges(
            starts[crowded], (ends - starts)[crowded] - self.window + 1
        )
        own_anchors = _encode_anchors(
            _hash_spans(values, windows, windows + self.window), n_shards
        )
        pairs = [
            (starts, windows),
            (ends, windows + self.window),
            (anchors, own_anchors),
        ]
        return [
            np.concatenate([of_passages[whole], of_windows])
            for of_passages, of_windows in pairs
        ]

    def answer(
        self, match: Callable[[Passages], np.ndarray], mail: pa.Table
    ) -> Columns:
        """Match a shard's distinct passages, and return to each sender the matches of those it sent."""
        sent, parcel_sizes = unpack_records(mail["parcel"], _PASSAGE_DTYPE)
        texts = b"".join(
            map(ZstdDecompressor().decompress, mail["spelled"].to_pylist())
        )
        spelled = binary_array(texts, counts_to_offsets(sent["n_bytes"]))
        wording = spelled.dictionary_encode().indices.to_numpy()
        order = np.lexsort((sent["start"], sent["doc_id"], wording, sent["anchor"]))
        firsts, counts = run_starts_and_lengths(run_start_mask(wording[order]))
        distinct = sent[order[firsts]]
        for total in ("copies", "places"):
            distinct[total] = np.add.reduceat(sent[total][order], firsts)

        found = []
        anchor_starts = np.append(
            np.flatnonzero(run_start_mask(distinct["anchor"])), len(distinct)
        )
        for anchors in batch_slices(
            np.add.reduceat(distinct["n_bytes"], anchor_starts[:-1]), _MATCH_BATCH_BYTES
        ):
            part = slice(anchor_starts[anchors.start], anchor_starts[anchors.stop])
            symbols = self.read(spelled.take(order[firsts[part]]))
            matches = match(Passages(symbols.codes(), symbols.offsets, distinct[part]))
            matches["passage"] += part.start
            found.append(matches[np.argsort(matches["passage"], kind="stable")])
        found = np.concatenate(found)

        passage = parent_indices(counts)[np.argsort(order)]
        n_found = np.bincount(found["passage"], minlength=len(distinct))
        replies = found.take(
            concat_ranges(counts_to_offsets(n_found)[passage], n_found[passage])
        )
        replies["passage"] = np.repeat(
            concat_ranges(mail["first_number"].to_numpy(), parcel_sizes),
            n_found[passage],
        )
        offsets = (
            counts_to_offsets(n_found[passage])[counts_to_offsets(parcel_sizes)]
            * replies.itemsize
        )
        return [
            mail["sender"],
            binary_array(replies.view(np.uint8), offsets),
            mail["occurrences"],
        ]

    def locate(self, rows: pa.Table, mail: pa.Table, layout: np.dtype) -> DocumentBlock:
        """Repeat each passage's matches at every place where the block holds it."""
        rows = rows.sort_by("doc_id")
        symbols = self.read(rows["text"])
        found, occurrences = (
            unpack_records(mail["parcel"], layout)[0],
            unpack_records(mail["occurrences"], _OCCURRENCE_DTYPE)[0],
        )
        found = found.take(np.argsort(found["passage"], kind="stable"))
        first, last = (
            np.searchsorted(found["passage"], occurrences["passage"], side)
            for side in ("left", "right")
        )
        matches = found.take(concat_ranges(first, last - first))
        starts = np.repeat(occurrences["start"], last - first) + matches["start"]
        text = np.searchsorted(symbols.offsets, starts, "right") - 1
        matches["start"] = starts - symbols.offsets[text]
        return DocumentBlock(rows, symbols, text, matches)


def search_passages(
    index: PassageIndex,
    texts: DataFrame,
    match: Callable[[Passages], np.ndarray],
    layout: np.dtype,
    finish: Callable[[DocumentBlock], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``match``, which returns records of ``layout``, to all passages, then ``finish`` to every block.

    ``texts`` has a unique ``doc_id`` and a ``text``. Other columns reach ``finish`` untouched.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1
    n_tasks = min(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(n_bytes / _MIN_BLOCK_BYTES),
    )
    n_blocks = n_tasks * math.ceil(n_bytes / n_tasks / index.sharding.block_bytes)
    n_shards = min(n_blocks, 2**_SHARD_BITS)
    # All three passes read the output of this one shuffle.
    blocks = repartition_by_index(
        texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))),
        "block",
        n_blocks,
    )

    def at_shards(mail: DataFrame, process: Callable, fields: str) -> DataFrame:
        return map_groups(
            repartition_by_index(mail, "shard", n_shards),
            ["task", "shard"],
            process,
            f"block long, {fields}",
        )

    def at_blocks(
        mail: DataFrame, process: Callable, result: StructType | str
    ) -> DataFrame:
        return map_cogroups(
            blocks,
            repartition_by_index(mail, "block", n_blocks),
            ["task", "block"],
            process,
            result,
        )

    take_census = partial(index.census, n_shards)
    census = map_groups(
        blocks, ["task", "block"], take_census, "shard long, sender long, parcel binary"
    )
    verdicts = at_shards(census, index.judge_anchors, "parcel binary")
    requests = at_blocks(
        verdicts,
        partial(index.send_passages, n_shards),
        "shard long, sender long, first_number long, parcel binary, spelled binary, occurrences binary",
    )
    replies = at_shards(
        requests, partial(index.answer, match), "parcel binary, occurrences binary"
    )
    return at_blocks(
        replies, lambda rows, mail: finish(index.locate(rows, mail, layout)), schema
    )


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive values."""
    multipliers = mix64(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    return mix64(
        _sliding_reduce(
            values.astype(np.uint64),
            length,
            lambda left, right, n: left * multipliers[n] + right,
        )
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Summarise each run of ``width`` values by doubling, from the summaries of two runs that cover it."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values


def _hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return hash_slices(
        values.tobytes(), starts * values.itemsize, ends * values.itemsize
    )


def _encode_anchors(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Anchors as they travel: forty well-mixed bits above the number of their shard."""
    mixed = mix64(hashes)
    return mixed & ~_SHARD_MASK | mixed % np.uint64(n_shards)
