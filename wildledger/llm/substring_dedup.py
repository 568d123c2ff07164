"""Cross-document substring deduplication using word-level relative Lempel-Ziv (RLZ) parsing.

The corpus serves as its own dictionary. ``passages`` partitions it into reference blocks and routes each
passage to the block holding all text that could give it a long factor. Each block is indexed with a suffix
array, and each passage is factorized greedily against the block's text from earlier documents
(Kuruppu, Puglisi and Zobel, SPIRE 2010). A greedy parse can split a duplicated window, so the end of every
factor is checked for a match that crosses it. Long factors are then merged into duplicate spans.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wildledger.llm.arrays import (
    merge_spans,
    parent_indices,
    concat_ranges,
    build_struct_lists,
)
from wildledger.llm.corpus import deduplicate_by_id, select_texts
from wildledger.llm.passages import (
    MATCH_FIELDS,
    DocumentBlock,
    PassageIndex,
    Passages,
    ShardingConfig,
    search_passages,
)
from wildledger.llm.suffixes import build_suffix_arrays
from wildledger.llm.tasks import Columns, make_records
from wildledger.llm.texts import WordBatch, remove_spans

_FACTOR_DTYPE = np.dtype(MATCH_FIELDS)
_RESULT_SCHEMA = """doc_id long, n_words long, n_removed long, text string,
    spans array<struct<first_word: long, end_word: long, source_doc_id: long, source_word: long>>"""


def find_copied_text(
    documents: DataFrame,
    min_words: int = 50,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and matched exactly, always against the original input. Repetition within
    a single document is not removed. Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``,
    the remaining ``text`` with its original whitespace, and the removed ``spans``, each with a source location
    for its start.

    Null and empty texts have no words, and long texts are never truncated. Among identical documents, the one
    with the smallest id keeps its text. Missing and duplicate ids are handled as described in ``corpus``.
    Empty input returns no rows.
    """
    return _factorize_and_remove_spans(select_texts(documents), min_words, sharding)


def remove_copied_text(
    documents: DataFrame,
    min_words: int = 50,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Deduplicate as in ``find_copied_text``, keeping all input columns and dropping fully duplicated documents.

    Texts with nothing to remove are returned unchanged, including null and empty texts.
    """
    rows = deduplicate_by_id(documents).selectExpr(
        "bigint(doc_id)", "string(text)", "struct(*) AS row"
    )
    # Empty the text in the passthrough struct, preserving only whether it was null.
    with_passthrough = rows.withColumn(
        "row", F.col("row").withField("text", F.substring("text", 1, 0))
    )
    remaining = _factorize_and_remove_spans(
        with_passthrough, min_words, sharding
    ).filter("n_removed = 0 OR n_removed < n_words")
    return remaining.select(
        F.col("row").withField("text", F.concat("row.text", "text")).alias("row")
    ).select("row.*")


def _factorize_and_remove_spans(
    texts: DataFrame, min_words: int, sharding: ShardingConfig
) -> DataFrame:
    passthrough_schema = texts.drop("doc_id", "text").schema
    return search_passages(
        PassageIndex(WordBatch, min_words, sharding),
        texts,
        partial(_find_long_factors, min_length=min_words),
        _FACTOR_DTYPE,
        lambda block: [
            *_remove_matched_spans(block),
            *block.rows.select(passthrough_schema.names).columns,
        ],
        StructType([*StructType.fromDDL(_RESULT_SCHEMA), *passthrough_schema]),
    )


class _ReferenceBlock:
    """An index over passages for finding each position's longest match in an earlier document.

    The longest match starts at one of the position's two nearest suffix array neighbours from earlier documents.
    Later duplicates of a passage have their own positions, offset by ``len(codes)``, and are ordered after its
    first occurrence.
    """

    def __init__(self, passages: Passages, min_length: int):
        self.size = len(passages.codes)
        self.codes = passages.codes
        self.passage_at = parent_indices(np.diff(passages.offsets))
        self.end_at = passages.offsets[1:][self.passage_at]
        self._neighbours = np.full((2, 2 * self.size), -1, np.int32)
        doc_rank = np.unique(passages.records["doc_id"], return_inverse=True)[1]
        for suffixes in build_suffix_arrays(passages, min_length):
            start = passages.offsets[suffixes.passage] + suffixes.offset
            doc_order = 2 * doc_rank[suffixes.passage] + suffixes.later
            bucket = np.cumsum(suffixes.lcp == 0)
            for side, direction in enumerate((slice(None), slice(None, None, -1))):
                nearest = _previous_smaller(doc_order[direction], bucket[direction])
                position = (start + self.size * suffixes.later)[direction]
                self._neighbours[side, position] = np.where(
                    nearest < 0, -1, start[direction][nearest]
                )

    def longest_match(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and source of each position's longest earlier match. Lengths below the minimum are 0."""
        sources = self._neighbours[:, positions]
        lengths = np.zeros(sources.shape, np.int64)
        side, idx = np.nonzero(sources >= 0)
        lengths[side, idx] = self._common_prefix(
            positions[idx] % self.size, sources[side, idx]
        )
        return lengths.max(axis=0), np.where(lengths[0] >= lengths[1], *sources)

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.minimum(self.end_at[left] - left, self.end_at[right] - right)
        pair_idx = parent_indices(lengths)
        offset = concat_ranges(0, lengths)
        is_mismatch = (
            self.codes[left[pair_idx] + offset] != self.codes[right[pair_idx] + offset]
        )
        np.minimum.at(lengths, pair_idx[is_mismatch], offset[is_mismatch])
        return lengths


def _previous_smaller(values: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value within its bucket, or -1 if there is none."""
    nearest = np.where(np.diff(bucket, prepend=-1) == 0, np.arange(len(values)) - 1, -1)
    pending = np.arange(len(values))
    while len(
        pending := pending[
            (nearest[pending] >= 0) & (values[nearest[pending]] >= values[pending])
        ]
    ):
        nearest[pending] = nearest[nearest[pending]]
    return nearest


def _find_long_factors(passages: Passages, min_length: int) -> np.ndarray:
    """Run a vectorized parse of all passages in a reference block and return factors of at least ``min_length``."""
    block = _ReferenceBlock(passages, min_length)
    starts = passages.offsets[:-1]
    factors = []

    def count_remaining_words(positions: np.ndarray) -> np.ndarray:
        return block.end_at[positions % block.size] - positions % block.size

    def record_factors(positions: np.ndarray) -> np.ndarray:
        lengths, sources = block.longest_match(positions)
        factors.append(np.stack([positions, lengths, sources])[:, lengths > 0])
        return lengths

    # Greedy parse: advance past the longest match, or skip one word as a literal if there is none.
    cursor = np.concatenate(
        [starts, block.size + starts[passages.records["copies"] > 1]]
    )
    while len(cursor):
        step = np.maximum(record_factors(cursor), 1)
        cursor = (cursor + step)[count_remaining_words(cursor) - step >= min_length]

    # Boundary check: scan the windows that cross a factor's end backwards, since the last match extends furthest.
    position, length, _ = np.hstack(factors)
    min_probe = position + length - min_length + 1
    probe = position + np.minimum(
        length - 1, count_remaining_words(position) - min_length
    )
    while (crosses_boundary := probe >= min_probe).any():
        probe = probe[crosses_boundary]
        min_probe = min_probe[crosses_boundary]
        probe = np.where(record_factors(probe) > 0, -1, probe - 1)

    position, length, source = np.hstack(factors)
    passage = block.passage_at[position % block.size]
    source_passage = block.passage_at[source]
    return make_records(
        _FACTOR_DTYPE,
        passage=passage,
        start=position % block.size - starts[passage],
        length=length,
        source_id=passages.records["doc_id"][source_passage],
        source_start=passages.records["start"][source_passage]
        + source
        - starts[source_passage],
    )


def _remove_matched_spans(block: DocumentBlock) -> Columns:
    words, n_rows = block.symbols, len(block.rows)
    has_earlier_source = (
        block.matches["source_id"] < block.rows["doc_id"].to_numpy()[block.text]
    )
    text_idx = block.text[has_earlier_source]
    factors = block.matches[has_earlier_source]
    first_factor, end_word = merge_spans(
        text_idx, factors["start"], factors["start"] + factors["length"]
    )
    text_idx = text_idx[first_factor]
    factors = factors[first_factor]
    first_word = factors["start"].astype(np.int64)

    # Each span includes its trailing whitespace, up to the next word or the end of the text.
    text_starts = words.text_starts[text_idx]
    text_ends = words.text_starts[text_idx + 1] - 1
    next_word_start = np.append(words.starts, len(words.data))[
        words.offsets[text_idx] + end_word
    ]
    byte_starts = words.starts[words.offsets[text_idx] + first_word]
    byte_ends = np.minimum(next_word_start, text_ends)
    spans = build_struct_lists(
        text_idx,
        n_rows,
        first_word=first_word,
        end_word=end_word,
        source_doc_id=factors["source_id"],
        source_word=factors["source_start"],
    )
    return [
        block.rows["doc_id"],
        words.counts,
        np.bincount(text_idx, end_word - first_word, n_rows).astype(np.int64),
        remove_spans(
            block.rows["text"],
            text_idx,
            byte_starts - text_starts,
            byte_ends - text_starts,
        ),
        spans,
    ]
