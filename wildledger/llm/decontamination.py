"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Documents and benchmark items use the same normalisation: A-Z are lower-cased, and non-alphanumeric ASCII
characters separate words. Every word n-gram of an item is a pattern. The automaton scans each normalised
document once, and matches are mapped back to offsets in the original text.
"""

import math
import string
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.llm.arrays import merge_spans, build_struct_lists
from wildledger.llm.corpus import select_texts
from wildledger.llm.tasks import WorkerSingleton, map_batches
from wildledger.llm.texts import WordBatch
from wildledger.session import materialise, repartition_small_scan

AUTOMATON_BYTES = 2**20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    min_hit_percent: int = 5,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Measure each document's overlap with a benchmark.

    ``benchmark`` has ``item_id`` and the text columns in ``fields``, such as a question and an answer. An
    n-gram is ``window`` consecutive words of one field, or the whole field if it is shorter. The result has one row
    per document: ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matching n-gram), the sorted ``item_ids``
    that matched, ``spans`` (runs of matched words, as word offsets and as code point offsets in the original text,
    with exclusive ends) and ``contaminated`` (at least one word and ``min_hit_percent`` percent of words matched).

    The benchmark size is computed first. Up to ``automaton_bytes`` of text is compiled into one automaton, which
    uses about 500 times that much memory per worker and needs no shuffle. A larger benchmark is processed in
    multiple passes of that size, with the same result.

    Null texts and texts without words produce no n-grams. An item with a null id still matches but is omitted from
    ``item_ids``; duplicate items are listed once. Documents follow the rules in ``corpus`` and are not chunked.
    An empty benchmark flags nothing, and an empty corpus returns no rows.
    """
    texts = repartition_small_scan(select_texts(documents))
    items = benchmark.select(
        "item_id", F.explode(F.array(*fields).cast("array<string>")).alias("text")
    )
    items = items.filter("text IS NOT NULL").select(
        "item_id", F.col("text").cast("binary")
    )
    n_passes = math.ceil(
        (items.agg(F.sum(F.length("text") + 1)).first()[0] or 1) / automaton_bytes
    )
    if n_passes == 1:
        hits = _scan_for_matches(texts, items, window)
    else:
        bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes))
        pass_results = [
            materialise(
                _scan_for_matches(texts, items.filter(bucket == i).distinct(), window)
            )
            for i in range(n_passes)
        ]
        hits = _merge_passes(reduce(DataFrame.union, pass_results))
    n_hit = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    hit_counts = hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans"
    )
    return hit_counts.withColumn(
        "contaminated",
        F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"),
    )


class _BenchmarkMatcher:
    """Aho-Corasick automaton over all benchmark n-grams, with each pattern's word count and item ids.

    Patterns are padded with spaces so that only whole words match. Bytes are decoded as Latin-1 so that
    match positions are byte offsets.
    """

    def __init__(self, items: list[tuple[object, bytes]], window: int):
        items_by_pattern = defaultdict(set)
        for item_id, text in items:
            words = text.translate(_NORMALIZATION_TABLE).split()
            for start in range(max(len(words) - window + 1, min(len(words), 1))):
                items_by_pattern[
                    b" %b " % b" ".join(words[start : start + window])
                ].add(item_id)
        self.n_words = np.array(
            [pattern.count(b" ") - 1 for pattern in items_by_pattern], np.int64
        )
        self.items = [item_ids - {None} for item_ids in items_by_pattern.values()]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(items_by_pattern):
            self._automaton.add_word(pattern.decode("latin-1"), pattern_id)
        self._automaton.make_automaton()

    def occurrences(self, words: WordBatch) -> tuple[np.ndarray, ...]:
        """Return the text index, pattern id, first word and end word of each match. Word indices are batch-relative."""
        joined, offsets = words.joined()
        matches = (
            self._automaton.iter(" " + joined.tobytes().decode("latin-1"))
            if self.items
            else ()
        )
        match_ends, pattern_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        end_word = np.searchsorted(offsets, match_ends)
        first_word = end_word - self.n_words[pattern_ids]
        text_indices = np.searchsorted(words.offsets, first_word, "right") - 1
        within_text = end_word <= words.offsets[text_indices + 1]
        return (
            text_indices[within_text],
            pattern_ids[within_text],
            first_word[within_text],
            end_word[within_text],
        )


def _scan_for_matches(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    collected_items = [(item_id, bytes(text)) for item_id, text in items.collect()]
    shared_matcher = WorkerSingleton(
        texts.sparkSession, _BenchmarkMatcher, collected_items, window
    )

    def scan(batch):
        matcher = shared_matcher.get()
        words = WordBatch(batch["text"], _NORMALIZATION_TABLE)
        text_indices, pattern_ids, first_word, end_word = matcher.occurrences(words)
        item_ids = [set() for _ in range(len(batch))]
        for text_index, pattern_id in set(
            zip(text_indices.tolist(), pattern_ids.tolist())
        ):
            item_ids[text_index] |= matcher.items[pattern_id]
        first_matches, end_word = merge_spans(text_indices, first_word, end_word)
        text_indices, first_word = (
            text_indices[first_matches],
            first_word[first_matches],
        )
        continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)
        text_start, start, stop = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            for byte_offsets in (
                words.text_starts[text_indices],
                words.starts[first_word],
                words.ends[end_word - 1],
            )
        )
        word_offset = words.offsets[text_indices]
        spans = build_struct_lists(
            text_indices,
            len(batch),
            first_word=first_word - word_offset,
            end_word=end_word - word_offset,
            start=start - text_start,
            end=stop - text_start,
        )
        return [batch["doc_id"], words.counts, list(map(sorted, item_ids)), spans]

    id_type = items.schema["item_id"].dataType.simpleString()
    return map_batches(
        texts,
        scan,
        f"doc_id long, n_words long, item_ids array<{id_type}>, spans {_SPANS_TYPE}",
    )


def _merge_passes(pass_results: DataFrame) -> DataFrame:
    """Merge the item ids and spans from multiple passes into one row per document."""
    matches = pass_results.groupBy("doc_id", "n_words").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
        F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
    )

    def merge_next_span(acc, span):
        last = F.try_element_at(acc, F.lit(-1))
        extended_span = F.struct(
            last["first_word"],
            F.greatest(last["end_word"], span["end_word"]),
            last["start"],
            F.greatest(last["end"], span["end"]),
        )
        merged = F.concat(
            F.slice(acc, 1, F.size(acc) - 1), F.array(extended_span).cast(_SPANS_TYPE)
        )
        return F.when(span["first_word"] <= last["end_word"], merged).otherwise(
            F.array_append(acc, span)
        )

    return matches.withColumn(
        "spans", F.aggregate("spans", F.array().cast(_SPANS_TYPE), merge_next_span)
    )
