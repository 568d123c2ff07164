"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) with sharded counts.

The vocabulary is not pruned: only words absent from the training text are unknown. Words are identified by a
63-bit hash, and frequent ones are dictionary-encoded as short codes. An n-gram is an array column of such ids:
its context from the nearest word backwards, then the predicted word. Counts are range-partitioned by the two
nearest context words into shards of equal frequency, so the contexts of a very common word span many shards.
Each shard stores all the lower-order counts that its n-grams need, down to the unigrams.

Scoring joins the n-grams of every document to those shards. Each batch of documents sends each shard one
compressed payload of n-gram counts (the ``parcel`` column), and the shard returns a partial sum per document.
Hot shards are replicated to reduce skew.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
    mix64,
    sum_by_key,
)
from wildledger.llm.compression import IntegerCodec
from wildledger.llm.tasks import (
    WorkerSingleton,
    flat_map_batches,
    map_batches,
    map_groups,
    map_shards,
)
from wildledger.llm.texts import WordBatch, binary_array, flatten_bytes, hash_slices
from wildledger.session import materialise

UNKNOWN, BOUNDARY = 0, 1

# Assumed number of out-of-vocabulary words. The unknown-word probability is split evenly among them.
UNKNOWN_WORDS = 10**7

# Discounts for counts 0, 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Ids below this are short codes, and all others are hashes.
_HASH_CODE_OFFSET = 2**31
_FILTER_MASKS = 2**18
_TEXT_BITS = 15
_MERGE_BATCH_SIZE = 2**20
# Log probabilities are summed as fixed-point integers, so totals do not depend on summation order.
_UNITS_PER_NAT = 2**12

NgramCounts = tuple[np.ndarray, np.ndarray]


class _Codebook:
    """Short codes for frequent words and a Bloom filter of rare words. Both only serve to reduce payload size."""

    def __init__(self, payload: bytes):
        hash_deltas, frequencies, self._filter, totals = IntegerCodec().unpack(payload)
        by_frequency = np.argsort(-frequencies, kind="stable")
        self._hashes = np.cumsum(hash_deltas)
        self._codes = np.empty_like(by_frequency)
        self._codes[by_frequency] = np.arange(len(by_frequency)) + 2
        boundaries = counts_to_offsets(np.append(totals, frequencies[by_frequency]))
        self._borders = boundaries / max(1, boundaries[-1])

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's short code, falling back to its hash, or to ``UNKNOWN`` on a Bloom filter miss."""
        maybe_seen = self._filter[(hashes >> 6) % _FILTER_MASKS] >> (hashes & 63) & 1
        return _look_up(
            self._hashes, self._codes, hashes, np.where(maybe_seen, hashes, UNKNOWN)
        )

    def spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each word's cumulative frequency range.

        Hashed words map to zero-width points within one shared range.
        """
        is_hashed = ids >= _HASH_CODE_OFFSET
        codes = np.where(is_hashed, UNKNOWN, ids)
        start = self._borders[codes]
        width = self._borders[codes + 1] - self._borders[codes]
        return np.where(is_hashed, width * (ids / 2.0**63), start), np.where(
            is_hashed, 0.0, width
        )


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes texts as n-grams and assigns each n-gram to a shard."""

    codebook: WorkerSingleton
    order: int
    n_shards: int

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return an n-gram for each word and for the end of each text that has words, plus their text indices."""
        counts, hashes, word_idx = _tokenize_and_hash(texts)
        starts = counts_to_offsets(counts)[:-1] + (self.order - 1) * np.arange(
            1, len(texts) + 1
        )
        padded_ids = np.full(
            len(word_idx) + (self.order - 1) * len(texts) + 1, BOUNDARY
        )
        padded_ids[concat_ranges(starts, counts)] = self.codebook.get().ids(hashes)[
            word_idx
        ]
        n_predicted = counts + (counts > 0)
        positions = concat_ranges(starts, n_predicted)
        return np.stack(
            [padded_ids[positions - lag] for lag in (*range(1, self.order), 0)]
        ), parent_indices(n_predicted)

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        return self._shard_at(ngrams[0], self.codebook.get().spans(ngrams[1])[0])

    def shards_after(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of shards (first shard, shard count) that have each word as nearest context word."""
        first_shard = self._shard_at(words, 0.0)
        return first_shard, self._shard_at(words, 1.0) - first_shard + 1

    def _shard_at(
        self, nearest_words: np.ndarray, fraction: np.ndarray | float
    ) -> np.ndarray:
        start, width = self.codebook.get().spans(nearest_words)
        return (
            ((start + width * fraction) * self.n_shards)
            .astype(np.int64)
            .clip(0, self.n_shards - 1)
        )


@dataclass(frozen=True)
class _UnigramStats:
    """Unigram statistics shared by all shards: discounts, total count and the uniform probability mass per word."""

    discounts: tuple[float, ...]
    total: int
    even_share: float

    def probabilities(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        probs = (counts - np.array(self.discounts)[np.minimum(counts, 3)]) / max(
            1, self.total
        ) + self.even_share
        return np.where(
            (counts == 0) & (words != BOUNDARY), probs / UNKNOWN_WORDS, probs
        )


class _NgramLevel:
    """One order of the model: each n-gram's discounted probability and each context's backoff weight.

    Word ids are less than ``base``. A context is keyed by its index in the next lower order and its furthest word.
    """

    def __init__(
        self,
        parent_context: np.ndarray | int,
        ngram_counts: NgramCounts,
        discounts: tuple[float, ...],
        base: int,
    ):
        ngrams, counts = ngram_counts
        contexts = parent_context * base + ngrams[-2]
        run_starts, run_lengths = run_starts_and_lengths(run_start_mask(contexts))
        discount = np.array(discounts)[np.minimum(counts, 3)]
        totals = np.add.reduceat(counts, run_starts)
        self._base = base
        self._contexts = contexts[run_starts]
        self._shares = parent_indices(run_lengths) * base + ngrams[-1], (
            counts - discount
        ) / np.repeat(totals, run_lengths)
        self.left_over = np.append(np.add.reduceat(discount, run_starts) / totals, 1.0)

    def context(
        self, parent_context: np.ndarray | int, furthest_words: np.ndarray
    ) -> np.ndarray:
        return _lookup_indices(
            self._contexts, parent_context * self._base + furthest_words
        )

    def share(self, context: np.ndarray, words: np.ndarray) -> np.ndarray:
        return _look_up(*self._shares, context * self._base + words, 0.0)


class _ModelShard:
    """All n-gram orders of one shard, indexed by shard-local word ids."""

    def __init__(
        self,
        stored_counts: dict[int, list[NgramCounts]],
        discounts: dict,
        unigrams: _UnigramStats,
    ):
        counts_by_order = {1: (np.zeros((1, 0), np.int64), np.zeros(0, np.int64))}
        for order in list(stored_counts):
            counts_by_order.update(
                _shard_counts_by_order(*_merge_counts(stored_counts.pop(order)))
            )
        words = np.sort(
            np.concatenate([ngrams.ravel() for ngrams, _ in counts_by_order.values()])
        )
        self._words = words[run_start_mask(words)]
        self._unigrams = unigrams
        self._levels = []
        base, (ngrams, counts) = len(self._words) + 1, counts_by_order.pop(1)
        self._n_before = np.zeros(base, np.int64)
        self._n_before[_lookup_indices(self._words, ngrams[0])] = counts
        for order in sorted(counts_by_order):
            ngrams, counts = counts_by_order.pop(order)
            ngrams, context = _lookup_indices(self._words, ngrams), 0
            for level, furthest_words in zip(self._levels, ngrams):
                context = level.context(context, furthest_words)
            self._levels.append(
                _NgramLevel(context, (ngrams, counts), discounts[order], base)
            )

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return fixed-point costs that sum, over the n-grams of a text, to its negative log probability.

        A word's probability is its unigram probability times a context gain. The gain depends on the unigram
        only if the shard stores the bigram. The unigram cost is assigned to the n-gram that has the word as its
        nearest context, and the end-of-text unigram cost to the text's first n-gram.
        """
        local_ids = _lookup_indices(self._words, ngrams)
        context = 0
        gain = 1.0
        nearest_probs, predicted_probs = (
            self._unigrams.probabilities(ngrams[i], self._n_before[local_ids[i]])
            for i in (0, -1)
        )
        for level, furthest_words in zip(self._levels, local_ids):
            context = level.context(context, furthest_words)
            gain = (
                level.share(context, local_ids[-1]) / predicted_probs
                + level.left_over[context] * gain
            )
        return np.rint(-_UNITS_PER_NAT * np.log(gain * nearest_probs))


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``counts`` has one or more ``parcel`` payload rows per ``shard`` and stored ``order``."""

    ngrams: NgramEncoder
    counts: DataFrame
    discounts: dict[int, tuple[float, ...]]
    unigrams: _UnigramStats
    shard_words: np.ndarray

    def score(self, texts_df: DataFrame, bytes_per_replica: int = 2**25) -> DataFrame:
        """Compute ``n_words`` and ``perplexity`` for each document that has at least one word.

        ``texts_df`` must have a unique ``doc_id`` and a ``text``. The end of a text is scored as one extra word.
        A shard gets one replica per ``bytes_per_replica`` of text that it is expected to score, so replicas stay
        a small fraction of the shuffled data.
        """
        encoder = self.ngrams
        discounts = self.discounts
        unigrams = self.unigrams
        n_tasks = (
            texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ) / bytes_per_replica
        n_replicas = np.maximum(
            1, np.rint(n_tasks * self.shard_words / max(1, self.shard_words.sum()))
        ).astype(np.int64)
        replica_offsets = counts_to_offsets(n_replicas)

        def replicate_counts(batch):
            for shard, order, payload in zip(*batch.to_pydict().values()):
                for replica in range(
                    replica_offsets[shard], replica_offsets[shard + 1]
                ):
                    yield [[replica], [order], [payload]]

        def build_requests(batch):
            # Pin each task to one replica per shard, so a task retry routes the same n-grams to the same replicas.
            replica_by_shard = (
                replica_offsets[:-1] + TaskContext.get().partitionId() % n_replicas
            )
            for start in range(0, len(batch), 2**_TEXT_BITS):
                requests = dict(
                    _build_lookup_requests(
                        encoder, batch.slice(start, 2**_TEXT_BITS).sort_by("doc_id")
                    )
                )
                yield [
                    replica_by_shard[list(requests)],
                    [encoder.order + 1] * len(requests),
                    list(requests.values()),
                ]

        def score_requests(_, batches):
            codec = IntegerCodec()
            stored_counts = {}
            model_shard = None
            for batch in batches:
                for order, payload in zip(
                    batch["order"].to_pylist(), batch["parcel"].to_pylist()
                ):
                    if order <= encoder.order:
                        stored_counts.setdefault(order, []).append(
                            _unpack(codec, payload)
                        )
                        continue
                    model_shard = model_shard or _ModelShard(
                        stored_counts, discounts, unigrams
                    )
                    ngrams, counts, doc_idx, id_deltas, (first_id,) = _unpack(
                        codec, payload
                    )
                    costs = model_shard.costs(ngrams)
                    partial_sums = np.bincount(doc_idx, counts), np.bincount(
                        doc_idx, counts * costs
                    )
                    yield [[first_id], [codec.pack(id_deltas, *partial_sums)]]

        def merge_partial_sums(responses):
            parts = map(IntegerCodec().unpack, responses["parcel"].to_pylist())
            doc_ids, *partial_sums = np.hstack(
                [(np.cumsum(id_deltas), *sums) for id_deltas, *sums in parts]
            )
            doc_ids, totals = sum_by_key(doc_ids, np.column_stack(partial_sums))
            return [doc_ids, *totals.T]

        schema = "shard long, order int, parcel binary"
        messages_df = flat_map_batches(
            self.counts.select("shard", "order", "parcel"), replicate_counts, schema
        ).union(
            flat_map_batches(texts_df.select("doc_id", "text"), build_requests, schema)
        )
        responses_df = map_shards(
            messages_df,
            score_requests,
            "first_id long, parcel binary",
            int(replica_offsets[-1]),
            ["order"],
        )
        sums_df = map_groups(
            responses_df,
            ["first_id"],
            merge_partial_sums,
            "doc_id long, n_predicted long, cost long",
        )
        return sums_df.groupBy("doc_id").agg(
            (F.sum("n_predicted") - 1).alias("n_words"),
            F.exp(F.sum("cost") / F.sum("n_predicted") / _UNITS_PER_NAT).alias(
                "perplexity"
            ),
        )


def train(
    trusted: DataFrame,
    order: int = 3,
    short_codes: int = 2**20,
    words_per_shard: int = 2**20,
) -> KneserNeyModel:
    """Train a model on the ``text`` column of ``trusted``. Words are split on ASCII whitespace and case-sensitive.

    A codebook of up to ``short_codes`` frequent words is broadcast, so they are shuffled as short codes instead
    of hashes. Its size does not affect scores. If the input has no words, the model is uniform.
    """
    if order < 3:
        raise ValueError("The order must be at least 3")
    texts_df = trusted.select("text")
    codebook, vocab_size, n_predicted = _count_words(texts_df, short_codes)
    encoder = NgramEncoder(
        codebook, order, max(1, math.ceil(n_predicted / words_per_shard))
    )

    def count_ngrams(batch):
        ngrams, _ = encoder.of_texts(batch["text"])
        ngrams, counts = _sum_by_ngram(ngrams, np.ones(ngrams.shape[1], np.int64))
        return _pack_by_shard(encoder.shard_of(ngrams), ngrams, counts)

    def aggregate_highest_order(shard, batches):
        ngrams, counts = _aggregate_counts(batches)
        yield [[shard], [order], [_pack(IntegerCodec(), ngrams, counts)]]
        bigrams, counts = _continuation_counts(
            dict(_shard_counts_by_order(ngrams, counts))[3][0]
        )
        # Partition bigrams by predicted word, so the same shuffle also yields that word's unigram count.
        target_shards, payloads = _pack_by_shard(
            mix64(bigrams[1].astype(np.uint64)) % encoder.n_shards, bigrams, counts
        )
        yield [target_shards, [2] * len(target_shards), payloads]

    def aggregate_lowest_orders(_, batches):
        codec, (bigrams, counts) = IntegerCodec(), _aggregate_counts(batches)
        words, predicted_idx, unigram_counts = np.unique(
            bigrams[1], return_inverse=True, return_counts=True
        )
        bigram_rows, unigram_rows = (
            _replicate_to_shards(*encoder.shards_after(ids))
            for ids in (bigrams[0], words)
        )
        for shard, rows in bigram_rows.items():
            yield [[shard], [2], [_pack(codec, bigrams[:, rows], counts[rows])]]
            unigram_rows[shard] = np.union1d(
                unigram_rows.get(shard, rows[:0]), predicted_idx[rows]
            )
        for shard, rows in unigram_rows.items():
            yield [
                [shard],
                [1],
                [_pack(codec, words[None, rows], unigram_counts[rows])],
            ]

    schema = "shard long, order int, parcel binary"
    partial_counts_df = map_batches(texts_df, count_ngrams, "shard long, parcel binary")
    high_order_df = materialise(
        map_shards(partial_counts_df, aggregate_highest_order, schema, encoder.n_shards)
    )
    low_order_df = materialise(
        map_shards(
            high_order_df.filter("order = 2"),
            aggregate_lowest_orders,
            schema,
            encoder.n_shards,
        )
    )
    return _estimate_model(
        encoder, high_order_df.filter("order > 2").union(low_order_df), vocab_size
    )


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word count of each text, the hashes of the distinct words, and each word's index into them."""
    words = WordBatch(texts)
    encoded = binary_array(*words.joined()).dictionary_encode()
    data, offsets = flatten_bytes(encoded.dictionary)
    hashes = hash_slices(data.tobytes(), offsets[:-1], offsets[1:]) % np.uint64(
        2**63 - _HASH_CODE_OFFSET
    )
    return (
        words.counts,
        hashes.astype(np.int64) + _HASH_CODE_OFFSET,
        encoded.indices.to_numpy(),
    )


def _count_words(
    texts_df: DataFrame, short_codes: int
) -> tuple[WorkerSingleton, int, int]:
    """Return the codebook, the vocabulary size, and the total word count including end-of-text markers."""

    def count_batch(batch):
        counts, hashes, word_idx = _tokenize_and_hash(batch["text"])
        return [
            np.append(hashes, BOUNDARY),
            np.append(np.bincount(word_idx), np.count_nonzero(counts)),
        ]

    counts_df = materialise(
        map_batches(texts_df, count_batch, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    is_word = F.col("word") != BOUNDARY
    histogram = counts_df.groupBy(is_word, "n").count().collect()
    n_texts = sum(freq for is_word_row, freq, _ in histogram if not is_word_row)
    freqs, n_words = (
        np.array(
            sorted((row[1:] for row in histogram if row[0]), reverse=True), np.int64
        )
        .reshape(-1, 2)
        .T
    )
    rare_mask = np.cumsum(n_words) > short_codes
    is_rare = F.col("n") <= int(freqs[rare_mask].max(initial=0))

    frequent_words = counts_df.filter(is_word & ~is_rare).toArrow().sort_by("word")
    rare_by_slot = counts_df.filter(is_word & is_rare).groupBy(
        (F.shiftright("word", 6) % _FILTER_MASKS).alias("slot")
    )
    bitmasks = rare_by_slot.agg(
        F.expr("bit_or(shiftleft(1L, int(word & 63))) AS mask")
    ).toArrow()
    bloom_filter = np.zeros(_FILTER_MASKS, np.int64)
    bloom_filter[bitmasks["slot"].to_numpy()] = bitmasks["mask"].to_numpy()
    hash_deltas = np.diff(frequent_words["word"].to_numpy(), prepend=0)
    totals = [freqs[rare_mask] @ n_words[rare_mask], n_texts]
    payload = IntegerCodec().pack(
        hash_deltas, frequent_words["n"].to_numpy(), bloom_filter, totals
    )
    return (
        WorkerSingleton(texts_df.sparkSession, _Codebook, payload),
        int(n_words.sum()),
        int(freqs @ n_words) + n_texts,
    )


def _estimate_model(
    encoder: NgramEncoder, counts_df: DataFrame, vocab_size: int
) -> KneserNeyModel:
    """Build the model, estimating its global parameters from each order's counts of counts across all shards."""

    def compute_shard_stats(batch):
        codec = IntegerCodec()
        for shard, payload in zip(
            batch["shard"].to_pylist(), batch["parcel"].to_pylist()
        ):
            for order, (ngrams, counts) in _shard_counts_by_order(
                *_unpack(codec, payload)
            ):
                if order == encoder.order:
                    yield [["shard words"], [shard], [counts.sum()]]
                if order <= 2:
                    # Unigrams and bigrams can be replicated, so count each in only one shard.
                    counts = counts[encoder.shards_after(ngrams[0])[0] == shard]
                yield [
                    [f"order {order}"] * 6,
                    np.arange(6),
                    np.bincount(np.minimum(counts, 5), minlength=6),
                ]

    stats_df = flat_map_batches(
        counts_df, compute_shard_stats, "name string, position long, n long"
    )
    totals = stats_df.groupBy("name", "position").agg(F.sum("n").alias("n")).toArrow()

    def get_totals(name: str, size: int) -> np.ndarray:
        rows = totals.filter(pc.field("name") == name)
        values = np.zeros(size, np.int64)
        values[rows["position"].to_numpy()] = rows["n"].to_numpy()
        return values

    discounts = {
        order: _estimate_discounts(get_totals(f"order {order}", 6)[:5])
        for order in range(1, encoder.order + 1)
    }
    # Each distinct bigram adds one to a unigram's continuation count.
    n_bigrams = int(get_totals("order 2", 6).sum())
    discount_mass = (
        get_totals("order 1", 6) @ np.array(discounts[1])[np.minimum(np.arange(6), 3)]
    )
    unigrams = _UnigramStats(
        discounts.pop(1),
        n_bigrams,
        (discount_mass / n_bigrams if n_bigrams else 1.0) / (vocab_size + 2),
    )
    return KneserNeyModel(
        encoder,
        counts_df,
        discounts,
        unigrams,
        get_totals("shard words", encoder.n_shards),
    )


def _estimate_discounts(n: np.ndarray) -> tuple[float, ...]:
    """Compute Chen and Goodman's discount estimates from ``n[k]``, the number of n-grams with count ``k``."""
    if not n[1:].all():
        return FALLBACK_DISCOUNTS
    estimates = [
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    ]
    return (0.0, *estimates) if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _build_lookup_requests(
    encoder: NgramEncoder, batch: pa.RecordBatch
) -> Iterator[tuple[int, bytes]]:
    """Yield one payload per shard with the batch's n-grams, their per-document counts and the document ids."""
    codec = IntegerCodec()
    doc_ids = batch["doc_id"].to_numpy()
    ngrams, doc_idx = encoder.of_texts(batch["text"])
    # N-grams whose nearest context word is unknown all have the same cost, so any shard can score them.
    ngrams[:, ngrams[0] == UNKNOWN] = UNKNOWN
    keys = _sort_keys(ngrams)
    sort_idx = np.argsort(keys, kind="stable")
    run_starts, counts = run_starts_and_lengths(
        run_start_mask(keys[sort_idx], doc_idx[sort_idx])
    )
    ngrams = ngrams[:, sort_idx[run_starts]]
    doc_idx = doc_idx[sort_idx[run_starts]]
    for shard, rows in _group_by_shard(
        np.where(
            ngrams[0] == UNKNOWN, doc_idx % encoder.n_shards, encoder.shard_of(ngrams)
        )
    ):
        in_shard = np.bincount(doc_idx[rows], minlength=len(doc_ids)) > 0
        local_doc_idx = (np.cumsum(in_shard) - 1)[doc_idx[rows]]
        id_deltas = np.diff(doc_ids[in_shard], prepend=0)
        yield shard, _pack(
            codec, ngrams[:, rows], counts[rows], local_doc_idx, id_deltas, doc_ids[:1]
        )


def _compact_word_ids(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Replace hashes with dense, order-preserving ids that follow the short codes.

    Returns the re-encoded n-grams, the sorted distinct hashes and the id of the first hash.
    """
    is_hashed = ngrams >= _HASH_CODE_OFFSET
    hashes, hash_idx = np.unique(ngrams[is_hashed], return_inverse=True)
    compact_ids = np.where(is_hashed, 0, ngrams)
    first_hash_id = int(compact_ids.max(initial=0)) + 1
    compact_ids[is_hashed] = first_hash_id + hash_idx
    return compact_ids, hashes, first_hash_id


def _sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return one integer sort key per n-gram, preserving lexicographic order."""
    keys = np.zeros(ngrams.shape[1], np.int64)
    for words in _compact_word_ids(ngrams)[0]:
        base = int(words.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + words
    return keys


def _sum_by_ngram(ngrams: np.ndarray, counts: np.ndarray) -> NgramCounts:
    """Return the sorted distinct n-grams and the total count of each."""
    keys = _sort_keys(ngrams)
    sort_idx = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[sort_idx]))
    return ngrams[:, sort_idx[run_starts]], np.add.reduceat(
        counts[sort_idx], run_starts
    )


def _merge_counts(parts: list[NgramCounts]) -> NgramCounts:
    return parts[0] if len(parts) == 1 else _sum_by_ngram(*map(np.hstack, zip(*parts)))


def _aggregate_counts(batches: Iterable[pa.RecordBatch]) -> NgramCounts:
    """Sum the n-gram counts from a stream of compressed payloads."""
    codec, buffer, n_unmerged = IntegerCodec(), [], 0
    for batch in batches:
        for payload in batch["parcel"].to_pylist():
            buffer.append(_unpack(codec, payload))
            n_unmerged += len(buffer[-1][1])
            if n_unmerged > _MERGE_BATCH_SIZE:
                buffer, n_unmerged = [_merge_counts(buffer)], 0
    return _merge_counts(buffer)


def _continuation_counts(ngrams: np.ndarray) -> NgramCounts:
    """Given distinct n-grams, return each (n-1)-gram and the number of distinct words that precede it."""
    return _sum_by_ngram(
        np.delete(ngrams, -2, axis=0), np.ones(ngrams.shape[1], np.int64)
    )


def _shard_counts_by_order(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[int, NgramCounts]]:
    """Yield the stored counts, then the continuation counts down to order 3, which can be derived within the shard."""
    yield len(ngrams), (ngrams, counts)
    while len(ngrams) > 3:
        ngrams, counts = _continuation_counts(ngrams)
        yield len(ngrams), (ngrams, counts)


def _pack_by_shard(
    shards: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
) -> list[list]:
    """Pack sorted n-grams and their counts into one payload per shard, as the columns ``shard`` and ``parcel``."""
    codec = IntegerCodec()
    groups = dict(_group_by_shard(shards))
    return [
        list(groups),
        [_pack(codec, ngrams[:, rows], counts[rows]) for rows in groups.values()],
    ]


def _pack(codec: IntegerCodec, ngrams: np.ndarray, *extra_arrays: np.ndarray) -> bytes:
    """Compress sorted n-grams. A word is delta-encoded against the previous n-gram if their prefixes match."""
    deltas, hashes, first_hash_id = _compact_word_ids(ngrams)
    same_prefix = True
    for words in deltas:
        words[1:] -= words[:-1] * same_prefix
        same_prefix = same_prefix & (words[1:] == 0)
    return codec.pack(
        [len(ngrams), first_hash_id], np.diff(hashes, prepend=0), *deltas, *extra_arrays
    )


def _unpack(codec: IntegerCodec, payload: bytes) -> list[np.ndarray]:
    (order, first_hash_id), hash_deltas, *arrays = codec.unpack(payload)
    ngrams = np.cumsum(arrays[:order], axis=1)
    prefix_changed = False
    for words, deltas in zip(ngrams, arrays):
        words -= np.maximum.accumulate((words - deltas) * prefix_changed)
        prefix_changed = prefix_changed | (deltas != 0)
    is_hashed = ngrams >= first_hash_id
    ngrams[is_hashed] = np.cumsum(hash_deltas)[ngrams[is_hashed] - first_hash_id]
    return [ngrams, *arrays[order:]]


def _lookup_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted ``keys``, or ``len(keys)`` if it is missing."""
    idx = np.searchsorted(keys, queries)
    return (
        np.where(keys.take(idx, mode="clip") == queries, idx, len(keys))
        if len(keys)
        else idx
    )


def _look_up(
    keys: np.ndarray,
    values: np.ndarray,
    queries: np.ndarray,
    default: np.ndarray | float,
) -> np.ndarray:
    if not len(keys):
        return np.full(len(queries), default)
    idx = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[idx] == queries, values[idx], default)


def _group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    sort_idx = np.argsort(shards, kind="stable")
    for start, count in zip(*run_starts_and_lengths(run_start_mask(shards[sort_idx]))):
        yield int(shards[sort_idx[start]]), sort_idx[start : start + count]


def _replicate_to_shards(
    first_shard: np.ndarray, n_shards: np.ndarray
) -> dict[int, np.ndarray]:
    """Return row indices by shard, replicating each row to ``n_shards`` consecutive shards from its ``first_shard``."""
    rows = parent_indices(n_shards)
    return {
        shard: rows[replica_idx]
        for shard, replica_idx in _group_by_shard(concat_ranges(first_shard, n_shards))
    }
