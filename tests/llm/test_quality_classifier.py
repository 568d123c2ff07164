import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    empty_documents,
    edge_case_documents,
    random_text,
    load_sample_rows,
)
from tests.support import data_folder, make_df
from wildledger.llm import kneser_ney, queries
from wildledger.llm.compression import IntegerCodec
from wildledger.llm.quality_classifier import (
    classify_by_perplexity,
    compute_language_cutoffs,
)


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order):
        self.known = {word for text in texts for word in brute_force.split_words(text)}
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            estimable = all(n[k] for k in (1, 2, 3, 4))
            estimates = [
                (
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    if estimable
                    else 0
                )
                for k in (1, 2, 3)
            ]
            self.discounts[length] = (
                [0, *estimates] if min(estimates) > 0 else kneser_ney.FALLBACK_DISCOUNTS
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        words = [
            word if word in self.known else " unknown"
            for word in brute_force.split_words(text)
        ]
        return (
            brute_force.sliding_windows(
                (*[" edge"] * (self.order - 1), *words, " edge"), self.order
            )
            if words
            else []
        )

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.known) + 2)
        )
        if not (next_word_counts := self.followers[ngram[:-1]]):
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_word_counts.get(ngram[-1], 0)
        discount_mass = sum(
            discounts[min(word_count, 3)] for word_count in next_word_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def perplexity(self, text):
        word_class_sizes = {" unknown": kneser_ney.UNKNOWN_WORDS}
        return math.exp(
            -np.mean(
                [
                    math.log(self.probability(g) / word_class_sizes.get(g[-1], 1))
                    for g in self.grams(text)
                ]
            )
        )


def zipf_texts(seed: int, n_texts: int) -> dict[int, str]:
    rng = random.Random(seed)
    word_lists = [
        [f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(80))]
        for _ in range(n_texts)
    ]
    return {rng.getrandbits(64) - 2**63: " ".join(words) for words in word_lists}


@pytest.mark.parametrize(
    "order, size, words_per_shard", [(3, 2**15, 10**6), (3, 60, 300), (4, 200, 700)]
)
def test_sharded_model_matches_reference(spark, order, size, words_per_shard):
    train_texts = zipf_texts(0, 150)
    eval_texts = zipf_texts(1, 60) | zipf_texts(0, 10)
    reference = ReferenceKneserNey(train_texts.values(), order)
    context = ("w1",) * (order - 1)
    total_prob = sum(
        reference.probability((*context, word))
        for word in [*reference.known, " unknown", " edge"]
    )
    assert total_prob == pytest.approx(1)
    model = kneser_ney.train(
        make_documents(spark, train_texts), order, size, words_per_shard
    )
    scores_df = model.score(
        make_documents(spark, eval_texts).repartition(5), bytes_per_replica=400
    )
    actual = {
        doc_id: row["perplexity"] for doc_id, row in index_by_id(scores_df).items()
    }
    assert actual == pytest.approx(
        {
            doc_id: reference.perplexity(text)
            for doc_id, text in eval_texts.items()
            if text
        },
        2e-4,
    )


@pytest.mark.parametrize("settings", [{}, {"order": 5, "short_codes": 0}])
def test_preserves_all_word_counts_in_large_vocabulary(spark, settings):
    train_texts = {
        doc_id: " ".join(f"w{doc_id}.{i}" for i in range(10)) for doc_id in range(7000)
    }
    eval_texts = {
        0: train_texts[0],
        1: train_texts[999],
        2: train_texts[999].replace("w", "x"),
    }
    scores_df = kneser_ney.train(make_documents(spark, train_texts), **settings).score(
        make_documents(spark, eval_texts)
    )
    actual = {
        doc_id: row["perplexity"] for doc_id, row in index_by_id(scores_df).items()
    }
    assert actual[0] == actual[1] < actual[2] / 1000
    reference = ReferenceKneserNey(train_texts.values(), settings.get("order", 3))
    assert actual == pytest.approx(
        {doc_id: reference.perplexity(text) for doc_id, text in eval_texts.items()},
        2e-4,
    )


def test_cutoff_uses_higher_quantile_and_falls_back_when_trusted_text_is_scarce(spark):
    rows = [("en", float(value), value <= 10) for value in range(1, 101)]
    rows += [("fr", float(value), True) for value in range(1, 101)] + [
        (None, 2.0, True),
        (None, None, False),
    ]
    rows = [(*row, text_hash) for text_hash, row in enumerate(rows)]
    scores_df = make_df(
        spark, "lang string, perplexity double, trusted boolean, text_hash long", rows
    )
    assert dict(
        compute_language_cutoffs(scores_df, 0.5, 0.75).collect()
    ) == pytest.approx({"en": 50, "fr": 75, None: 73}, 1e-3)


def test_heavily_duplicated_low_quality_text_does_not_raise_cutoff(spark):
    good_texts = {
        doc_id: random_text(doc_id, 40, vocabulary=20) for doc_id in range(95)
    }
    # Synthetic low-quality text. Duplicates make up a third of the corpus.
    bad_texts = {
        doc_id: f"{random_text(doc_id, 5, vocabulary=20)} zq{doc_id} xv{doc_id}"
        for doc_id in range(95, 100)
    }
    bad_texts |= dict.fromkeys(range(100, 150), "qqz xxv zzk")
    trusted_df = make_df(spark, "doc_id long", [(doc_id,) for doc_id in good_texts])
    predictions = index_by_id(
        classify_by_perplexity(
            make_documents(spark, good_texts | bad_texts), trusted_df
        )
    )
    assert {doc_id for doc_id, row in predictions.items() if row["kept"]} == set(
        good_texts
    )


def test_classifier_generalizes_to_held_out_labels(spark):
    sf_dir = data_folder("sf0.1")
    trusted_df = queries.trusted_ids(spark, sf_dir).filter("doc_id % 2 = 0")
    predictions = index_by_id(
        classify_by_perplexity(queries.table(spark, sf_dir, "documents"), trusted_df)
    )
    held_out = [
        label for label in load_sample_rows("labels", "sf0.1") if label["doc_id"] % 2
    ]
    retention_rates = [
        np.mean(
            [
                predictions[row["doc_id"]]["kept"]
                for row in held_out
                if row["quality"] == quality
            ]
        )
        for quality in (0, 1)
    ]
    assert retention_rates[0] < 0.35 and retention_rates[1] > 0.99


def test_handles_edge_cases(spark):
    trusted_df = make_df(
        spark,
        "doc_id long",
        [(doc_id,) for doc_id in [*EDGE_CASE_TEXTS, 9, None, 77] if doc_id != 8],
    )
    predictions = index_by_id(
        classify_by_perplexity(edge_case_documents(spark), trusted_df)
    )
    assert {doc_id: row["n_words"] for doc_id, row in predictions.items()} == {
        doc_id: len(brute_force.split_words(text))
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert [
        (predictions[doc_id]["perplexity"], predictions[doc_id]["kept"])
        for doc_id in (0, 1, 2)
    ] == [(None, False)] * 3
    assert predictions[4] | {"doc_id": -(2**63)} == predictions[-(2**63)]
    assert (
        predictions[9]["lang"] is None
        and predictions[9]["cutoff"]
        and predictions[9]["kept"]
    )


def test_keeps_all_documents_with_words_when_trusted_set_is_empty(spark):
    empty_trusted_df = make_df(spark, "doc_id long", [])
    predictions = index_by_id(
        classify_by_perplexity(
            make_documents(spark, {1: "a b", 2: "#", 3: ""}), empty_trusted_df
        )
    )
    assert {doc_id: row["kept"] for doc_id, row in predictions.items()} == {
        1: True,
        2: True,
        3: False,
    }
    assert classify_by_perplexity(empty_documents(spark), empty_trusted_df).count() == 0


def test_integer_codec_round_trips():
    arrays = [[], [0, 0], [255, 256, 1], [-(2**63), 2**63 - 1, -1], list(range(70_000))]
    codec = IntegerCodec()
    assert [
        array.tolist() for array in codec.unpack(codec.pack(*map(np.int64, arrays)))
    ] == arrays
