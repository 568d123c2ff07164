import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    empty_documents,
    edge_case_documents,
    load_sample_texts,
)
from tests.support import assert_rows, data_folder
from wildledger.llm import queries
from wildledger.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from wildledger.llm.token_counts import read_cached_counts, count_tokens
from wildledger.llm.tokenizer import Tokenizer

EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\x85\u2003\u0301\x1c\x00.,'1aBéß×Σİ中\U0001f600",
    " ",
    "\n",
    "'s",
    "word",
    "<|endoftext|>",
]


@pytest.mark.parametrize("vocabulary", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_per_word_encoding_matches_reference_tokenizer(spark, vocabulary):
    tokenizer = Tokenizer(spark, vocabulary, splits_at_spaces=True)

    @settings(max_examples=1000, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        actual = tokenizer.encode(pa.array(texts)).to_pylist()
        assert actual == [brute_force.token_ids(vocabulary, text) for text in texts]

    assert_matches_reference()


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    tokenizer = Tokenizer(spark, BYTE_VOCABULARY, splits_at_spaces=True)
    expected = [
        (doc_id, len(text.encode()), len(brute_force.token_ids(BYTE_VOCABULARY, text)))
        for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    assert count_tokens(empty_documents(spark), tokenizer, tmp_path).count() == 0
    assert_rows(count_tokens(edge_case_documents(spark), tokenizer, tmp_path), expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    tokenizer = Tokenizer(spark, BYTE_VOCABULARY)
    count_tokens(
        make_documents(spark, {1: "a b", 2: "A B", 3: "c"}),
        tokenizer,
        tmp_path,
        F.lower,
    )
    assert spark.read.parquet(str(tmp_path)).count() == 2

    # Seed the cache with a fake count to verify that hits are read from the cache.
    fake_entry_df = spark.sql("SELECT unhex(sha2('d', 256)) AS digest, 99L AS n_tokens")
    fake_entry_df.union(fake_entry_df).write.mode("append").parquet(
        f"{tmp_path}/tokenizer={tokenizer.version}"
    )
    counts_df = count_tokens(
        make_documents(spark, {4: "a b", 5: "d", 6: "e f g"}), tokenizer, tmp_path
    )
    assert_rows(counts_df, [(4, 3, 2), (5, 1, 99), (6, 5, 3)])
    assert spark.read.parquet(str(tmp_path)).count() == 5


def test_cache_is_isolated_per_tokenizer(spark, tmp_path):
    text = "Unmistakably different counts: 12345"
    model_name = "piece_bpe_32k.model"
    count_tokens(
        make_documents(spark, {1: text}), Tokenizer(spark, BYTE_VOCABULARY), tmp_path
    )
    sentencepiece_tokenizer = Tokenizer(spark, model_name)
    assert read_cached_counts(spark, sentencepiece_tokenizer, tmp_path).count() == 0
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], model_name)
    )
    counts_df = count_tokens(
        make_documents(spark, {1: text}), sentencepiece_tokenizer, tmp_path
    )
    assert_rows(counts_df, [(1, len(text), len(reference_tokenizer.encode(text)))])


def test_query_matches_reference_tokenizer(spark):
    texts = load_sample_texts()
    counts = {
        doc_id: len(brute_force.token_ids(BYTE_VOCABULARY, text))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), n_tokens, n_tokens > 1024)
        for doc_id, n_tokens in counts.items()
    ]
    assert_rows(queries.token_counts(spark, data_folder("sf0.001")), expected)
