import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    empty_documents,
    edge_case_documents,
    make_overlapping_texts,
    random_text,
    load_sample_texts,
)
from tests.support import assert_rows, data_folder
from wildledger.llm import queries
from wildledger.llm.passages import ShardingConfig
from wildledger.llm.substring_dedup import find_copied_text, remove_copied_text


def assert_equals_brute_force(rows_by_id, texts, size):
    retained_words = {
        doc_id: brute_force.split_words(row["text"])
        for doc_id, row in rows_by_id.items()
    }
    assert retained_words == brute_force.deduplicate_words(texts, size)
    for doc_id, row in rows_by_id.items():
        doc_words = brute_force.split_words(texts[doc_id])
        assert (
            row["n_words"]
            == len(doc_words)
            == row["n_removed"] + len(brute_force.split_words(row["text"]))
        )
        for span in row["spans"]:
            source_words = brute_force.split_words(texts[span["source_doc_id"]])[
                span["source_word"] :
            ]
            assert (
                span["source_doc_id"] < doc_id
                and source_words[:size] == doc_words[span["first_word"] :][:size]
            )


@pytest.mark.parametrize(
    "size, sharding",
    [
        (1, ShardingConfig()),
        (4, ShardingConfig(block_bytes=3000)),
        (9, ShardingConfig(3000, crowded_above=2)),
        (14, ShardingConfig()),
    ],
)
def test_matches_brute_force_on_overlapping_texts(spark, size, sharding):
    texts = make_overlapping_texts(
        size,
        400,
        ["a", "b", "A", "longer-than-eight-bytes", "é"],
        [" ", " ", "\n", " \t"],
    )
    assert_equals_brute_force(
        index_by_id(find_copied_text(make_documents(spark, texts), size, sharding)),
        texts,
        size,
    )


def test_finds_window_spanning_greedy_factor_boundary(spark):
    lines = [random_text(seed, 52).split() for seed in range(30)]
    segments = [
        line[word_slice]
        for line in lines
        for word_slice in (slice(50), slice(2, 52), slice(52))
    ]
    rows_by_id = index_by_id(
        find_copied_text(
            make_documents(spark, dict(enumerate(map(" ".join, segments))))
        )
    )
    assert [rows_by_id[doc_id]["n_removed"] for doc_id in range(90)] == [0, 0, 52] * 30


def test_handles_edge_cases_and_empty_input(spark):
    assert_equals_brute_force(
        index_by_id(find_copied_text(edge_case_documents(spark))), EDGE_CASE_TEXTS, 50
    )
    assert find_copied_text(empty_documents(spark)).count() == 0


def test_removal_preserves_schema_and_non_duplicate_texts(spark):
    deduplicated = remove_copied_text(edge_case_documents(spark))
    assert deduplicated.dtypes == edge_case_documents(spark).dtypes
    deduplicated = index_by_id(deduplicated)
    assert set(EDGE_CASE_TEXTS) - set(deduplicated) == {4, 2**63 - 1}
    assert [deduplicated[doc_id]["text"] for doc_id in (0, 1, 2, 7)] == [
        None,
        "",
        EDGE_CASE_TEXTS[2],
        EDGE_CASE_TEXTS[7],
    ]
    assert (
        deduplicated[6]["text"],
        deduplicated[6]["block"],
        deduplicated[6]["row"],
    ) == (random_text(2, 30_000) + "\n", "a", "c")


def test_query_matches_brute_force_and_shuffles_texts_once(spark):
    texts = load_sample_texts("sf0.01")
    word_counts = {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(retained_words),
            brute_force.sha256(" ".join(retained_words)),
        )
        for doc_id, retained_words in brute_force.deduplicate_words(texts, 50).items()
    ]
    result_df = queries.copied_words(spark, data_folder("sf0.01"))
    assert_rows(result_df, expected)
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1 and final_plan.count("ReusedExchange") == 2
    assert "ENSURE_REQUIREMENTS" not in final_plan
