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
    load_sample_rows,
    load_sample_texts,
)
from tests.support import assert_rows, data_folder, make_df
from wildledger.llm import queries
from wildledger.llm.decontamination import AUTOMATON_BYTES, find_contamination


def assert_equals_brute_force(actual, texts, items, window_size):
    assert set(actual) == set(texts)
    for doc_id, row in actual.items():
        hit_positions, item_ids = brute_force.benchmark_hits(
            texts[doc_id], items, window_size
        )
        words = brute_force.normalized_words(texts[doc_id])
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert row["contaminated"] == (
            len(hit_positions) > 0 and 20 * len(hit_positions) >= len(words)
        )
        assert len(row["spans"]) == sum(
            position - 1 not in hit_positions for position in hit_positions
        )
        for span in row["spans"]:
            span_text = texts[doc_id][span["start"] : span["end"]]
            assert (
                brute_force.normalized_words(span_text)
                == words[span["first_word"] : span["end_word"]]
            )
            assert brute_force.normalized_words(
                span_text[0]
            ) and brute_force.normalized_words(span_text[-1])


@pytest.mark.parametrize("automaton_bytes", [AUTOMATON_BYTES, 500])
def test_single_and_multi_pass_match_brute_force(spark, automaton_bytes):
    tokens = ["a", "A", "ab", "b", "é", "É", "1", "\U0001f600"]
    separators = [" ", ", ", "-", "\n", "_"]
    texts = make_overlapping_texts(1, 200, tokens, separators)
    items = [*make_overlapping_texts(2, 12, tokens, separators).items(), (900, "b b 1")]
    benchmark_df = make_df(spark, "item_id long, text string", items)
    actual_df = find_contamination(
        make_documents(spark, texts),
        benchmark_df,
        window=4,
        automaton_bytes=automaton_bytes,
    )
    assert_equals_brute_force(index_by_id(actual_df), texts, items, 4)


def test_questions_and_answers_are_separate_patterns(spark):
    # Synthetic benchmark item.
    benchmark_df = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q1", "Où est Rome?", "In Italy.")],
    )
    docs = make_documents(spark, {1: "Voilà: OÙ est rome; où EST (Rome) … in  italy!"})
    (actual,) = find_contamination(docs, benchmark_df, ["question", "answer"]).collect()
    assert (actual.item_ids, [(span.start, span.end) for span in actual.spans]) == (
        ["q1"],
        [(20, 32), (36, 45)],
    )


def test_handles_edge_cases(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "one"),
        (4, random_text(1, 20)),
        (4, random_text(1, 20)),
        (10, "Again, again"),
    ]
    benchmark_df = make_df(spark, "item_id long, text string, doc_id string", items)
    assert_equals_brute_force(
        index_by_id(find_contamination(edge_case_documents(spark), benchmark_df)),
        EDGE_CASE_TEXTS,
        items,
        13,
    )
    assert_equals_brute_force(
        index_by_id(
            find_contamination(edge_case_documents(spark), benchmark_df.limit(0))
        ),
        EDGE_CASE_TEXTS,
        [],
        13,
    )
    assert find_contamination(empty_documents(spark), benchmark_df).count() == 0


def test_query_matches_brute_force(spark):
    items = [(row["item_id"], row["text"]) for row in load_sample_rows("benchmark")]
    expected = []
    for doc_id, text in load_sample_texts().items():
        (hit_positions, item_ids), n_words = brute_force.benchmark_hits(
            text, items, 13
        ), len(brute_force.normalized_words(text))
        digest = brute_force.sha256(",".join(sorted(map(str, item_ids))))
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions) and 20 * len(hit_positions) >= n_words,
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_overlap(spark, data_folder("sf0.001")), expected)
