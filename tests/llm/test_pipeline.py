import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    empty_documents,
    edge_case_documents,
    random_text,
    load_sample_rows,
)
from tests.support import data_folder, make_df
from wildledger.llm import queries
from wildledger.session import materialise


def test_each_stage_processes_previous_stage_output(spark, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            stage_inputs.append(
                {doc_id: row["text"] for doc_id, row in index_by_id(docs).items()}
            )
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces_df = corpus_pipeline.run(spark, data_folder("sf0.01"))
    raw, quality_filtered, near_deduped, substring_deduped, decontaminated = (
        stage_inputs
    )

    good_retained = [
        row["doc_id"] in quality_filtered
        for row in load_sample_rows("labels", "sf0.01")
        if row["quality"]
    ]
    assert quality_filtered.items() < raw.items() and sum(good_retained) > 0.98 * len(
        good_retained
    )
    component_ids = brute_force.connected_components(
        {
            doc_id: brute_force.fingerprint(text)
            for doc_id, text in quality_filtered.items()
        },
        4,
    )
    assert (
        near_deduped
        == {doc_id: quality_filtered[doc_id] for doc_id in component_ids.values()}
        != quality_filtered
    )
    expected_words = {
        doc_id: words
        for doc_id, words in brute_force.deduplicate_words(near_deduped, 50).items()
        if words
    }
    assert {
        doc_id: brute_force.split_words(text)
        for doc_id, text in substring_deduped.items()
    } == expected_words and substring_deduped != near_deduped
    items = [
        (row["item_id"], row["text"]) for row in load_sample_rows("benchmark", "sf0.01")
    ]
    hit_counts = {
        doc_id: len(brute_force.benchmark_hits(text, items, 13)[0])
        for doc_id, text in substring_deduped.items()
    }
    expected_decontaminated = {
        i: text
        for i, text in substring_deduped.items()
        if 20 * hit_counts[i] < max(1, len(brute_force.normalized_words(text)))
    }
    assert decontaminated == expected_decontaminated != substring_deduped
    expected_lengths = {
        doc_id: len(brute_force.token_ids(queries.WORD_VOCABULARY, text)) + 1
        for doc_id, text in decontaminated.items()
    }
    assert dict(pieces_df.groupBy("doc_id").sum("length").collect()) == expected_lengths


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    labels = [(doc_id, 1, None) for doc_id in EDGE_CASE_TEXTS] + [(None, None, None)]
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    items = [(1, random_text(3, 20)), (None, None)]
    make_df(spark, "item_id long, text string", items).write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    return str(tables_dir)


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_classifier", {0, 1, 2}),
        ("simhash_near_dedup", {1, 2, 4, 2**63 - 1}),
        ("substring_dedup", {4, 2**63 - 1}),
        ("benchmark_decontamination", {9}),
        ("best_fit_packing", set()),
    ],
)
def test_stages_handle_edge_cases_and_empty_input(spark, side_tables, name, dropped):
    stage = dict(corpus_pipeline.STAGES)[name]
    result = materialise(stage(spark, edge_case_documents(spark), side_tables))
    if name == "best_fit_packing":
        result = result.filter("piece = 0")
    else:
        assert result.dtypes == edge_case_documents(spark).dtypes
        assert (
            index_by_id(result)[10]["text"] == EDGE_CASE_TEXTS[10]
            and index_by_id(result)[10]["kept"] == "f"
        )
    assert set(index_by_id(result)) == set(EDGE_CASE_TEXTS) - dropped
    assert stage(spark, empty_documents(spark), side_tables).count() == 0
