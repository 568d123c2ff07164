import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    empty_documents,
    edge_case_documents,
    make_overlapping_texts,
    load_sample_rows,
    load_sample_texts,
)
from tests.support import assert_rows, data_folder, make_df
from wildledger.llm import queries
from wildledger.llm.quality_rules import (
    binomial_tail,
    certify_cutoffs,
    classify_by_rules,
    compute_text_metrics,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def expected_metrics(texts):
    return [(doc_id, *brute_force.text_metrics(text)) for doc_id, text in texts.items()]


def test_metrics_match_brute_force_without_python_udfs(spark):
    texts = make_overlapping_texts(
        0,
        300,
        ["a", "b#", "C", "<é>", "\U0001f600", "d"],
        [" ", " ", "\n", "\r\n", "\n \n"],
    )
    metrics_df = compute_text_metrics(make_documents(spark, texts))
    assert_rows(metrics_df, expected_metrics(texts), *METRIC_COLUMNS)
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1), (0, 90), (3, 200), (200, 200), (900, 20_000)]
    actual = (
        make_df(spark, "k long, n long", cases)
        .select("*", binomial_tail(F.col("k"), F.col("n"), 0.05))
        .collect()
    )
    for k, n, tail in actual:
        assert tail == pytest.approx(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) / 20**n, rel=1e-9
        )


def test_relaxes_cutoffs_until_certified_and_omits_undersampled_strata(spark):
    # Synthetic metrics: good documents have a uniform symbol ratio up to 0.5, so each cutoff's false rejection rate is known.
    rng = random.Random(0)
    strata = {
        "overlapping": (2000, 20_000, 250),
        None: (2000, 300, 600),
        "tiny": (20, 20, 600),
    }
    rows = [
        (
            stratum,
            is_good,
            (
                rng.randrange(500)
                if is_good
                else rng.randrange(min_bad_symbols, min_bad_symbols + 300)
            ),
        )
        for stratum, (n_good, n_bad, min_bad_symbols) in strata.items()
        for is_good in [True] * n_good + [False] * n_bad
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    labelled_df = make_df(
        spark,
        "doc_id long, stratum string, good boolean, n_symbols long",
        rows_with_ids,
    )
    constants = {"word_chars": 1000, "n_words": 200, "n_lines": 1}
    constants |= dict.fromkeys(["n_capitals", "n_dup_lines", "n_repeat_words"], 0)
    labelled_df = labelled_df.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )
    cutoffs = index_by_id(
        certify_cutoffs(labelled_df, max_false_rejection=0.05, error_probability=0.05),
        "stratum",
    )
    assert set(cutoffs) == {"overlapping", None}
    assert (
        0.475 <= cutoffs["overlapping"]["symbols"] < 0.52
        and 0.5 <= cutoffs[None]["symbols"] < 0.6
    )
    assert all(
        row["p_value"] <= 0.05 / 3 and row["capitals"] is None
        for row in cutoffs.values()
    )


def test_rules_generalize_to_held_out_labels(spark):
    sf_dir = data_folder("sf0.1")
    labels_df = queries.table(spark, sf_dir, "labels").where("doc_id % 4 > 0")
    predictions = index_by_id(
        classify_by_rules(queries.table(spark, sf_dir, "documents"), labels_df)
    )
    held_out = [
        row | predictions[row["doc_id"]]
        for row in load_sample_rows("labels", "sf0.1")
        if not row["doc_id"] % 4
    ]
    bad_retained, good_retained = (
        [
            row["kept"]
            for row in held_out
            if row["quality"] == q and not row["base_failed"]
        ]
        for q in (0, 1)
    )
    assert sum(good_retained) > 0.98 * len(good_retained) and sum(
        bad_retained
    ) < 0.15 * len(bad_retained)


def test_handles_edge_cases(spark):
    labels_df = make_df(
        spark,
        "doc_id long, quality int",
        [(9, 1), (9, 0), (4, None), (None, 1), (6, 1), (6, 1), (10, 0)],
    )
    predictions = classify_by_rules(edge_case_documents(spark), labels_df).toArrow()
    assert_rows(predictions, expected_metrics(EDGE_CASE_TEXTS), *METRIC_COLUMNS)
    rejected_ids = {0, 1, 2, 3, 7, 8, 2**63 - 1}
    assert_rows(
        predictions,
        [(i, i in rejected_ids, i not in rejected_ids) for i in EDGE_CASE_TEXTS],
        "doc_id",
        "base_failed",
        "kept",
    )
    assert classify_by_rules(empty_documents(spark), labels_df.limit(0)).count() == 0


def test_query_matches_brute_force(spark):
    assert_rows(
        queries.rule_verdicts(spark, data_folder("sf0.001")),
        expected_metrics(load_sample_texts()),
        *METRIC_COLUMNS,
    )
