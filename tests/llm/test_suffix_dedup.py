import re
from collections import defaultdict

import pyarrow as pa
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
from wildledger.llm import queries, suffix_dedup
from wildledger.llm.passages import PassageIndex, ShardingConfig
from wildledger.llm.suffix_dedup import (
    lcp_intervals,
    remove_repeats,
    find_repeat_groups,
)
from wildledger.llm.texts import ByteBatch

CASES = [
    (1, ShardingConfig()),
    (6, ShardingConfig(block_bytes=3000)),
    (11, ShardingConfig(3000, crowded_above=2)),
    (20, ShardingConfig()),
]


def assert_equals_brute_force(result_df, texts, size):
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            len(texts[doc_id].encode()) - len(retained_bytes),
            list(map(list, spans)),
            retained_bytes,
        )
        for doc_id, (spans, retained_bytes) in brute_force.deduplicate_bytes(
            texts, size
        ).items()
    ]
    assert_rows(result_df, expected)


def maximal_repeat_rows(texts, size):
    rows = []
    candidates = [
        (doc_id, offset)
        for doc_id in sorted(texts)
        for offset in range(len(texts[doc_id]))
    ]
    while candidates:
        occurrences_by_substring = defaultdict(list)
        for doc_id, offset in candidates:
            occurrences_by_substring[texts[doc_id][offset : offset + size]].append(
                (doc_id, offset)
            )
        repeats = [
            group
            for substring, group in occurrences_by_substring.items()
            if len(substring) == size and len(group) > 1
        ]
        for group in repeats:
            adjacent_chars = [
                {
                    texts[doc_id][offset + delta : offset + delta + 1]
                    for doc_id, offset in group
                }
                for delta in (-1, size)
            ]
            if all(len(chars) > 1 or "" in chars for chars in adjacent_chars):
                rows += [
                    (*group[0], size, len(group), *occurrence) for occurrence in group
                ]
        candidates, size = [
            occurrence for group in repeats for occurrence in group
        ], size + 1
    return rows


def test_lcp_intervals_of_banana():
    # Sorted suffixes: a, ana, anana, banana, na, nana
    assert list(lcp_intervals([0, 1, 3, 0, 0, 2])) == [(3, 1, 3), (1, 0, 3), (2, 4, 6)]


@pytest.mark.parametrize("size, sharding", CASES)
def test_matches_brute_force_on_overlapping_texts(spark, size, sharding):
    texts = make_overlapping_texts(size, 400, ["a", "b", "\0", "é"], [""])
    assert_equals_brute_force(
        remove_repeats(make_documents(spark, texts), size, sharding), texts, size
    )


@pytest.mark.parametrize("size, sharding", CASES[1:])
def test_groups_are_maximal_list_all_occurrences_and_match_removed_spans(
    spark, size, sharding
):
    texts = make_overlapping_texts(size, 80, ["a", "b", "c"], [""])
    groups = defaultdict(list)
    duplicate_positions = defaultdict(set)
    for row in find_repeat_groups(
        make_documents(spark, texts), size, sharding
    ).collect():
        groups[row.first_doc_id, row.first_start, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    for (doc_id, start, length, n_occurrences), occurrences in groups.items():
        repeat = texts[doc_id][start : start + length]
        overlap_pattern = re.compile(f"(?={repeat})")
        expected_occurrences = [
            (other_id, match.start())
            for other_id in sorted(texts)
            for match in overlap_pattern.finditer(texts[other_id])
        ]
        assert sorted(occurrences) == expected_occurrences and expected_occurrences[
            0
        ] == (doc_id, start)
        assert length >= size and n_occurrences == len(occurrences) > 1
        for delta in (-1, length):
            adjacent_chars = [
                texts[other_id][offset + delta : offset + delta + 1]
                for other_id, offset in occurrences
            ]
            assert len(set(adjacent_chars)) > 1 or "" in adjacent_chars
        for other_id, offset in expected_occurrences[1:]:
            duplicate_positions[other_id].update(range(offset, offset + length))
    for doc_id, (spans, _) in brute_force.deduplicate_bytes(texts, size).items():
        assert duplicate_positions[doc_id] == {
            position for span in spans for position in range(*span)
        }


def test_long_repeat_is_not_split_by_nested_repeat(spark):
    prefix, middle, suffix = (random_text(seed, 500) for seed in range(3))
    full_text = f"{prefix}({middle}){suffix}"
    groups_df = find_repeat_groups(
        make_documents(spark, {3: f"x{full_text}x", 1: full_text, 2: middle})
    )
    offset = len(prefix) + 1
    expected = [
        (1, 0, len(full_text), 2, *occurrence) for occurrence in [(1, 0), (3, 1)]
    ]
    assert_rows(
        groups_df,
        expected
        + [
            (1, offset, len(middle), 3, *occurrence)
            for occurrence in [(1, offset), (2, 0), (3, offset + 1)]
        ],
    )


def test_long_repeat_is_reported_when_covered_by_shorter_repeats(spark):
    a, b, c = (f"{seed}{random_text(seed, 100)}{seed}" for seed in range(3))
    texts = {1: a + b + c, 2: a + b + c, 3: a + b, 4: b + c, 5: "z" * 400}
    expected = maximal_repeat_rows(texts, 100)
    assert (1, 0, len(texts[1]), 2, 2, 0) in expected
    assert_rows(find_repeat_groups(make_documents(spark, texts)), expected)


@pytest.mark.parametrize("size, sharding", CASES[1:3])
def test_finds_all_maximal_repeats(spark, monkeypatch, size, sharding):
    # Lower the limit so that larger groups require multiple passes.
    monkeypatch.setattr(suffix_dedup, "_BRANCH_BYTES", 200)
    texts = make_overlapping_texts(size, 80, ["a", "b", "\0"], [""])
    assert_rows(
        find_repeat_groups(make_documents(spark, texts), size, sharding),
        maximal_repeat_rows(texts, size),
    )


def test_removes_self_overlapping_repeats(spark):
    rows_by_id = index_by_id(
        remove_repeats(make_documents(spark, {1: "a" * 100, 2: "b" * 101}))
    )
    assert (rows_by_id[1]["kept"], rows_by_id[2]["kept"]) == (b"a" * 100, b"b")


def test_line_shared_by_all_documents_does_not_skew_shards():
    shared_line = random_text(9000, 15)
    index = PassageIndex(ByteBatch, 100, ShardingConfig(crowded_above=200))
    texts = [
        f"{random_text(seed, 20)}{shared_line}{random_text(seed + 2000, 20)}"
        for seed in range(2000)
    ]
    block = pa.table({"doc_id": range(2000), "text": texts, "block": [0] * 2000})
    anchor_messages = pa.table(index.census(64, block), ["shard", "sender", "parcel"])
    anchor_decisions = [
        index.judge_anchors(anchor_messages.slice(row_index, 1))[1]
        for row_index in range(len(anchor_messages))
    ]
    requests = index.send_passages(
        64, block, pa.table({"parcel": pa.concat_arrays(anchor_decisions)})
    )[3]
    for payloads in (anchor_messages["parcel"], requests):
        payload_sizes = list(map(len, payloads.to_pylist()))
        assert max(payload_sizes) < 2 * sum(payload_sizes) / 64


def test_handles_edge_cases_and_empty_input(spark):
    assert_equals_brute_force(
        remove_repeats(edge_case_documents(spark)), EDGE_CASE_TEXTS, 100
    )
    assert (
        remove_repeats(empty_documents(spark)).count()
        == find_repeat_groups(empty_documents(spark)).count()
        == 0
    )


def test_query_matches_brute_force(spark):
    texts = load_sample_texts()
    expected = [
        (
            doc_id,
            n_bytes := len(texts[doc_id].encode()),
            n_bytes - len(retained_bytes),
            len(spans),
            brute_force.sha256(retained_bytes),
        )
        for doc_id, (spans, retained_bytes) in brute_force.deduplicate_bytes(
            texts, 100
        ).items()
    ]
    assert_rows(queries.repeated_bytes(spark, data_folder("sf0.001")), expected)
