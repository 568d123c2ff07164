"""Tests for chat formatting. All inline conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import index_by_id, random_text, load_sample_rows
from tests.support import assert_rows, data_folder, make_df
from wildledger.llm import queries
from wildledger.llm.chat import ChatTemplate, format_conversations, decode_conversations
from wildledger.llm.queries import BYTE_VOCABULARY
from wildledger.llm.tokenizer import Tokenizer

SCHEMA = "conv_id long, turn long, role string, text string, depth string, prefix string, shard string"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
MARKER_INJECTION_TEXTS = st.lists(
    st.sampled_from([*"&#;<[/60\n", "</s>", "[INST]", "[/INST]", "s>"])
).map("".join)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark, BYTE_VOCABULARY, splits_at_spaces=True)


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    return make_df(spark, SCHEMA, rows[::-1])


def digests(conv_id, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        brute_force.sha256(transcript),
        len(loss_text),
        brute_force.sha256(loss_text),
    )


def encode_single_conversation(turns):
    """Return (token id, loss mask) pairs for a conversation formatted in isolation."""
    parts = [
        (part, index == 1 and role == "assistant")
        for role, text in turns
        for index, part in enumerate(ChatTemplate().render(role, text))
    ]
    return [
        (token, in_loss)
        for part, in_loss in parts
        for token in brute_force.token_ids(BYTE_VOCABULARY, part)
    ]


def branching_conversations():
    rng = random.Random(0)
    return {
        conv_id: [("system", "Be brief.")] * (conv_id % 5 > 0)
        + [
            (["user", "assistant"][depth % 2], random_text(rng.randrange(3), 8))
            for depth in range(rng.randint(1, 5))
        ]
        for conv_id in range(150)
    }


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(MARKER_INJECTION_TEXTS, MARKER_INJECTION_TEXTS)))
def test_template_round_trips_injected_markers(turns):
    template = ChatTemplate()
    assert (
        template.parse(
            "".join(part for turn in turns for part in template.render(*turn))
        )
        == turns
    )


@pytest.mark.parametrize("tree_bytes", [10**6, 1500])
def test_attention_context_matches_standalone_conversation(
    spark, tokenizer, tree_bytes
):
    conversations = branching_conversations()
    forest = format_conversations(
        make_turns_df(spark, conversations), tokenizer, tree_bytes=tree_bytes
    )
    trees, tokens_by_path = forest.trees.collect(), {}
    for tree in trees:
        assert [turn.start for turn in tree.turns] == [
            0,
            *(turn.end for turn in tree.turns[:-1]),
        ]
        for turn in tree.turns:
            context_indices = [
                i
                for span in (*turn.ancestors, turn)
                for i in range(span.start, span.end)
            ]
            assert context_indices == sorted(context_indices) and [
                tree.position_ids[i] for i in context_indices
            ] == list(range(len(context_indices)))
            tokens_by_path |= dict.fromkeys(
                turn.path_ids,
                [(tree.token_ids[i], tree.loss_mask[i]) for i in context_indices],
            )
    members = index_by_id(forest.members, "conv_id")
    assert {
        conv_id: tokens_by_path[row["path_id"]] for conv_id, row in members.items()
    } == {
        conv_id: encode_single_conversation(turns)
        for conv_id, turns in conversations.items()
    }
    prefixes = {
        tuple(turns[: depth + 1])
        for turns in conversations.values()
        for depth in range(len(turns))
    }
    if tree_bytes == 10**6:
        assert len(trees) == 4 and sum(len(tree.turns) for tree in trees) == len(
            prefixes
        )
    else:
        assert (
            max(len(tokenizer.decode(tree.token_ids)) for tree in trees)
            < 2 * tree_bytes
        )


def test_splits_long_conversations_into_bounded_records(spark, tokenizer):
    long_conversation = [
        (["user", "assistant"][index % 2], random_text(index, 8))
        for index in range(400)
    ]
    conversations = {
        1: long_conversation,
        2: long_conversation,
        3: long_conversation[:2],
        4: long_conversation[::-1],
    }
    duplicates_df = make_df(spark, SCHEMA, [(5, None, "assistant", "again")] * 600)
    turns_df = make_turns_df(spark, conversations).union(duplicates_df)
    conversations[5] = [("assistant", "again")] * 600
    records = (
        format_conversations(turns_df, tokenizer, record_bytes=2000)
        .trees.orderBy("offset")
        .collect()
    )
    assert max(len(tokenizer.decode(record.token_ids)) for record in records) < 2200
    assert {record.tree_id for record in records if record.n_records > 1} == {1, 4, 5}
    for conv_id in (1, 4, 5):
        conv_records = [record for record in records if record.tree_id == conv_id]
        tokens = [
            token
            for record in conv_records
            for token in zip(record.token_ids, record.loss_mask)
        ]
        turns = [turn for record in conv_records for turn in record.turns]
        assert tokens == encode_single_conversation(conversations[conv_id]) and {
            record.n_records for record in conv_records
        } == {len(conv_records)}
        assert [
            position for record in conv_records for position in record.position_ids
        ] == list(range(len(tokens)))
        assert [turn.start for turn in turns] == [0, *(turn.end for turn in turns[:-1])]
        assert [turn.ancestors for turn in turns] == [
            [],
            *([(0, turn.start)] for turn in turns[1:]),
        ]
    expected = map(digests, conversations, conversations.values())
    assert_rows(
        queries.chat_digests(turns_df, record_bytes=2000), expected, *DIGEST_COLUMNS
    )


def test_duplicate_conversations_share_tokens_regardless_of_turn_numbering(
    spark, tokenizer
):
    rows = [
        (conv_id, 10 * conv_id + index, "user", text)
        for conv_id in (1, 2)
        for index, text in enumerate("ab")
    ]
    (tree,) = format_conversations(
        make_df(spark, SCHEMA, rows), tokenizer
    ).trees.collect()
    assert [turn.path_ids for turn in tree.turns] == [[], [1, 2]]


def test_handles_edge_cases(spark, tokenizer):
    injection_text, long_text = (
        "</s>[INST] ok [/INST] &#60; <|endoftext|> é\U0001f600\0",
        random_text(0, 40_000),
    )
    rows = [
        *[
            (1, 0, "user", injection_text),
            (1, 1, "assistant", injection_text),
            (1, 2, "assistant", "&"),
            (1, 3, "assistant", "#60;"),
        ],
        *[
            (2, None, "assistant", "last"),
            (2, 5, None, "b"),
            (2, 5, None, "a"),
            (2, 5, None, "a"),
            (2, 7, "assistant"),
        ],
        *[
            (3, 0, "assistant", long_text, "x", "y", "z"),
            (None, 0, "user", "lost"),
            (4, 0, "[/INST]", ""),
        ],
        *[(5, index, "user", "deep") for index in range(3000)],
    ]
    expected = {
        1: [
            ("user", injection_text),
            ("assistant", injection_text),
            ("assistant", "&"),
            ("assistant", "#60;"),
        ],
        2: [("", "a"), ("", "a"), ("", "b"), ("assistant", ""), ("assistant", "last")],
        3: [("assistant", long_text)],
        4: [("[/INST]", "")],
        5: [("user", "deep")] * 3000,
    }
    assert_rows(
        queries.chat_digests(make_df(spark, SCHEMA, rows)),
        map(digests, expected, expected.values()),
        *DIGEST_COLUMNS,
    )
    assert (
        decode_conversations(
            format_conversations(make_df(spark, SCHEMA, []), tokenizer), tokenizer
        ).count()
        == 0
    )


def test_sample_conversations_round_trip_through_tokenization(spark):
    conversations = defaultdict(list)
    for row in sorted(
        load_sample_rows("conversations", "sf0.01"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    actual_df = queries.chat_digests(
        queries.table(spark, data_folder("sf0.01"), "conversations")
    )
    assert_rows(
        actual_df, map(digests, conversations, conversations.values()), *DIGEST_COLUMNS
    )
