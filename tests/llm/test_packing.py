import math
import random
import struct
import zlib
from collections import defaultdict

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    empty_documents,
    edge_case_documents,
    load_sample_texts,
)
from tests.support import assert_rows, row_multiset, data_folder, make_df
from wildledger.llm import queries
from wildledger.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from wildledger.llm.queries import WORD_VOCABULARY
from wildledger.llm.tokenizer import Tokenizer


def make_pieces_df(spark, lengths):
    return make_df(
        spark,
        "doc_id long, piece int, length long",
        [(i, 0, length) for i, length in enumerate(lengths)],
    )


def loads(packed, capacity):
    """Assert that no sequence has gaps, overlaps or overflow, and return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        row_multiset(packed, "sequence_id", "offset", "length").elements()
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


def test_assigns_piece_to_best_fit_bin(spark):
    # First-fit would put the last piece in the same bin as the length-7 piece.
    assert loads(pack_pieces(make_pieces_df(spark, [7, 4, 4, 2]), 10), 10) == [7, 10]


def test_merges_underfull_bins_hierarchically_regardless_of_partitioning(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 30) for _ in range(240)]
    packed, packed_multi_partition = (
        pack_pieces(
            make_pieces_df(spark, lengths).repartition(n_partitions),
            1000,
            shard_items=16,
            fan_in=4,
        ).toArrow()
        for n_partitions in (1, 7)
    )
    assert_rows(packed, enumerate(lengths), "doc_id", "length")
    assert len(loads(packed, 1000)) <= math.ceil(sum(lengths) / 1000) + 1
    assert row_multiset(packed) == row_multiset(packed_multi_partition)


def test_preserves_unmergeable_bins(spark):
    assert (
        loads(
            pack_pieces(make_pieces_df(spark, [6] * 200), 10, shard_items=32, fan_in=8),
            10,
        )
        == [6] * 200
    )


def test_edge_cases_round_trip_through_packing(spark):
    tokenizer = Tokenizer(spark, WORD_VOCABULARY, splits_at_spaces=True)
    packed = pack_pieces(
        chunk_documents(edge_case_documents(spark), tokenizer, end_id=1, capacity=301),
        301,
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed).collect():
        assert len(sequence.ids) <= 301
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.piece] = sequence.ids[
                piece.offset : piece.offset + piece.length
            ]
    reassembled = {
        doc_id: [token for piece in sorted(pieces) for token in pieces[piece]]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert reassembled == {
        doc_id: [*brute_force.token_ids(WORD_VOCABULARY, text), 1]
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert list(map(len, pieces_by_doc[7].values())) == [301]
    assert (
        pack_pieces(
            chunk_documents(empty_documents(spark), tokenizer, 1, 301), 301
        ).count()
        == 0
    )


def test_query_matches_reference_chunks_and_packs_near_optimally(spark):
    expected = []
    for doc_id, text in load_sample_texts("sf0.01").items():
        ids = [*brute_force.token_ids(WORD_VOCABULARY, text), 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    packed = queries.packed_pieces(spark, data_folder("sf0.01")).toArrow()
    assert_rows(packed, expected, "doc_id", "piece", "start", "length", "ids_crc32")
    sequence_lengths = loads(packed, 4096)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1
