"""Pack documents into training sequences using hierarchical best-fit bin packing.

Document chunks are hash-partitioned into shards of bounded size, and each shard is packed with best-fit
decreasing. Nearly full bins are final. Underfull bins are promoted up a tree of shards as single items and
packed again at each level. Packing shuffles only lengths, never tokens.
"""

import math
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.llm.arrays import counts_to_offsets, parent_indices, concat_ranges
from wildledger.llm.corpus import select_texts
from wildledger.llm.tasks import map_batches, map_shards
from wildledger.llm.tokenizer import Tokenizer
from wildledger.session import materialise, repartition_small_scan


def chunk_documents(
    documents_df: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``piece`` (0-based chunk index), ``start`` in its document, ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers) and, with ``keep_ids``, the ``ids``. A null or empty
    text yields one chunk containing only ``end_id``. Missing and duplicate document ids are handled as in ``corpus``.
    """

    def chunk_batch(batch):
        encoded = tokenizer.encode(batch["text"])
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        ).astype("<i4", copy=False)
        doc_lengths = encoded.value_lengths().to_numpy() + 1
        n_chunks = -(-doc_lengths // capacity)
        doc_idx = parent_indices(n_chunks)
        chunk_idx = concat_ranges(0, n_chunks)
        lengths = np.minimum(doc_lengths[doc_idx] - chunk_idx * capacity, capacity)
        offsets = counts_to_offsets(lengths)
        checksums = [
            zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        columns = [
            batch["doc_id"].take(doc_idx),
            chunk_idx,
            chunk_idx * capacity,
            lengths,
            checksums,
        ]
        return (
            [*columns, pa.ListArray.from_arrays(offsets, ids)] if keep_ids else columns
        )

    schema = (
        "doc_id long, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * keep_ids
    )
    return map_batches(
        repartition_small_scan(select_texts(documents_df)), chunk_batch, schema
    )


def pack_pieces(
    chunks_df: DataFrame,
    capacity: int,
    nearly_full: float = 0.999,
    shard_items: int = 2**15,
    fan_in: int = 16,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk from ``chunk_documents``.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Ties are broken by id, so the
    result does not depend on the partitioning. Each shard packs about ``shard_items`` items, and ``fan_in``
    shards merge into one at the next level. A bin is final once its fill ratio reaches ``nearly_full``. If a
    shard has more underfull bins than its quota for the next level, the emptiest are promoted and the rest
    are finalised as they are; no chunk is ever dropped. Empty input gives an empty result.
    """
    if fan_in < 2 or shard_items < fan_in:
        raise ValueError("fan_in must be at least 2, and at most shard_items")
    chunks_df = materialise(chunks_df)
    n_shards = max(1, math.ceil(chunks_df.count() / shard_items))

    def pack_level(items_df: DataFrame, n_level_shards: int) -> DataFrame:
        return materialise(
            _pack_shards(
                items_df,
                n_level_shards,
                capacity,
                nearly_full * capacity,
                shard_items // fan_in,
            )
        )

    shard_col = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards)).alias("shard")
    levels = [
        pack_level(
            chunks_df.select(
                shard_col, F.struct("doc_id", "piece").alias("item"), "length"
            ),
            n_shards,
        )
    ]
    while n_shards > 1:
        n_shards = math.ceil(n_shards / fan_in)
        underfull_df = levels[-1].filter("goes_on AND offset = 0")
        items_df = underfull_df.selectExpr(
            f"shard DIV {fan_in} AS shard", "bin AS item", "load AS length"
        )
        levels.append(pack_level(items_df, n_shards))

    assignments_df = levels.pop().select("item", "bin", "offset")
    for level_df in reversed(levels):
        parent_df = assignments_df.selectExpr(
            "item AS bin", "bin AS outer_bin", "offset AS shift"
        )
        assignments_df = level_df.join(parent_df, "bin", "left").selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return chunks_df.join(
        assignments_df.selectExpr("item.*", "bin AS sequence_id", "offset"),
        ["doc_id", "piece"],
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the token ids of packed chunks into one row per sequence, with its ``ids`` and source ``pieces``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        F.flatten("pieces.ids").alias("ids"),
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def _pack_shards(
    items_df: DataFrame,
    n_shards: int,
    capacity: int,
    load_threshold: float,
    max_promoted: int,
) -> DataFrame:
    """Return each item's ``bin`` and ``offset``, the bin's ``load``, and whether the bin is promoted (``goes_on``)."""
    item_type = items_df.schema["item"].dataType.simpleString()

    def pack_shard(shard, batches):
        table = pa.Table.from_batches(batches)
        lengths = table["length"].to_numpy()
        bins, offsets = _best_fit_pack(lengths.tolist(), capacity)
        loads = np.bincount(bins, lengths).astype(np.int64)
        emptiest_bins = np.argsort(loads, kind="stable")[:max_promoted]
        is_promoted = np.isin(
            bins, emptiest_bins[loads[emptiest_bins] < load_threshold]
        )
        # A merged bin reuses the id of its first child bin; a bin of chunks needs a new id.
        bin_ids = (
            table["item"].to_numpy()[offsets == 0][bins]
            if item_type == "bigint"
            else (shard << 32) + bins
        )
        yield [
            table["shard"],
            table["item"],
            bin_ids,
            offsets,
            loads[bins],
            is_promoted,
        ]

    schema = f"shard long, item {item_type}, bin long, offset long, load long, goes_on boolean"
    return map_shards(
        items_df.withColumn("rank", -F.col("length")),
        pack_shard,
        schema,
        n_shards,
        ["rank", "item"],
    )


def _best_fit_pack(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item to the bin with the least free space that fits it. Returns each item's bin and offset."""
    free_spaces: list[int] = []
    bins_by_free_space = defaultdict(list)
    bins, offsets, n_bins = [], [], 0
    for length in lengths:
        best_fit_idx = bisect_left(free_spaces, length)
        if best_fit_idx == len(free_spaces):
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return np.array(bins), np.array(offsets)
