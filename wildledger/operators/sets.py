"""Sum the weights of disjoint sets within a group without materialising every pair.

Each group is split into blocks, and each pair of blocks is cogrouped in a task. The task builds a bitmap index
from elements to the sets containing them, so one machine word tests 64 pairs and only a total per set is emitted.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.session import materialise, get_shuffle_partitions

SETS_PER_BLOCK = 4096


def sum_disjoint_weights(
    sets: DataFrame, group_col: str, elements_col: str, block_size: int = SETS_PER_BLOCK
) -> DataFrame:
    """For each set, return the total ``weight`` of the sets in its group that are disjoint from it.

    ``sets`` is a materialised table of ``group_col``, ``weight`` and ``elements_col``, a short integer array unique
    within its group. The empty set is disjoint from itself. Each task holds two blocks of about ``block_size`` sets.
    """

    # Nested functions are pickled by value, so the package need not be installed on the executors.
    def sum_block_pair(left_block, right_block):
        left_sets, right_sets = (
            table[elements_col].combine_chunks() for table in (left_block, right_block)
        )
        distinct_elements = pc.unique(right_sets.flatten())
        set_indices = pc.list_parent_indices(right_sets).to_numpy()
        # The last bitmap stays empty and is used for elements missing from the right block.
        bitmaps = np.zeros(
            (len(distinct_elements) + 1, (len(right_sets) + 63) // 64 * 8), np.uint8
        )
        right_codes = pc.index_in(right_sets.flatten(), distinct_elements).to_numpy()
        np.bitwise_or.at(
            bitmaps,
            (right_codes, set_indices // 8),
            (128 >> set_indices % 8).astype(np.uint8),
        )

        left_codes = (
            pc.index_in(left_sets.flatten(), distinct_elements)
            .fill_null(len(distinct_elements))
            .to_numpy()
        )
        sizes = left_sets.value_lengths().to_numpy()
        offsets = sizes.cumsum() - sizes
        overlapping = np.zeros((len(left_sets), bitmaps.shape[1]), np.uint8)
        for i in range(sizes.max(initial=0)):
            overlapping[sizes > i] |= bitmaps[left_codes[offsets[sizes > i] + i]]

        weights = np.pad(
            right_block["weight"].to_numpy(),
            (0, 8 * bitmaps.shape[1] - len(right_sets)),
        )
        disjoint = ~overlapping.view(np.uint64)
        total = np.zeros(len(left_sets), np.int64)
        for bit in range(int(weights.max(initial=0)).bit_length()):
            bit_plane = np.packbits(weights >> bit & 1).view(np.uint64)
            total += (
                np.bitwise_count(disjoint & bit_plane).sum(axis=1, dtype=np.int64)
                << bit
            )
        return pa.table(
            [left_block[group_col], left_sets, total],
            [group_col, elements_col, "weight"],
        )

    block_counts = materialise(
        sets.groupBy(group_col).agg(F.ceil(F.count("*") / block_size).alias("n_blocks"))
    )
    num_partitions = get_shuffle_partitions(sets.sparkSession)
    cogroup_key = [group_col, "asking", "weighed"]
    grouped_left, grouped_right = (
        sets.join(block_counts, group_col)
        .selectExpr(
            *[f"{name} AS {name}" for name in (group_col, elements_col, "weight")],
            f"pmod(xxhash64({elements_col}), n_blocks) AS {block_col}",
            f"explode(sequence(0L, n_blocks - 1)) AS {other_block_col}",
        )
        .repartition(num_partitions, *cogroup_key)
        .groupBy(*cogroup_key)
        for block_col, other_block_col in (("asking", "weighed"), ("weighed", "asking"))
    )
    types = dict(sets.dtypes)
    schema = f"{group_col} {types[group_col]}, {elements_col} {types[elements_col]}, weight long"
    partial_sums = grouped_left.cogroup(grouped_right).applyInArrow(
        sum_block_pair, schema
    )
    return partial_sums.groupBy(group_col, elements_col).agg(
        F.sum("weight").alias("weight")
    )
