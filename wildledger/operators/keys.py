"""Assign gapless surrogate keys and detect unique-key conflicts without sequences, constraints or a global sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildledger.operators.skew import salted_join

# Bit widths of the three radix digits of a 64-bit id. A window partition holds at most 2**width rows.
DIGIT_BITS = (14, 25, 25)

_SIGN_BIT = -(2**63)


def max_key(df: DataFrame, key_col: str) -> int | None:
    """Return the maximum key, or None if there are no rows."""
    return df.agg(F.max(key_col)).first()[0]


def with_running_total(
    df: DataFrame, order_col: str, weight_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the inclusive running total of ``weight_col`` ordered by the unique integer ``order_col``.

    Uses a hierarchical prefix sum over blocks of adjacent ids, with one level per radix digit up to the
    highest that varies. The work stays balanced whether the ids are sparse or clustered.
    """
    min_id, max_id = df.agg(F.min(order_col), F.max(order_col)).first()
    varying_bits = ((min_id or 0) % 2**64 ^ (max_id or 0) % 2**64).bit_length()
    higher_digits = [
        width
        for width, offset in zip(DIGIT_BITS[1:], accumulate(DIGIT_BITS))
        if offset < varying_bits
    ]
    # Flip the sign bit so that unsigned order matches signed order.
    unsigned_id = F.col(order_col).cast("bigint").bitwiseXOR(_SIGN_BIT)
    with_block = df.withColumn(
        "_block", F.shiftrightunsigned(unsigned_id, DIGIT_BITS[0])
    )
    return _with_block_prefix_sum(
        with_block, order_col, weight_col, output_col, higher_digits
    )


def _with_block_prefix_sum(
    df: DataFrame,
    order_col: str,
    weight_col: str,
    output_col: str,
    higher_digits: Sequence[int],
) -> DataFrame:
    window = (
        Window.partitionBy("_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = df.withColumn(output_col, F.sum(weight_col).over(window))
    if higher_digits:
        blocks = (
            df.groupBy(F.col("_block").alias("number"))
            .agg(F.sum(weight_col).alias("size"))
            .withColumn("_block", F.shiftrightunsigned("number", higher_digits[0]))
        )
        block_prefix_sums = _with_block_prefix_sum(
            blocks, "number", "size", "total", higher_digits[1:]
        )
        offsets = block_prefix_sums.selectExpr(
            "number AS _block", "total - size AS _offset"
        )
        totals = totals.join(offsets, "_block", "left").withColumn(
            output_col, F.col(output_col) + F.col("_offset")
        )
    return totals.drop("_block", "_offset")


def surrogate_keys(
    df: DataFrame, order_col: str, key_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive keys from ``after + 1``, ordered by the unique integer column ``order_col``.

    ``df`` is scanned more than once, so pass only the ids and join the wide rows to the result.
    """
    numbered = with_running_total(
        df.withColumn("_one", F.lit(1)), order_col, "_one", key_col
    )
    return numbered.withColumn(key_col, F.col(key_col) + after).drop("_one")


def classify_conflicts(
    existing: DataFrame, incoming: DataFrame, unique_key: Sequence[str], order_col: str
) -> DataFrame:
    """Add ``outcome`` to the incoming rows: ``clash_stored``, ``clash_batch`` or ``inserted``.

    Among rows sharing a key, the lowest value of the unique ``order_col`` wins. Keys containing a null never conflict.
    """
    all_keys = incoming.select(
        *unique_key, F.lit(False).alias("_stored"), F.col(order_col).alias("_winner")
    ).unionByName(
        existing.select(*unique_key, F.lit(True).alias("_stored")),
        allowMissingColumns=True,
    )
    key_summary = all_keys.groupBy(*unique_key).agg(
        F.max("_stored").alias("_stored"), F.min("_winner").alias("_winner")
    )
    outcome = (
        F.when(F.col("_stored"), "clash_stored")
        .when(F.col("_winner") < F.col(order_col), "clash_batch")
        .otherwise("inserted")
    )
    return salted_join(incoming, key_summary, unique_key, order_col, "left").select(
        *incoming.columns, outcome.alias("outcome")
    )


def skip_conflicts(
    existing: DataFrame, incoming: DataFrame, unique_key: Sequence[str], order_col: str
) -> DataFrame:
    """Return rows that can be appended to ``existing`` without violating ``unique_key``, or all if no key is given."""
    if not unique_key:
        return incoming
    return (
        classify_conflicts(existing, incoming, unique_key, order_col)
        .filter("outcome = 'inserted'")
        .drop("outcome")
    )
