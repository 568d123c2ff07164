"""Skew-resistant joins for data where one key holds a large share of the rows.

Adaptive query execution (AQE) splits a hot key only if both sides of the join come straight from a shuffle.
It cannot when one side was just grouped by that key, and it does not account for join fan-out.
These helpers cover both cases, by salting the keys or by broadcasting the other side if it is small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildledger.session import materialise, get_shuffle_partitions

SALT_BUCKETS = 1024

MAX_BROADCAST_BYTES = 128 * 2**20
_BYTES_PER_FIELD = 32


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most ``max_bytes``. Assumes numeric and string columns."""
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([f"{_BYTES_PER_FIELD * len(df.columns)}L", *string_sizes])
    estimated_bytes = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    return F.broadcast(df) if estimated_bytes <= max_bytes else df


def _add_salt(
    df: DataFrame, salt_by: str, num_buckets: int = SALT_BUCKETS
) -> DataFrame:
    return df.withColumn("_slice", F.expr(f"pmod(xxhash64({salt_by}), {num_buckets})"))


def _replicate_for_salts(
    df: DataFrame, salted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row of ``df`` once per salt value that its key has in ``salted``."""
    return salted.select(*keys, "_slice").distinct().join(df, list(keys))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``left`` to ``right`` on ``keys``, salting the keys with a hash of the ``salt_by`` column.

    A row of ``right`` is replicated only for the salt values that occur with its key, so rare keys cost
    nothing extra. ``how`` must be inner, left, semi or anti. ``left`` is read twice.
    """
    salted = _add_salt(left, salt_by)
    return salted.join(
        _replicate_for_salts(right, salted, keys), [*keys, "_slice"], how
    ).drop("_slice")


def salted_fanout_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Perform a salted inner join whose output may be far larger than either input.

    Spark sizes tasks by their input and would coalesce these into a few, so the partition count is fixed.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    # Every salt bucket of a hot key gets a copy of all matching rows, so use no more buckets than needed.
    salted = _add_salt(left, salt_by, min(SALT_BUCKETS, 8 * num_partitions))
    repartitioned = salted.repartition(num_partitions, *keys, "_slice")
    return repartitioned.join(
        _replicate_for_salts(right, salted, keys).hint("merge"), [*keys, "_slice"]
    ).drop("_slice")


def with_group_summary(
    df: DataFrame, keys: Sequence[str], member_col: str, min_size: int = 1
) -> DataFrame:
    """Add each group's row count (``group_size``) and minimum ``member_col`` (``group_first``), grouping by ``keys``.

    Unlike a window, this does not force a group into one task. Rows with a null key and groups smaller than
    ``min_size`` are dropped; wrap columns in a struct for null-safe matching. ``df`` is read twice.
    """
    salted = _add_salt(df, member_col)
    window = Window.partitionBy(*keys)
    summaries = (
        salted.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("group_size"), F.min(member_col).alias("group_first"))
        .withColumns(
            {
                "group_size": F.sum("group_size").over(window),
                "group_first": F.min("group_first").over(window),
            }
        )
        .filter(F.col("group_size") >= min_size)
    )
    return salted.join(summaries, [*keys, "_slice"]).drop("_slice")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Return ``group_size`` and ``group_first`` for each duplicate key. Intended for data with few duplicates.

    The result is materialised, so joining it back needs no salting: Spark broadcasts it if it is small, and
    otherwise reshuffles it and can split a hot key.
    """
    groups = df.groupBy(*keys).agg(
        F.count("*").alias("group_size"), F.min(member_col).alias("group_first")
    )
    return materialise(groups.filter("group_size > 1"))
