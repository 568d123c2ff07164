"""Group and join large tables by key using bucketed Parquet tables instead of a shuffle.

Shuffle files are row-oriented, so wide rows of repetitive text take several times the space of compressed columns.
Spark needs no shuffle to group a bucketed table by its key or to join it to one with the same bucket count.
"""

import uuid
from collections.abc import Callable
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildledger.session import run_concurrently, get_parquet_codec, new_scratch_path

MIN_ROWS = 200_000
ROWS_PER_TASK = 800_000
MAX_BUCKETS = 1024

# Rows are counted per hash slice of the key. A slice is hot if it exceeds _HOT_SHARES times the average size.
_SLICES, _HOT_SHARES = 1024, 8


def choose_bucket_count(df: DataFrame) -> int | None:
    """Return a suitable bucket count for ``df``, or None if a shuffle is preferable.

    Small inputs do not justify the extra jobs, and beyond ``MAX_BUCKETS`` each task would write too many small files.
    """
    n_rows = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not MIN_ROWS <= n_rows <= MAX_BUCKETS * ROWS_PER_TASK:
        return None
    return min(cores * ceil(n_rows / ROWS_PER_TASK / cores), MAX_BUCKETS)


def merge_by_key(
    df: DataFrame,
    key: str,
    merge: Callable[[DataFrame], DataFrame],
    buckets: int | None,
) -> DataFrame:
    """Return ``merge(df)``, bucketing by ``key`` first, or using a shuffle if ``buckets`` is None.

    ``merge`` must group by ``key``, preserve the columns and be idempotent. Hot keys are pre-aggregated before
    the write so that their duplicates do not all end up in one task. ``df`` is read more than once.
    """
    if buckets is None:
        return merge(df)
    key_slice = F.pmod(F.xxhash64(key), _SLICES)
    slice_sizes, max_partition_rows = run_concurrently(
        df.sparkSession,
        lambda: dict(df.groupBy(key_slice).count().collect()),
        lambda: df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0],
    )
    hot_threshold = _HOT_SHARES * ceil(sum(slice_sizes.values()) / _SLICES)
    hot_slices = [
        slice_id for slice_id, size in slice_sizes.items() if size > hot_threshold
    ]
    unskewed = df.filter(~key_slice.isin(hot_slices))
    # Each task sorts its output by bucket. Split large files across tasks by bucket to avoid spilling.
    n_splits = ceil((max_partition_rows or 1) / ROWS_PER_TASK)
    splits = [
        unskewed.filter(F.pmod(F.hash(key), buckets) % n_splits == split_id)
        for split_id in range(n_splits)
    ]
    if hot_slices:
        splits.append(merge(df.filter(key_slice.isin(hot_slices))))
    return merge(
        _materialise_bucketed(reduce(DataFrame.unionByName, splits), key, buckets)
    )


def _materialise_bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Write ``df`` to bucketed scratch files and read it back.

    Spark reads bucketing metadata only from its catalog, so the table is registered until it has been opened.
    """
    spark = df.sparkSession
    table_name = f"spark_catalog.default.wildledger_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(buckets, key).options(
        path=new_scratch_path(spark), compression=get_parquet_codec(spark)
    )
    try:
        writer.saveAsTable(table_name, format="parquet")
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
