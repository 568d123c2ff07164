"""Helpers for running NumPy and Arrow code in Spark tasks, one bounded-size batch or group at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wildledger.llm.arrays import run_start_mask, run_starts_and_lengths
from wildledger.llm.texts import binary_array, flatten_bytes
from wildledger.session import get_shuffle_partitions

BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]


class WorkerSingleton:
    """An object built lazily, once per Python worker, from bounded-size broadcast arguments."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        state = self._slot.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def _arrow_table_factory(
    spark: SparkSession, schema: StructType | str
) -> Callable[[Columns], pa.Table]:
    # Cap the batch size, since intermediate arrays are many times larger than their batch.
    # Plans are evaluated lazily, so the config must stay set after this returns.
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def make_table(columns: Columns) -> pa.Table:
        arrays = [
            (
                values.cast(field.type)
                if isinstance(values, pa.Array | pa.ChunkedArray)
                else pa.array(values, field.type)
            )
            for values, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.table(arrays, arrow_schema)

    return make_table


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch to produce columns matching ``schema``."""
    return flat_map_batches(df, lambda batch: [func(batch)], schema)


def flat_map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but ``func`` can yield multiple output batches per input batch to limit memory use."""
    make_table = _arrow_table_factory(df.sparkSession, schema)

    def process_partition(batches):
        for batch in filter(len, batches):
            for columns in func(batch):
                yield from make_table(columns).to_batches()

    return df.mapInArrow(process_partition, schema)


def repartition_by_index(df: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Assign ``key`` values from 0 to ``n_keys`` to partitions round-robin, which causes less skew than hashing."""
    n_partitions = min(n_keys, get_shuffle_partitions(df.sparkSession))
    return df.withColumn(
        "task", F.pmod(key, F.lit(n_partitions)).cast("int")
    ).repartitionById(n_partitions, "task")


def map_shards(
    df: DataFrame,
    func: Callable[[int, Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    n_shards: int,
    sort_columns: Sequence[str] = (),
) -> DataFrame:
    """Repartition by the ``shard`` column and stream each shard, sorted by ``sort_columns``, through ``func``."""
    make_table = _arrow_table_factory(df.sparkSession, schema)

    def split_by_shard(batches):
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for start, count in zip(*run_starts_and_lengths(run_start_mask(shards))):
                yield int(shards[start]), batch.slice(start, count)

    def process_partition(batches):
        for shard, group in groupby(split_by_shard(batches), itemgetter(0)):
            for columns in func(shard, map(itemgetter(1), group)):
                yield from make_table(columns).to_batches()

    return (
        repartition_by_index(df, "shard", n_shards)
        .sortWithinPartitions("shard", *sort_columns)
        .mapInArrow(process_partition, schema)
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group to produce columns matching ``schema``. Each group must fit in memory."""
    make_table = _arrow_table_factory(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(lambda group: make_table(func(group)), schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames by ``keys`` and pass both groups to ``func``."""
    make_table = _arrow_table_factory(left_df.sparkSession, schema)
    cogrouped = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left, right: make_table(func(left, right)), schema
    )


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.zeros(len(fields[dtype.names[0]]), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def pack_records(
    keys: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Pack fixed-size records into one binary value per key, which is far cheaper to shuffle than a row per record."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(keys[order]))
    offsets = np.append(starts, len(order)) * records.itemsize
    return keys[order[starts]], binary_array(
        records.take(order).view(np.uint8), offsets
    )


def unpack_records(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records in a packed binary column and the record count of each value."""
    data, offsets = flatten_bytes(column)
    return data.view(dtype), np.diff(offsets) // dtype.itemsize
