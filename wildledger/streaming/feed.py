"""Read incoming files as a stream and apply each micro-batch to a warehouse exactly once.

Sightings can arrive years late and be redelivered at any time, so these streams have no watermark:
any threshold short enough to be useful would give incorrect results.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wildledger import schemas
from wildledger.session import materialise, scratch_scope
from wildledger.sources.warehouse import ConcurrentRunError, Transaction, Warehouse

# Without a watermark state is never evicted, so keep it on disk and checkpoint only the changelog of each batch.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming source of sightings in Parquet files.

    Attributes:
        path: A folder or a glob pattern.
        interval: Trigger interval, such as ``"5 minutes"``. If omitted, the stream processes the available
            files and stops, resuming from its checkpoint on the next start.
        batch_bytes: Approximate maximum bytes per micro-batch; remaining files go to later batches.
    """

    path: str
    interval: str | None = None
    batch_bytes: int = 256 * 2**30

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(schemas.SIGHTINGS).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        # By default a file that arrives with a week-old modification time would be ignored.
        return reader.option("maxFileAge", "36500d").parquet(self.path)


def start(
    stream_df: DataFrame,
    feed: Feed,
    target: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the stream ``name``, calling ``apply_batch`` on each micro-batch of ``stream_df``.

    The batch id is committed with the table changes, so a batch that Spark replays after a crash is
    detected and skipped. On a commit conflict, the batch is retried against the latest version.
    """
    last_batch_key = f"last batch of {name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(target.spark):
            # Stateful operators must run exactly once per batch, even on replay or if the result is read repeatedly.
            materialised_df = materialise(batch_df, target.spark)
            while batch_id > (txn := target.begin(name)).notes.get(last_batch_key, -1):
                with suppress(ConcurrentRunError), txn:
                    apply_batch(txn, materialised_df)
                    txn.note(last_batch_key, batch_id)

    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with _stream_start_lock, _apply_state_store_defaults(stream_df.sparkSession):
        return writer.start(checkpointLocation=f"{target.folder.path}/_streams/{name}")


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, so that a starting stream copies them."""
    unset_settings = [
        setting
        for setting in STATE_STORE_SETTINGS
        if spark.conf.get(setting, None) is None
    ]
    for setting in unset_settings:
        spark.conf.set(setting, STATE_STORE_SETTINGS[setting])
    try:
        yield
    finally:
        for setting in unset_settings:
            spark.conf.unset(setting)
