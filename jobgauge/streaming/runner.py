"""Helpers for running streaming queries with exactly-once semantics."""

import contextlib
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from jobgauge.sources.table_set import TableSet

# A keyed table is compacted into a single part once it reaches this many parts.
MAX_PARTS = 32

# State is never evicted, because the streams accept arbitrarily late data. RocksDB keeps it on
# disk instead of on the heap. Values already set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def process_available_batches(
    rows: DataFrame, checkpoint_path: str, handler: Callable[[DataFrame], object]
) -> None:
    """Call ``handler`` on each micro-batch of updated rows until all landed files are processed.

    A later call with the same ``checkpoint_path`` resumes from there. The last batch may be
    replayed after an interruption, so ``handler`` must be idempotent.
    """
    writer = (
        rows.writeStream.foreachBatch(lambda batch_df, _: handler(batch_df))
        .outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
    )
    with _temporary_conf_defaults(rows.sparkSession, _STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_checkpoint_path(location: str, stream_name: str) -> str:
    """Return a stream's checkpoint path, colocated with its output tables so they stay together."""
    return f"{location.rstrip('/')}/checkpoints/{stream_name}"


def commit_batch(tables: TableSet, **changes: DataFrame) -> None:
    """Commit a micro-batch, then compact any keyed table it wrote to that has reached ``MAX_PARTS``."""
    row_counts = tables.commit(append=changes)
    keyed_tables = [name for name in row_counts if tables.key(name)]
    tables_to_compact = [
        name for name in keyed_tables if len(tables.parts(name)) >= MAX_PARTS
    ]
    tables.commit(replace={name: tables.read(name) for name in tables_to_compact})


@contextlib.contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset on the session, so a query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
