"""Write streaming micro-batches to a ``TableStore`` with exactly-once semantics.

None of the streams uses a watermark. Corrections and duplicates can arrive at any time, so state is never evicted.
It is stored in RocksDB, which allows it to grow beyond executor memory.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from capshare.incremental.store import Commit, TableStore
from capshare.session import configured

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a file stream.

    By default the query processes all available data and stops. A rerun with the same output resumes from its checkpoint.

    Attributes:
        files_per_batch: the maximum number of files per micro-batch; defaults to all available files.
        interval: the processing-time trigger interval, such as ``"1 minute"``. If set, the query runs indefinitely.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def applied_to(self, writer: DataStreamWriter) -> DataStreamWriter:
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )


DEFAULT_TRIGGER = Pace()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    ``dropDuplicates`` gives the same result, but shuffles all duplicates of a row to a single task. Partial aggregation
    removes them before the shuffle. A row is new if its minimum and maximum batch timestamps are equal.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        F.expr("min(_batch_time) = max(_batch_time) AS _is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def start_merge_stream(
    stream_df: DataFrame,
    store: TableStore,
    merge_fn: Callable[[Commit, DataFrame], object],
    pace: Pace,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``merge_fn`` in a single store commit.

    Spark may replay the last batch on restart. The commit marker records the batch id, which makes replays idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_batch(batch_id):
            # Evaluate the replayed batch anyway, or the streaming state will not advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            with store.commit(batch_id) as commit:
                merge_fn(commit, batch_df)

    writer = pace.applied_to(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    )
    with configured(store.spark, STATE_STORE_CONFIG):
        return writer.start(checkpointLocation=f"{store.path}/_stream")


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
