"""Shared streaming utilities for reading file sources and publishing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stallbook.sources.files import FileSystemClient
from stallbook.sources.releases import ConcurrentRunError, DraftRelease, Store
from stallbook.sources.tables import Table

# By default, Spark skips files over a week older than the newest one it has seen. This effectively disables that limit.
_MAX_FILE_AGE = "36500d"

# Maximum attempts per micro-batch when other applications publish to the same location first.
MAX_ATTEMPTS = 10

# Per-location locks that serialize publishing across this application's streams.
_publish_locks: dict[str, Lock] = {}


class CheckpointMismatchError(RuntimeError):
    """Raised when the checkpoint does not match the target tables, which could lose or duplicate rows."""


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a file stream.

    interval: how often to poll for new files, such as "5 minutes". If unset, the stream processes
        all available files and stops; on restart, it picks up the files added since.
    batch_bytes: maximum total size of the input files in one micro-batch.
    """

    interval: str | None = None
    batch_bytes: int = 256 << 30

    @property
    def trigger(self) -> dict:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


def read_file_stream(
    spark: SparkSession, input_path: str, table: Table, trigger_options: Pace
) -> DataFrame:
    """Read the Parquet files at `input_path` as a stream with the table's declared schema."""
    if FileSystemClient(spark, input_path).is_file(input_path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, _, file_name = input_path.rpartition("/")
        input_path = f"{parent_dir or '.'}/{{{file_name}}}"
    options = {
        "maxBytesPerTrigger": trigger_options.batch_bytes,
        "maxFileAge": _MAX_FILE_AGE,
    }
    return spark.readStream.schema(table.schema).options(**options).parquet(input_path)


def await_streams(query_or_queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for one or more streaming queries to terminate. If one fails, stop the others and raise its error."""
    queries = (
        [query_or_queries]
        if isinstance(query_or_queries, StreamingQuery)
        else query_or_queries
    )
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def publish_batches(
    stream_df: DataFrame,
    name: str,
    location: str,
    process_batch: Callable[[DraftRelease, DataFrame], None],
    trigger_options: Pace,
) -> StreamingQuery:
    """Start a stream that publishes each micro-batch as one release of the tables at `location`.

    `process_batch` writes a micro-batch to a draft. The release records the batch ID, so a batch
    published just before a crash is not applied again when Spark replays it.

    Multiple streams may share a location. If a concurrent run publishes first, the batch is retried
    on top of that run's release.
    """
    spark = stream_df.sparkSession
    store = Store(spark, location)

    def publish_with_retry(batch_df: DataFrame, batch_id: int) -> None:
        with _publish_locks.setdefault(store.location, Lock()):
            for _ in range(MAX_ATTEMPTS - 1):
                with suppress(ConcurrentRunError):
                    return publish_batch(batch_df, batch_id)
            return publish_batch(batch_df, batch_id)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        position = {
            "checkpoint": spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            "batch": batch_id,
        }
        committed_position = draft.notes.setdefault("streams", {}).get(name)
        if committed_position == position:
            # Already published, but the batch must still be consumed to update the streaming state.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        if committed_position != (
            {**position, "batch": batch_id - 1} if batch_id else None
        ):
            raise CheckpointMismatchError(
                f"Stream {name} is at {position}, but {store.location} was left at {committed_position}."
            )
        process_batch(draft, batch_df)
        draft.notes["streams"][name] = position
        draft.publish()

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(publish_with_retry)
        .trigger(**trigger_options.trigger)
    )
    return writer.option(
        "checkpointLocation", f"{store.location}/_checkpoints/{name}"
    ).start()
