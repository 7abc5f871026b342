"""Exactly-once micro-batch writes from a stream to a published table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, current_timestamp, octet_length
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterflow.operators.changes import changed_rows, diff, is_delete
from meterflow.runlog import LOG
from meterflow.sources.scratch import scratch_scope
from meterflow.sources.tables import CommitMetadata, Table

BatchWriter = Callable[[Table, DataFrame, CommitMetadata], None]

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Broadcast threshold for a batch's keys, estimated as string bytes plus a per-row overhead.
MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class Sink:
    """A job's trigger interval and the location of its table, checkpoint and working data.

    With an ``interval`` such as ``"5 minutes"`` the job runs until it is stopped. Without one it
    processes the available data and terminates.
    """

    path: str
    interval: str | None = None

    def child(self, name: str) -> "Sink":
        """Return a nested sink for another stream in the same job."""
        return Sink(f"{self.path}/{name}", self.interval)


@dataclass(frozen=True)
class LiveTable:
    """A table and the streaming queries that maintain it."""

    table: Table
    queries: tuple[StreamingQuery, ...]

    def result(self) -> DataFrame:
        """Wait for the queries to terminate and return the table. Stop them all if one fails."""
        try:
            running = self.queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        """Stop the queries. Restarting the job on the same sink resumes them."""
        for query in self.queries:
            query.stop()


def start_batch_writer(
    stream: DataFrame, sink: Sink, schema: StructType, write_batch: BatchWriter
) -> LiveTable:
    """Start a query that calls ``write_batch`` for each new micro-batch.

    ``write_batch`` must commit the given metadata together with its changes.
    """
    table = Table(stream.sparkSession, sink.path)
    table.create(schema)

    def write_if_uncommitted(batch: DataFrame, batch_id: int) -> None:
        metadata = {"batch": batch_id}
        if is_due(table, metadata):
            with scratch_scope(batch.sparkSession):
                write_batch(table, batch, metadata)
        else:
            # A replayed batch must still be consumed for Spark to commit its state.
            batch.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": sink.interval} if sink.interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{sink.path}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(write_if_uncommitted)
        .start()
    )
    return LiveTable(table, (query,))


def is_due(table: Table, metadata: CommitMetadata) -> bool:
    """Return whether the batch identified by ``metadata`` has yet to be committed to ``table``."""
    last_batch_id = table.notes().get("batch", -1)
    if metadata["batch"] < last_batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of its checkpoint, which was lost or replaced"
        )
    return metadata["batch"] > last_batch_id


def append_all(stream: DataFrame, sink: Sink) -> LiveTable:
    """Append every row of ``stream`` to the sink's table."""
    return start_batch_writer(
        stream,
        sink,
        stream.schema,
        lambda table, batch, metadata: table.append(batch, notes=metadata),
    )


def upsert_all(aggregated_df: DataFrame, sink: Sink, key: Sequence[str]) -> LiveTable:
    """Upsert the updated rows of a streaming aggregation in each micro-batch."""
    _check_state_store(aggregated_df)
    return start_batch_writer(
        aggregated_df,
        sink,
        aggregated_df.schema,
        lambda table, batch, metadata: table.merge(batch, key, notes=metadata),
    )


def replace_rows(
    table: Table,
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    metadata: CommitMetadata,
) -> None:
    """Replace the stored rows ``old_df`` with ``new_df``, writing only the differences."""
    if table.is_blank():
        table.merge(new_df, key, notes=metadata)
    else:
        table.merge(
            changed_rows(diff(old_df, new_df, key)),
            key,
            delete=is_delete(),
            notes=metadata,
        )


def build_key_filter(df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a semi-join filter on the values of the string column ``key`` in ``df``.

    Small key sets are broadcast to avoid a shuffle.
    """
    keys = df.select(key).distinct()
    if is_broadcastable(keys, key):
        keys = broadcast(keys)
    return lambda target_df: target_df.join(keys, key, "left_semi")


def is_broadcastable(keys: DataFrame, key: str) -> bool:
    """Return whether the values of the string column ``key`` fit the broadcast threshold."""
    (n_bytes,) = keys.agg(F.sum(octet_length(key) + _BYTES_PER_ROW)).first()
    return (n_bytes or 0) <= MAX_BROADCAST_BYTES


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Add an all-null row on every trigger, so that a batch runs even without new input."""
    rate_reader = stream.sparkSession.readStream.format("rate-micro-batch")
    heartbeat_df = rate_reader.options(rowsPerBatch=1, numPartitions=1).load()
    return stream.unionByName(heartbeat_df.select(), allowMissingColumns=True)


def deduplicate_by_key(
    stream: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the micro-batch in which it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task, whereas an aggregation
    combines them map-side. In a stream, the current timestamp is fixed per batch, even on replay.
    """
    _check_state_store(stream)
    return (
        stream.withColumn("_batch_ts", current_timestamp())
        .groupBy(*key)
        .agg((F.min("_batch_ts") == F.max("_batch_ts")).alias("_is_first"), *aggregates)
        .where("_is_first")
        .drop("_is_first")
    )


def _check_state_store(stream: DataFrame) -> None:
    if "HDFSBacked" in stream.sparkSession.conf.get(STATE_STORE_SETTING):
        LOG.warning(
            "state that is never evicted is on the heap; set %s", STATE_STORE_SETTING
        )
