"""Structured Streaming jobs over the call message stream.

All jobs are checkpointed: source offsets, sink commits and operator state
live under the checkpoint folder, so a stopped job restarts where it left
off without losing or repeating micro-batches.

No job puts a watermark on call time.  Call times arrive in any order over
a whole year, and a watermark would drop the late ones.  Where state must be
bounded, the watermark is on ``publish_ts``, which follows the log order.

Sinks:

* Append-only Parquet logs.  Each micro-batch is parsed once and written
  into its own ``batch_id`` partition of the call log and of the quarantine,
  replacing that partition if the batch is retried, so every batch lands
  exactly once.  Redelivered messages are byte-for-byte copies, so readers
  collapse them with ``distinct``; the keyed views take the greatest ``seq``.
* Running counts, which :mod:`dialtone.streaming.counts` keeps in the same kind
  of partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dialtone.functions.values import call_timestamp, duration_seconds, month_of, row_key
from dialtone.operators.calls import CALL_KEY
from dialtone.operators.decode import classify_messages
from dialtone.operators.quality import publish_lag_micros
from dialtone.operators.store import read_salted, write_salted
from dialtone.sources.workspace import newest_snapshot, read_parquet_or_empty

DEFAULT_TRIGGER = {"processingTime": "30 seconds"}

CALL_LOG_COLUMNS = ("seq", "caller", "callee", "calltime", "duration", "duration_s", "call_ts", "month", "publish_ts")


def start_query(df: DataFrame, checkpoint: str, trigger: dict | None, path: str | None = None,
           mode: str = "append", batch_fn: Callable | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").start(path)


def _classified(messages: DataFrame) -> DataFrame:
    return classify_messages(messages, keep=("publish_ts", "value"))


def _calls_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "seq", "caller", "callee", "calltime", "duration",
        duration_seconds("duration").alias("duration_s"),
        call_timestamp("calltime").alias("call_ts"),
        month_of("calltime").alias("month"),
        "publish_ts",
    )


def _rejects_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("seq", "value", "reason", "publish_ts")


def accepted_calls(messages: DataFrame) -> DataFrame:
    """Accepted messages typed as calls, in the call-log columns."""
    return _calls_of(_classified(messages))


def rejected(messages: DataFrame) -> DataFrame:
    """Rejected messages: ``seq, value, reason, publish_ts``."""
    return _rejects_of(_classified(messages))


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<path>/batch_id=<n>``, replacing that partition on retry."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def split_writer(outputs: list[tuple[Callable[[DataFrame], DataFrame], str]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing several projections of one parsed batch.

    The batch is parsed once and kept while each ``(projection, path)`` is
    written to its own per-batch partition.  A micro-batch always holds the
    same offsets, so a retried batch rewrites the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            for project, path in outputs:
                write_batch_partition(project(kept), path, batch_id)
        finally:
            kept.unpersist()

    return write


def ingest(messages: DataFrame, log_path: str, quarantine_path: str, checkpoint: str,
           trigger: dict | None = None) -> StreamingQuery:
    """Validate and type the stream; append calls to a log and rejects to a quarantine.

    One query parses each micro-batch once and writes both outputs; offsets
    and batch ids live in the checkpoint, so a restart neither loses nor
    repeats a batch.
    """
    writer = split_writer([(_calls_of, log_path), (_rejects_of, quarantine_path)])
    return start_query(_classified(messages), checkpoint, trigger, batch_fn=writer)


CALL_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("caller", T.StringType()),
        T.StructField("callee", T.StringType()),
        T.StructField("calltime", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("duration_s", T.IntegerType()),
        T.StructField("call_ts", T.TimestampNTZType()),
        T.StructField("month", T.StringType()),
        T.StructField("publish_ts", T.TimestampType()),
    ]
)
QUARANTINE = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())]
)
CELL_LOG = T.StructType(
    [T.StructField("row_key", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("family", T.StringType()),
     T.StructField("qualifier", T.StringType()), T.StructField("value", T.StringType())]
)


def read_call_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The call log with redelivered copies collapsed: one row per ``seq``.

    Copies are byte-for-byte equal, so ``distinct`` on the row collapses them.
    """
    return read_parquet_or_empty(spark, log_path, CALL_LOG).select(*CALL_LOG_COLUMNS).distinct()


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine with redelivered copies collapsed: ``seq, value, reason``."""
    return read_parquet_or_empty(spark, path, QUARANTINE).select("seq", "value", "reason").distinct()


def latest(rows: DataFrame, key_cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The last row of every key in the given order, with all columns."""
    rest = [c for c in rows.columns if c not in key_cols and c not in order]
    return rows.groupBy(*key_cols).agg(F.max(F.struct(*order, *rest)).alias("_last")).select(*key_cols, "_last.*")


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != "batch_id"] + [T.StructField("batch_id", T.LongType())])


def read_keyed(spark: SparkSession, path: str, schema: T.StructType, key_cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The keyed table that a log of batches describes: its newest snapshot and the batches since, last row per key.

    The snapshot's last batch is read again, in case it was being retried
    then; rows read twice change nothing.
    """
    rows = read_parquet_or_empty(spark, path, _with_batch(schema))
    through = newest_snapshot(spark, path)
    if through is not None:
        snapshot = spark.read.schema(_with_batch(schema)).parquet(f"{path}_snapshots/through={through}")
        rows = rows.where(F.col("batch_id") >= through).unionByName(snapshot)
    return latest(rows, key_cols, order)


def compact(spark: SparkSession, path: str, schema: T.StructType, key_cols: Sequence[str], order: Sequence[str]) -> None:
    """Write the keyed table as a snapshot beside its log, so that readers need only the batches since.

    Run it regularly beside the stream.  Batches up to the snapshot are no
    longer read and may be archived.
    """
    newest = read_parquet_or_empty(spark, path, _with_batch(schema)).agg(F.max("batch_id")).first()[0]
    if newest is not None and newest != newest_snapshot(spark, path):
        rows = read_keyed(spark, path, schema, key_cols, order).where(F.col("batch_id") <= newest)
        rows.write.mode("overwrite").parquet(f"{path}_snapshots/through={newest}")


def keyed_store(spark: SparkSession, log_path: str) -> DataFrame:
    """The keyed call table over the ingested log: latest message per call, however late."""
    return read_keyed(spark, log_path, CALL_LOG, CALL_KEY, ("seq",)).select(*CALL_KEY, "duration", "duration_s", "seq")


def compact_calls(spark: SparkSession, log_path: str) -> None:
    """Snapshot the keyed call table of :func:`keyed_store`."""
    compact(spark, log_path, CALL_LOG, CALL_KEY, ("seq",))


#: A topic's own order of its records, which need no message key.
TOPIC_ORDER = ("publish_ts", "kafka_partition", "kafka_offset")
TOPIC_CALLS = T.StructType([T.StructField(c, T.StringType()) for c in (*CALL_KEY, "duration")] + [
    T.StructField("duration_s", T.IntegerType()), T.StructField("publish_ts", T.TimestampType()),
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType())])


def ingest_topic(records: DataFrame, log_path: str, quarantine_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """:func:`ingest` for records without keys: only value, publish time, partition and offset are read."""
    def calls(found: DataFrame) -> DataFrame:
        accepted = found.where("reason IS NULL").withColumn("duration_s", duration_seconds("duration"))
        return latest(accepted.select(TOPIC_CALLS.names), CALL_KEY, TOPIC_ORDER)

    def rejects(found: DataFrame) -> DataFrame:
        return found.where("reason IS NOT NULL").select(*TOPIC_ORDER, "value", "reason")

    writer = split_writer([(calls, log_path), (rejects, quarantine_path)])
    return start_query(classify_messages(records, ("value",), TOPIC_ORDER), checkpoint, trigger, batch_fn=writer)


def topic_store(spark: SparkSession, log_path: str) -> DataFrame:
    """The keyed call table of :func:`ingest_topic`: the last record of each call in the topic's order."""
    return read_keyed(spark, log_path, TOPIC_CALLS, CALL_KEY, TOPIC_ORDER).select(TOPIC_CALLS.names)


def _distinct_messages(messages: DataFrame, watermark: str | None) -> DataFrame:
    """Each message once; its copies share ``seq`` and ``publish_ts``.

    Without a watermark every message counts however late it arrives, and the
    state keeps one small entry per message.  A watermark bounds the state and
    drops what was published longer before the newest message.
    """
    bounded = messages.withWatermark("publish_ts", watermark) if watermark else messages
    return bounded.dropDuplicates(["seq", "publish_ts"])


def publish_rate_stream(messages: DataFrame, watermark: str | None = None, width: str = "10 minutes") -> DataFrame:
    """Distinct messages and their text length per tumbling publish-time window.

    With a watermark and in ``append`` mode the query emits each window once, when the
    publish-time watermark passes its end; in ``update`` mode it emits a
    window whenever it grows, and a change log keeps the latest version, which
    also covers the windows still open when a bounded run ends.
    """
    distinct_msgs = _distinct_messages(messages, watermark)
    counts = distinct_msgs.groupBy(F.window("publish_ts", width).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("bytes"),
    )
    return counts.select(F.col("w.start").alias("window_start"), "messages", "bytes")


LATE_AFTER_S = 86400


def late_calls_stream(messages: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Accepted calls published more than ``late_after_s`` seconds after they took place.

    Stateless: a side report beside the call log; the calls themselves are kept.
    """
    calls = accepted_calls(messages).where(F.col("call_ts").isNotNull())
    lag = publish_lag_micros(F.col("publish_ts"), F.col("call_ts"))
    return calls.where(lag > late_after_s * 1_000_000).select(
        "seq", "caller", "calltime", "publish_ts", F.floor(lag / 1_000_000).cast("bigint").alias("lag_s")
    )


def _cells_of(classified: DataFrame) -> DataFrame:
    acc = classified.where(F.col("reason").isNull())
    cells = F.array(
        F.struct(F.lit("caller").alias("family"), F.lit("caller1").alias("qualifier"), F.col("caller").alias("value")),
        F.struct(F.lit("caller").alias("family"), F.lit("caller2").alias("qualifier"), F.col("callee").alias("value")),
        F.struct(F.lit("info").alias("family"), F.lit("calltime").alias("qualifier"), F.col("calltime").alias("value")),
        F.struct(F.lit("info").alias("family"), F.lit("duration").alias("qualifier"), F.col("duration").alias("value")),
    )
    return acc.select(row_key("caller", "callee", "calltime").alias("row_key"), "seq", F.inline(cells))


def cells_stream(messages: DataFrame) -> DataFrame:
    """Four store cells per accepted message, versioned by ``seq``."""
    return _cells_of(_classified(messages))


def ingest_cells(messages: DataFrame, cells_path: str, quarantine_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Write accepted messages to the cell store and rejects to a quarantine, one parse per batch."""
    writer = split_writer([(_cells_of, cells_path), (_rejects_of, quarantine_path)])
    return start_query(_classified(messages), checkpoint, trigger, batch_fn=writer)


def read_cell_store(spark: SparkSession, path: str) -> DataFrame:
    """Current store content: under each row key, the cells of its greatest ``seq``."""
    cells = read_parquet_or_empty(spark, path, CELL_LOG)
    # Every accepted message writes the same cells, so the newest value of each cell is that of the newest message.
    return cells.groupBy("row_key", "family", "qualifier").agg(F.max_by("value", "seq").alias("value"))


def compact_keyed_store(spark: SparkSession, log_path: str, table_path: str, buckets: int = 6) -> DataFrame:
    """Materialise the keyed call table of an ingested log as a salted, month-partitioned table.

    Run periodically beside the ingest stream; each run writes a new folder
    from the whole log, so readers of an earlier compaction are undisturbed.
    """
    write_salted(keyed_store(spark, log_path), table_path, buckets)
    return read_salted(spark, table_path)
