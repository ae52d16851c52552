"""Running counts of a stream in which every key counts once, however often and late it comes.

The keys that have been counted lie in a table, not in the stream's state.
Keys that occur together in time share a bucket, so a micro-batch is compared
only with the few buckets it touches.  What is new is counted once and added
as a row of sums for the batch; readers add the rows up.

Both tables are logs with one ``batch_id`` partition for each micro-batch,
which a retried batch replaces; a batch reads only what was written before it.
:func:`merge_batches`, run now and then beside the stream, merges earlier
batches into a snapshot, so that reading does not slow down as a log grows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from dialtone.functions.values import is_month_key, month_of
from dialtone.operators.calls import CALL_KEY
from dialtone.sources.workspace import newest_snapshot, read_parquet_or_empty
from dialtone.streaming.jobs import accepted_calls, rejected, start_query, write_batch_partition

BUCKETS = 64

_BATCH = T.StructField("batch_id", T.LongType())


def _logged(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows of a log, or those from before a batch: the newest snapshot and the batches since."""
    rows = read_parquet_or_empty(spark, path, T.StructType([*schema.fields, _BATCH]))
    through = newest_snapshot(spark, path)
    if through is not None:
        rows = rows.where(F.col("batch_id") >= through)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    rows = rows.drop("batch_id")
    return rows if through is None else rows.unionByName(spark.read.schema(schema).parquet(f"{path}_snapshots/through={through}"))


def merge_batches(spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Merge all batches but the newest, which might still be retried, into a snapshot beside the log."""
    newest = read_parquet_or_empty(spark, path, T.StructType([*schema.fields, _BATCH])).agg(F.max("batch_id")).first()[0]
    if newest and newest != newest_snapshot(spark, path):
        rows = merge(_logged(spark, path, schema, newest))
        by = ["bucket"] if "bucket" in schema.names else []
        rows = rows.repartition(*by) if by else rows
        rows.write.mode("overwrite").partitionBy(*by).parquet(f"{path}_snapshots/through={newest}")


def count_new(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str], together: Column) -> DataFrame:
    """The rows of a micro-batch whose keys no earlier batch had, one for each key; they are known from now on.

    ``together`` is what keys of one time have in common, such as their day.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64(together), F.lit(BUCKETS)).cast("int")
    rows = batch.dropDuplicates(list(keys)).withColumn("bucket", bucket).persist()
    try:
        # At most as many numbers as there are buckets.
        touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        known = _logged(spark, path, key_schema(*(rows.schema[k] for k in keys)), batch_id).where(F.col("bucket").isin(touched))
        fresh = rows.join(known.select(*keys), list(keys), "left_anti")
        fresh.withColumn("batch_id", F.lit(batch_id).cast("long")).repartition("bucket").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id", "bucket").parquet(path)
    finally:
        rows.unpersist()
    written = read_parquet_or_empty(spark, path, T.StructType([*rows.schema.fields, _BATCH]))
    return written.where(F.col("batch_id") == batch_id).drop("batch_id", "bucket")


def key_schema(*keys: T.StructField) -> T.StructType:
    """What later batches need of a key table; :func:`merge_batches` keeps no more."""
    return T.StructType([*keys, T.StructField("bucket", T.IntegerType())])


#: The key tables of counted calls and of counted messages.
KEYS = key_schema(*(T.StructField(c, T.StringType()) for c in CALL_KEY))
MESSAGE_KEYS = key_schema(T.StructField("seq", T.LongType()))


def sums(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The sums that a log of batches adds up to; its ``bigint`` columns are added, the others are the groups."""
    added = [f.name for f in schema.fields if isinstance(f.dataType, T.LongType)]
    groups = [f.name for f in schema.fields if f.name not in added]
    return _logged(spark, path, schema, before).groupBy(*groups).agg(*(F.sum(c).alias(c) for c in added)).select(schema.names)


def running_counts(rows: DataFrame, keys: Sequence[str], together: Column, groups: Sequence[str], name: str, root: str,
                   checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count the distinct keys of a stream by group; :func:`sums` of ``<root>/counts`` has the counts."""
    def add(batch: DataFrame, batch_id: int) -> None:
        fresh = count_new(batch, batch_id, f"{root}/keys", keys, together)
        write_batch_partition(fresh.groupBy(*groups).agg(F.count(F.lit(1)).alias(name)), f"{root}/counts", batch_id)

    return start_query(rows, checkpoint, trigger, batch_fn=add)


MONTHLY = T.StructType([T.StructField("caller", T.StringType()), T.StructField("month", T.StringType()), T.StructField("sum_count", T.LongType())])
PAIRS = T.StructType([T.StructField("caller", T.StringType()), T.StructField("callee", T.StringType()), T.StructField("call_count", T.LongType())])
REJECTS = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("reason", T.StringType()), T.StructField("rejects", T.LongType())])


def count_calls(messages: DataFrame, counts: T.StructType, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Calls by the groups of ``counts``, which is ``MONTHLY`` or ``PAIRS``; replays and corrections add nothing."""
    *groups, name = counts.names
    calls = accepted_calls(messages).select(*CALL_KEY, month_of("calltime").alias("month"))
    return running_counts(calls, CALL_KEY, F.substring("calltime", 1, 8), groups, name, root, checkpoint, trigger)


def count_rejects(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Rejected messages by publish hour (UTC) and reason, redeliveries counted once."""
    hours = rejected(messages).select("seq", "reason", F.window("publish_ts", "1 hour")["start"].alias("hour"))
    return running_counts(hours, ["seq"], F.col("hour"), ["hour", "reason"], "rejects", root, checkpoint, trigger)


WINDOWS = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("messages", T.LongType()), T.StructField("bytes", T.LongType())])
_PROGRESS = T.StructType([T.StructField("watermark", T.LongType()), _BATCH])
REPORTS = T.StructType([*WINDOWS.fields, _BATCH])


def _reached(spark: SparkSession, root: str, before: int | None = None):
    """The latest watermark in microseconds, of all batches or those before one, and the batch that set it."""
    rows = read_parquet_or_empty(spark, f"{root}/progress", _PROGRESS)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    return rows.agg(F.max("watermark").alias("watermark"), F.max("batch_id").alias("batch_id")).first()


def _end(width: str) -> Column:
    return F.unix_micros(F.col("window_start") + F.expr(f"INTERVAL {width}"))


def report_windows(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                   width: str = "10 minutes", delay: str = "0 seconds") -> StreamingQuery:
    """Report the distinct messages and their text length in each window of publish time once it is over.

    The watermark is the latest publish time less ``delay``.  It only times
    the reports: a message that comes later still counts, and its window is
    reported again.  ``<root>/reports`` keeps every report under the batch
    that made it; :func:`latest_reports` reads the last of each window.
    """
    rows = messages.select(
        "seq", "publish_ts", F.window("publish_ts", width)["start"].alias("window_start"), F.coalesce(F.length("value"), F.lit(0)).alias("chars"))

    def report(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = count_new(batch, batch_id, f"{root}/messages", ["seq"], F.to_date("window_start"))
        changed = fresh.groupBy("window_start").agg(F.count(F.lit(1)).alias("messages"), F.sum("chars").cast("long").alias("bytes"))
        write_batch_partition(changed, f"{root}/counts", batch_id)
        earlier = _reached(spark, root, batch_id)["watermark"]
        # Copies of earlier messages were published with them, so they cannot move the watermark.
        latest = fresh.agg(F.unix_micros(F.max("publish_ts") - F.expr(f"INTERVAL {delay}")).alias("watermark"))
        write_batch_partition(latest.select(F.greatest("watermark", F.lit(earlier).cast("long")).alias("watermark")), f"{root}/progress", batch_id)
        reached = _reached(spark, root)["watermark"]
        just_closed = F.lit(True) if earlier is None else _end(width) > earlier
        counted = sums(spark, f"{root}/counts", WINDOWS).join(changed.select("window_start", F.lit(True).alias("grown")), "window_start", "left")
        due = counted.where((_end(width) <= F.lit(reached)) & (just_closed | F.coalesce("grown", F.lit(False))))
        write_batch_partition(due.select(WINDOWS.names), f"{root}/reports", batch_id)

    return start_query(rows, checkpoint, trigger, batch_fn=report)


def report_open_windows(spark: SparkSession, root: str, width: str = "10 minutes") -> None:
    """When a stream has stopped, report the windows that no later message has closed."""
    reached = _reached(spark, root)
    if reached["batch_id"] is not None:
        still_open = sums(spark, f"{root}/counts", WINDOWS).where(_end(width) > F.lit(reached["watermark"]))
        write_batch_partition(still_open, f"{root}/open", reached["batch_id"])


def latest_reports(spark: SparkSession, root: str) -> DataFrame:
    """The last report of every window: ``window_start, messages, bytes``."""
    both = read_parquet_or_empty(spark, f"{root}/reports", REPORTS).unionByName(read_parquet_or_empty(spark, f"{root}/open", REPORTS))
    return both.groupBy("window_start").agg(F.max(F.struct("batch_id", "messages", "bytes")).alias("r")).select("window_start", "r.messages", "r.bytes")


#: When each call became known, and how many calls each daily report adds to a caller's month.
KNOWN_SINCE = key_schema(*(T.StructField(c, T.StringType()) for c in CALL_KEY), T.StructField("publish_ts", T.TimestampType()))
ENTRIES = T.StructType([T.StructField("month", T.StringType()), T.StructField("caller", T.StringType()),
                        T.StructField("reported_on", T.DateType()), T.StructField("calls", T.LongType())])


def _first_report(published: Column, month: Column) -> Column:
    """The day whose report, made at 00:00 UTC, is the first after the day of publication and after the month."""
    next_day = F.date_from_unix_date((F.floor(F.unix_seconds(published) / 86_400) + 1).cast("int"))
    first = F.make_date(F.substring(month, 1, 4).cast("int"), F.substring(month, 5, 2).cast("int"), F.lit(1))
    return F.greatest(next_day, F.add_months(first, 1))


def report_months(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the daily reports on closed months: what :func:`month_reports` reads.

    A call counts from its earliest message on.  Where messages come out of
    order and an earlier one arrives later, the call moves from the report it
    had entered to the earlier one.  No call is too late, and the stream itself
    keeps no state.
    """
    calls = accepted_calls(messages).where(is_month_key("calltime")).select(*CALL_KEY, "publish_ts")
    keys = list(CALL_KEY)

    def enter(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bucket = F.pmod(F.xxhash64(F.substring("calltime", 1, 8)), F.lit(BUCKETS)).cast("int")
        rows = batch.groupBy(*keys).agg(F.min("publish_ts").alias("publish_ts")).withColumn("bucket", bucket).persist()
        try:
            # At most as many numbers as there are buckets.
            touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
            known = _logged(spark, f"{root}/known", KNOWN_SINCE, batch_id).where(F.col("bucket").isin(touched)).groupBy(*keys).agg(
                F.min("publish_ts").alias("before"))
            earlier = rows.join(known, keys, "left").where("before IS NULL OR publish_ts < before")
            earlier.withColumn("batch_id", F.lit(batch_id).cast("long")).repartition("bucket").write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("batch_id", "bucket").parquet(f"{root}/known")
        finally:
            rows.unpersist()
        written = read_parquet_or_empty(spark, f"{root}/known", T.StructType([*earlier.schema.fields, _BATCH])).where(F.col("batch_id") == batch_id)
        month = month_of("calltime")
        moves = F.array(F.struct(_first_report(F.col("publish_ts"), month).alias("reported_on"), F.lit(1).alias("n")),
                        F.struct(_first_report(F.col("before"), month).alias("reported_on"), F.lit(-1).alias("n")))
        entries = written.select(month.alias("month"), "caller", F.inline(F.when(F.col("before").isNull(), F.slice(moves, 1, 1)).otherwise(moves)))
        write_batch_partition(entries.groupBy("month", "caller", "reported_on").agg(F.sum("n").alias("calls")), f"{root}/entries", batch_id)

    return start_query(calls, checkpoint, trigger, batch_fn=enter)


def month_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every report on a caller's closed month that differs from the one before: ``month, caller, reported_on, sum_count``."""
    entries = sums(spark, f"{root}/entries", ENTRIES).where("calls != 0")
    # One row for each day on which late calls came in, not for each call.
    so_far = Window.partitionBy("month", "caller").orderBy("reported_on")
    return entries.select("month", "caller", "reported_on", F.sum("calls").over(so_far).alias("sum_count"))
