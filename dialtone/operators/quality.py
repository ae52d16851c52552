"""Data-quality accounts of the message log: redelivery, replays, corrections, drift.

Redelivered rows are byte-for-byte copies sharing a ``seq``.  Each account
first collapses rows to one per ``seq`` (or per ``seq`` and key) with a
hash aggregate that combines map-side, then aggregates again per reporting
key, so a message delivered many times never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.values import call_timestamp, epoch_seconds_utc, month_of
from dialtone.functions.wire import MALFORMED, MISSING_FIELD, SHORT_CALLTIME, WIRE_FIELDS, json_members
from dialtone.operators.decode import classify_messages

_OK = "accepted"
_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts):
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts) if isinstance(ts, str) else ts) / _MICROS_PER_DAY).cast("int"))


def message_quality_summary(messages: DataFrame) -> DataFrame:
    """Per UTC day of ``publish_ts``: delivered rows, distinct messages, redelivered, accepted and rejects by reason."""
    classified = classify_messages(messages, keep=("publish_ts",)).select(
        "seq", utc_day("publish_ts").alias("day"),
        F.coalesce("reason", F.lit(_OK)).alias("reason"),
    )
    per_seq = classified.groupBy("day", "seq", "reason").agg(F.count(F.lit(1)).alias("n"))
    def count_if(reason: str):
        return F.sum((F.col("reason") == reason).cast("bigint")).alias(reason)

    daily = per_seq.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        count_if(_OK), count_if(MALFORMED), count_if(MISSING_FIELD), count_if(SHORT_CALLTIME),
    )
    return daily.select(
        "day", "rows", "messages", (F.col("rows") - F.col("messages")).alias("redelivered"),
        _OK, MALFORMED, MISSING_FIELD, SHORT_CALLTIME,
    )


def _accepted_seqs(messages: DataFrame) -> DataFrame:
    """One row per accepted ``seq``: ``seq, caller, callee, calltime, duration``."""
    acc = classify_messages(messages).where(F.col("reason").isNull()).drop("reason")
    return acc.distinct()


def correction_audit(messages: DataFrame) -> DataFrame:
    """Calls whose duration text changed in a later message, with first and final duration.

    Columns: ``caller, callee, calltime, messages, durations, first_duration, final_duration, final_seq``.
    """
    acc = _accepted_seqs(messages)
    per_text = acc.groupBy("caller", "callee", "calltime", "duration").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")
    )
    per_call = per_text.groupBy("caller", "callee", "calltime").agg(
        F.sum("n").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("durations"),
        F.min_by("duration", "lo").alias("first_duration"),
        F.max_by("duration", "hi").alias("final_duration"),
        F.max("hi").alias("final_seq"),
    )
    return per_call.where(F.col("durations") >= 2)


def duplicate_message_summary(messages: DataFrame) -> DataFrame:
    """One row: ``rows, messages, accepted, calls, replayed_calls, corrected_calls``.

    One chain of aggregates over a single parse of the log: per message (which
    collapses redelivered copies), per call and duration text, per call, then
    one global row.  Rejected messages ride along under a separate flag, so no
    branch filters below a shared aggregate and the log is read once.
    """
    classified = classify_messages(messages).withColumn("acc", F.col("reason").isNull())
    per_seq = classified.groupBy("seq", "acc", "caller", "callee", "calltime", "duration").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_text = per_seq.groupBy("acc", "caller", "callee", "calltime", "duration").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("seqs")
    )
    per_call = per_text.groupBy("acc", "caller", "callee", "calltime").agg(
        F.sum("rows").alias("rows"), F.sum("seqs").alias("seqs"), F.count(F.lit(1)).alias("texts")
    )
    acc = F.col("acc")
    totals = per_call.agg(
        F.sum("rows").alias("rows"),
        F.sum("seqs").alias("messages"),
        F.sum(F.when(acc, F.col("seqs")).otherwise(0)).alias("accepted"),
        F.sum(acc.cast("bigint")).alias("calls"),
        F.sum((acc & (F.col("seqs") >= 2)).cast("bigint")).alias("replayed_calls"),
        F.sum((acc & (F.col("texts") >= 2)).cast("bigint")).alias("corrected_calls"),
    )
    cols = ["rows", "messages", "accepted", "calls", "replayed_calls", "corrected_calls"]
    return totals.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def offset_gap_check(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset bounds, distinct offsets, missing offsets and repeated rows."""
    per_offset = messages.groupBy("kafka_partition", "kafka_offset").agg(F.count(F.lit(1)).alias("n"))
    per_part = per_offset.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("min_offset"), F.max("kafka_offset").alias("max_offset"),
        F.count(F.lit(1)).alias("offsets"), F.sum("n").alias("rows"),
    )
    return per_part.select(
        "kafka_partition", "min_offset", "max_offset", "offsets",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("offsets")).alias("missing"),
        (F.col("rows") - F.col("offsets")).cast("bigint").alias("repeated_rows"),
    )


# Lag buckets: (name, upper bound in seconds, exclusive); the last bucket is open.
LAG_BUCKETS = (("early", 0), ("minute", 60), ("hour", 3600), ("day", 86400), ("month", 2592000))


def publish_lag_micros(publish_ts, call_ts):
    """Microseconds from a call (zone-less time read as UTC) to its publication."""
    return F.unix_micros(publish_ts) - epoch_seconds_utc(call_ts) * 1_000_000


def late_arrival_report(messages: DataFrame) -> DataFrame:
    """Accepted messages by call month and publication lag bucket: ``month, bucket, messages``."""
    acc = classify_messages(messages, keep=("publish_ts",)).where(F.col("reason").isNull())
    timed = acc.select("seq", "publish_ts", "calltime", call_timestamp("calltime").alias("ts")).where(
        F.col("ts").isNotNull()
    ).distinct()
    lag = publish_lag_micros(F.col("publish_ts"), F.col("ts"))
    bucket = None
    for name, bound in LAG_BUCKETS:
        bucket = (F.when(lag < bound * 1_000_000, F.lit(name)) if bucket is None
                  else bucket.when(lag < bound * 1_000_000, F.lit(name)))
    bucket = bucket.otherwise(F.lit("later"))
    return timed.groupBy(month_of("calltime").alias("month"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def extra_key_report(messages: DataFrame) -> DataFrame:
    """Top-level JSON keys other than the four call fields: ``key_name, messages, max_length``.

    ``max_length`` is the longest JSON text of the key's value (strings with
    their quotes), counted in characters.
    """
    members = messages.select("seq", F.explode(json_members("value")).alias("key_name", "v"))
    extra = members.where(~F.col("key_name").isin(*WIRE_FIELDS))
    per_seq = extra.groupBy("key_name", "seq").agg(F.max(F.length(F.to_json("v"))).alias("len"))
    return per_seq.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("messages"), F.max("len").cast("int").alias("max_length")
    )
