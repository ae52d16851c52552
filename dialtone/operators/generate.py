"""Reproducible generation of call tables and their JSON messages.

Calls are drawn between directory entries: the caller uniformly over
entries, the callee uniformly over the *other* entries (so a number calls
itself only when it is listed twice), a second uniformly in ``[start, end)``
and a duration uniformly in ``[0, 3000)``.  Each draw is a hash of
``(seed, id, draw number)``, so the rows do not depend on partitioning, and
there is no retry loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialtone.functions.values import pad_duration
from dialtone.sources.workspace import materialize

DEFAULT_START = dt.datetime(2018, 1, 1)
DEFAULT_END = dt.datetime(2019, 1, 1)
MAX_DURATION_S = 3000


def draw(seed: int, draw_no: int) -> Column:
    """A 60-bit non-negative pseudo-random integer for draw ``draw_no`` of row ``id``.

    The first fifteen hex digits of ``md5('<seed>:<id>:<draw_no>')``.
    """
    text = F.concat(F.lit(f"{seed}:"), F.col("id").cast("string"), F.lit(f":{draw_no}"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def index_entries(spark: SparkSession, entries: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Number the entries ``0..m-1`` in ``order_col`` order without a single-task window.

    Rows are range-partitioned by ``order_col`` and written to the work
    folder (so the partition ids are fixed), each partition's row count gives
    its offset (a table with one row per partition, broadcast), and rows are
    numbered within their partition.
    """
    ranged = materialize(spark, entries.repartitionByRange(order_col).withColumn("_part", F.spark_partition_id()), "entries")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    within = Window.partitionBy("_part").orderBy(order_col)
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        "idx", F.col("_off") + F.row_number().over(within) - 1
    )
    return numbered.drop("_part", "_off")


def _epoch_seconds(moment: dt.datetime) -> int:
    return int((moment - dt.datetime(1970, 1, 1)).total_seconds())


def _calltime_text(epoch_s: Column) -> Column:
    """``yyyyMMddHHmmss`` of a second count since 1970 read as UTC, independent of the session zone."""
    days = F.floor(epoch_s / 86400)
    rest = epoch_s - days * 86400
    day = F.date_from_unix_date(days.cast("int"))
    return F.format_string(
        "%04d%02d%02d%02d%02d%02d",
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(rest / 3600).cast("int"), F.floor(rest % 3600 / 60).cast("int"), (rest % 60).cast("int"),
    )


def generate_calls(spark: SparkSession, entries: DataFrame, n: int, seed: int = 42,
                   start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END) -> DataFrame:
    """``n`` random calls between directory entries: ``id, caller, callee, calltime, duration_s``.

    ``entries`` holds ``line_no, tel``; every entry counts, repeats included.
    Fewer than two entries is an error.
    """
    indexed = index_entries(spark, entries.select("line_no", "tel"))
    m = indexed.count()
    if m < 2:
        raise ValueError(f"need at least two directory entries to draw calls, found {m}")
    span = _epoch_seconds(end) - _epoch_seconds(start)
    if span <= 0:
        raise ValueError("end must be after start")
    ids = spark.range(n)
    i = F.pmod(draw(seed, 1), F.lit(m))
    j = F.pmod(i + 1 + F.pmod(draw(seed, 2), F.lit(m - 1)), F.lit(m))
    second = F.lit(_epoch_seconds(start)) + F.pmod(draw(seed, 3), F.lit(span))
    drawn = ids.select(
        "id", i.alias("_i"), j.alias("_j"), _calltime_text(second).alias("calltime"),
        F.pmod(draw(seed, 4), F.lit(MAX_DURATION_S)).cast("int").alias("duration_s"),
    )
    callers = indexed.select(F.col("idx").alias("_i"), F.col("tel").alias("caller"))
    callees = indexed.select(F.col("idx").alias("_j"), F.col("tel").alias("callee"))
    return drawn.join(callers, "_i").join(callees, "_j").select("id", "caller", "callee", "calltime", "duration_s")


def render_message(caller: Column, callee: Column, calltime: Column, duration_s: Column) -> Column:
    """The JSON text message of a call: four string fields, duration zero-padded.

    A NULL duration is written as JSON ``null``.
    """
    body = F.struct(
        caller.alias("call1"), callee.alias("call2"), calltime.alias("calltime"), pad_duration(duration_s).alias("duration")
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def publish_calls(calls: DataFrame) -> DataFrame:
    """Each call with its message text: ``caller, callee, calltime, value``."""
    return calls.select(
        "caller", "callee", "calltime",
        render_message(F.col("caller"), F.col("callee"), F.col("calltime"), F.col("duration_s")).alias("value"),
    )


def write_messages(messages: DataFrame, path: str) -> None:
    """Publish message texts to a folder, one message per line (a file-based topic)."""
    messages.select("value").write.mode("errorifexists").text(path)
