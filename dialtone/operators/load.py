"""Calls in progress at the same moment, on the whole network or for each number.

A call adds one at its start and takes one away at its end.  These steps are
summed per second and then per day, so that the running total of a day needs
only that day's seconds and the calls still open at midnight: no task ever
orders all calls of a busy number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialtone.functions.values import call_timestamp, epoch_seconds_utc
from dialtone.sources.workspace import materialize

_DAY_S = 86400


def _day(second: Column) -> Column:
    return F.floor(second / _DAY_S).cast("int")


def _moment(second: Column) -> Column:
    """Seconds since 1970 as a timestamp without zone."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(_day(second), F.lit(0), F.lit(0), F.pmod(second, F.lit(_DAY_S)))


def _steps(calls: DataFrame, *keys: Column) -> DataFrame:
    """The start (+1) and end (-1) of every call with a real time and a positive duration: ``*keys, at, step``."""
    timed = calls.withColumn("_start", epoch_seconds_utc(call_timestamp("calltime"))).where("_start IS NOT NULL AND duration_s > 0")
    both = timed.withColumn("step", F.explode(F.array(F.lit(1), F.lit(-1))))
    at = F.when(F.col("step") == 1, F.col("_start")).otherwise(F.col("_start") + F.col("duration_s"))
    return both.select(*keys, at.alias("at"), "step")


def _in_progress(steps: DataFrame, *keys: str) -> DataFrame:
    """Calls in progress from each second at which that number changes, and from each midnight: ``*keys, day, at, calls``."""
    steps = steps.groupBy(*keys, "at").agg(F.sum("step").alias("step")).withColumn("day", _day(F.col("at")))
    steps = materialize(steps.sparkSession, steps, "load/steps")
    by_day = Window.partitionBy(*keys).orderBy("day")
    days = steps.groupBy(*keys, "day").agg(F.sum("step").alias("step")).select(
        *keys, "day", F.sum("step").over(by_day).alias("open"), F.lead("day").over(by_day).alias("next"))
    midnights = days.where("open > 0").select(*keys, F.col("open").alias("step"), F.explode(F.sequence(F.col("day") + 1, "next")).alias("day"))
    midnights = midnights.withColumn("at", F.col("day").cast("bigint") * _DAY_S)
    within_day = Window.partitionBy(*keys, "day").orderBy("at")
    return steps.unionByName(midnights).select(*keys, "day", "at", F.sum("step").over(within_day).alias("calls"))


def _peak(levels: DataFrame, *keys: str) -> DataFrame:
    top = levels.groupBy(*keys).agg(F.max(F.struct("calls", (-F.col("at")).alias("before"))).alias("top"))
    return top.select(*keys, F.col("top.calls").alias("peak_calls"), _moment(-F.col("top.before")).alias("peak_start"))


def simultaneous_calls(calls: DataFrame) -> DataFrame:
    """Numbers that were in two or more calls at once: ``tel, peak_calls, peak_start`` (the earliest such moment)."""
    tel = F.explode(F.array_distinct(F.array("caller", "callee"))).alias("tel")
    return _peak(_in_progress(_steps(calls, tel), "tel"), "tel").where("peak_calls > 1")


def daily_peak_load(calls: DataFrame) -> DataFrame:
    """The most calls in progress at once on each day with a call: ``day, peak_calls, peak_start``.

    A call past midnight counts on the next day too.  Midnight totals are
    ordered in one task, one row for each calendar day.
    """
    peaks = _peak(_in_progress(_steps(calls)), "day").where("peak_calls > 0")
    return peaks.withColumn("day", F.date_from_unix_date("day"))
