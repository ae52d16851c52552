"""Approximate answers with bounded error for very large logs.

Spark's sketches run as partial and final aggregates: HyperLogLog for distinct
counts, which stays small for groups with few values, and the
Greenwald-Khanna summary for quantiles, merged after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialtone.functions.values import is_month_key, month_of
from dialtone.sources.workspace import materialize


def approx_distinct_callees(accepted: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct callees per caller: ``caller, callees_est``.

    Distinct counts ignore repeats, so the sketch reads accepted messages
    directly and skips deduplicating calls.  With
    ``2 ** lg_k`` registers the relative standard deviation is below 1%.
    """
    est = accepted.groupBy("caller").agg(F.hll_sketch_estimate(F.hll_sketch_agg("callee", lg_k)).alias("est"))
    return est.select("caller", F.greatest(F.col("est"), F.lit(1)).cast("double").alias("callees_est"))


def approx_monthly_active_callers(keys: DataFrame, lg_k: int = 17) -> DataFrame:
    """Estimated distinct callers and exact calls per month: ``month, callers_est, calls``."""
    return keys.groupBy(month_of("calltime").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("caller", lg_k)).cast("double").alias("callers_est"),
        F.count(F.lit(1)).alias("calls"),
    )


def approx_duration_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of call duration per month: ``month, calls, p50, p90, p99``.

    The rank error of each quantile is at most ``calls / accuracy``.
    """
    timed = calls.where(F.col("duration_s").isNotNull())
    q = timed.groupBy(month_of("calltime").alias("month")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("month", "calls", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def top_callers(keys: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest callers by calls: ``caller, calls_est``.

    Counts are exact (a hash aggregate that combines map-side and spills
    when needed), and the top ``k`` is taken with a bounded per-task heap,
    so memory stays at ``k`` rows per task; exact counts meet any error
    budget.  Ties are broken by caller.
    """
    counts = keys.groupBy("caller").agg(F.count(F.lit(1)).alias("calls_est"))
    return counts.orderBy(F.col("calls_est").desc(), F.col("caller").asc()).limit(k)


def daily_caller_sketches(accepted: DataFrame, lg_k: int = 17) -> DataFrame:
    """A small summary of each day's callers, to be stored: ``month, day, callers``.

    A summary holds at most about ``2 ** lg_k`` hashes of 8 bytes and counts
    exactly up to that many callers.  Days of no valid month are left out.
    """
    return accepted.where(is_month_key("calltime")).groupBy(
        month_of("calltime").alias("month"), F.substring("calltime", 7, 2).alias("day")).agg(F.theta_sketch_agg("caller", lg_k).alias("callers"))


def span_callers(daily: DataFrame, lg_k: int = 17) -> DataFrame:
    """Distinct callers over every span of months, and those in both its first and last month, from daily summaries.

    Columns: ``from_month, to_month, callers_est, returning_est``.  The
    relative standard deviation is below 0.4 % of the span's callers.
    """
    monthly = materialize(daily.sparkSession, daily.groupBy("month").agg(F.theta_union_agg("callers", lg_k).alias("callers")), "spans/monthly")
    months = F.array(*(F.lit(row.month) for row in monthly.select("month").collect())).cast("array<string>")
    up_to = monthly.select(F.explode(F.filter(months, lambda m: m <= F.col("month"))).alias("from_month"), "month", "callers")
    span = Window.partitionBy("from_month").orderBy("month")
    spans = up_to.select(
        "from_month", "month", "callers", F.first("callers").over(span).alias("first"),
        F.theta_union_agg("callers", lg_k).over(span).alias("all"))
    return spans.select(
        "from_month", F.col("month").alias("to_month"), F.theta_sketch_estimate("all").cast("double").alias("callers_est"),
        F.theta_sketch_estimate(F.theta_intersection("first", "callers")).cast("double").alias("returning_est"))
