"""Pairs of numbers that call on a fixed schedule, as machines and alarms do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialtone.functions.values import call_timestamp, epoch_seconds_utc
from dialtone.sources.workspace import materialize

DAY = 86_400
#: A gap keeps the schedule if it differs from the usual one by this share of it at most.
TOLERANCE = 0.05
#: How many pairs may be reported by chance, over all pairs together.
FALSE_PAIRS = 0.01


def call_gaps(calls: DataFrame) -> DataFrame:
    """How often each gap between consecutive calls of a pair occurs: ``caller, callee, gap_s, times``.

    ``calls`` has ``caller, callee, at`` in seconds.  Calls are put in order
    within a pair and day; only the first and last of each day are then put in
    order over all days, so no task orders all calls of a busy pair.
    """
    pair = ["caller", "callee"]
    placed = calls.distinct().withColumn("day", F.floor(F.col("at") / DAY))
    within = placed.select(*pair, (F.col("at") - F.lag("at").over(Window.partitionBy(*pair, "day").orderBy("at"))).alias("gap_s"))
    days = placed.groupBy(*pair, "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    between = days.select(*pair, (F.col("first") - F.lag("last").over(Window.partitionBy(*pair).orderBy("day"))).alias("gap_s"))
    return within.unionAll(between).where("gap_s IS NOT NULL").groupBy(*pair, "gap_s").agg(F.count(F.lit(1)).alias("times"))


def _log_chance(gaps: Column, regular: Column, expected: Column) -> Column:
    """Upper bound (Chernoff) on the logarithm of the chance that so many of the gaps are regular, where a share ``expected`` would be."""
    share = regular / gaps
    others = F.when(regular < gaps, (1 - share) * F.log((1 - share) / (1 - expected))).otherwise(0.0)
    return F.when(share > expected, -gaps * (share * F.log(share / expected) + others)).otherwise(0.0)


def scheduled_pairs(keys: DataFrame) -> DataFrame:
    """Pairs whose calls follow each other at a fixed distance: ``caller, callee, calls, period_s, regular_share, log10_chance``.

    A schedule is one that at least half of the gaps keep, so the median gap
    names it.  Calls made at random at the pair's own rate have exponential
    gaps; a pair is reported if, among all pairs with a gap, fewer than
    ``FALSE_PAIRS`` would be as regular by chance.  ``log10_chance`` is the
    bound on that chance for the pair alone.

    Call times that name no moment are left out, and calls of one pair at the
    same second are one call.
    """
    calls = keys.select("caller", "callee", epoch_seconds_utc(call_timestamp("calltime")).alias("at")).where("at IS NOT NULL")
    # Different gaps add up to no more than the time covered: a pair has a few thousand in a year, however many calls.
    pairs = call_gaps(calls).groupBy("caller", "callee").agg(
        F.sum("times").alias("gaps"), F.sum(F.col("gap_s") * F.col("times")).alias("span_s"),
        F.expr("percentile(gap_s, 0.5, times)").alias("period_s"), F.collect_list(F.struct("gap_s", "times")).alias("found"))
    kept = F.filter("found", lambda g: F.abs(g["gap_s"] - F.col("period_s")) <= TOLERANCE * F.col("period_s"))
    pairs = pairs.select("caller", "callee", "gaps", "period_s", (F.col("span_s") / F.col("gaps")).alias("mean_s"),
                         F.aggregate(kept, F.lit(0).cast("long"), lambda n, g: n + g["times"]).alias("regular"))
    pairs = materialize(keys.sparkSession, pairs, "schedules/pairs")

    expected = F.exp(-(1 - TOLERANCE) * F.col("period_s") / F.col("mean_s")) - F.exp(-(1 + TOLERANCE) * F.col("period_s") / F.col("mean_s"))
    # The period was chosen among the pair's own gaps, so the chance counts once for each.
    chance = _log_chance(F.col("gaps"), F.col("regular"), expected) + F.log("gaps")
    tested = F.greatest(F.lit(pairs.count()), F.lit(1))
    return pairs.where((F.col("regular") >= F.col("gaps") / 2) & (chance + F.log(tested) < F.log(F.lit(FALSE_PAIRS)))).select(
        "caller", "callee", (F.col("gaps") + 1).alias("calls"), "period_s", (F.col("regular") / F.col("gaps")).alias("regular_share"),
        (chance / F.log(F.lit(10.0))).alias("log10_chance"))
