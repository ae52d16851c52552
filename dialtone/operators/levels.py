"""Periods of steady level in each caller's monthly call volume."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.values import is_month_key
from dialtone.sources.workspace import materialize

#: A stretch between two cuts lasts so many months at least.
SHORTEST = 3
#: What a cut costs, as a multiple of the caller's average monthly count.
CUT_COST = 10


def steady_stretches(counts: list[int]) -> list[tuple[int, int]]:
    """The stretches ``(first, end)`` that fit ``counts`` best, ``end`` exclusive.

    Least is the sum of squared distances from each stretch's average plus
    the cost of the cuts; of equal sums the fewest cuts win, then the earliest.
    Sums are compared as whole numbers: all are multiplied by a number that
    every possible length divides.
    """
    n = len(counts)
    scale = math.lcm(*range(1, n + 1))
    cut_cost = CUT_COST * sum(counts) * (scale // n)
    sums, squares = [0], [0]
    for count in counts:
        sums.append(sums[-1] + count)
        squares.append(squares[-1] + count * count)

    def spread(first: int, end: int) -> int:
        return scale * (squares[end] - squares[first]) - scale // (end - first) * (sums[end] - sums[first]) ** 2

    best = {end: (spread(0, end), 0, ()) for end in range(min(SHORTEST, n), n + 1)}
    for end in range(2 * SHORTEST, n + 1):
        best[end] = min([best[end]] + [
            (best[cut][0] + spread(cut, end) + cut_cost, best[cut][1] + 1, best[cut][2] + (cut,))
            for cut in range(SHORTEST, end - SHORTEST + 1)])
    cuts = [0, *best[n][2], n]
    return list(zip(cuts, cuts[1:]))


def volume_levels(monthly: DataFrame) -> DataFrame:
    """Each caller's stretches of steady volume: ``caller, from_month, to_month, avg_calls``.

    ``monthly`` has ``caller, month, sum_count``.  The first and last month
    of the log may be incomplete and are left out; a month without calls
    counts as 0.  A task holds one number per month for a caller, not its calls.
    """
    spark = monthly.sparkSession
    monthly = materialize(spark, monthly.where(is_month_key("month")), "levels/monthly")
    months = [row.month for row in monthly.select("month").distinct().orderBy("month").collect()][1:-1]

    @F.pandas_udf("array<struct<first int, end int, avg_calls double>>")
    def stretches(places: pd.Series, sums: pd.Series) -> pd.Series:
        found = []
        for at, values in zip(places, sums):
            counts = [0] * len(months)
            for place, value in zip(at, values):
                counts[int(place) - 1] = int(value)
            found.append([{"first": a + 1, "end": b, "avg_calls": sum(counts[a:b]) / (b - a)} for a, b in steady_stretches(counts)])
        return pd.Series(found, dtype=object)

    named = F.array(*map(F.lit, months)).cast("array<string>")
    series = monthly.select("caller", "sum_count", F.array_position(named, F.col("month")).alias("place")).where("place > 0").groupBy(
        "caller").agg(F.collect_list(F.struct("place", "sum_count")).alias("m"))
    return series.select("caller", F.inline(stretches("m.place", "m.sum_count"))).select(
        "caller", F.get(named, F.col("first") - 1).alias("from_month"), F.get(named, F.col("end") - 1).alias("to_month"), "avg_calls")
