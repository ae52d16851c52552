"""Reports that follow calls or messages in the order of time.

Neither orders all rows of a busy number in one task: calls are followed
within a pair and day, talk time within a caller, month and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialtone.functions.values import call_timestamp, duration_seconds, epoch_seconds_utc, month_of
from dialtone.operators.calls import CALL_KEY
from dialtone.sources.workspace import materialize

DAY = 86_400
HOUR = 3_600


def returned_calls(keys: DataFrame) -> DataFrame:
    """How many received calls each number returns within 24 hours: ``tel, received, returned, avg_delay_s``.

    A call back also returns earlier calls of that day, so each call is placed
    in its own day and, as a possible answer, in the day before.
    """
    forth = F.col("caller") < F.col("callee")
    calls = keys.where("caller != callee").select(
        "callee", F.least("caller", "callee").alias("a"), F.greatest("caller", "callee").alias("b"), forth.alias("forth"),
        epoch_seconds_utc(call_timestamp("calltime")).alias("at")).where("at IS NOT NULL")
    day = F.floor(F.col("at") / DAY)
    placed = calls.select("*", F.explode(F.array(day, day - 1)).alias("day"))
    later = Window.partitionBy("a", "b", "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    answer = F.when(F.col("forth"), F.min(F.when(~F.col("forth"), F.col("at"))).over(later)).otherwise(
        F.min(F.when(F.col("forth"), F.col("at"))).over(later))
    delays = placed.select("callee", "day", "at", (answer - F.col("at")).alias("delay")).where(F.col("day") == day)
    delay = F.when(F.col("delay") <= DAY, F.col("delay"))
    return delays.groupBy(F.col("callee").alias("tel")).agg(
        F.count(F.lit(1)).alias("received"), F.count(delay).alias("returned"), F.avg(delay).alias("avg_delay_s"))


def talk_time_limits(accepted: DataFrame, limit: int = 18_000) -> DataFrame:
    """When a caller's talk time in a month first reached ``limit`` seconds, as it was known then.

    Columns: ``caller, month, reached_at, reached_s, final_s``.  ``accepted``
    needs ``publish_ts``.  Each message changes the talk time by what it adds
    to its call's duration before; a correction may lower it, a copy adds 0.
    Sums per hour tell in which hour the limit was reached, and only that
    hour's messages are looked at one by one.
    """
    spoken = accepted.select(*CALL_KEY, "publish_ts", "seq", F.coalesce(duration_seconds("duration"), F.lit(0)).cast("bigint").alias("s"))
    of_call = Window.partitionBy(*CALL_KEY).orderBy("publish_ts", "seq")
    hour = F.floor(F.unix_seconds("publish_ts") / HOUR)
    changes = spoken.select(
        "caller", month_of("calltime").alias("month"), hour.alias("hour"), "publish_ts", "seq",
        (F.col("s") - F.coalesce(F.lag("s").over(of_call), F.lit(0))).alias("added")).where("added != 0")
    in_hour = Window.partitionBy("caller", "month", "hour").orderBy("publish_ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    changes = materialize(accepted.sparkSession, changes.withColumn("so_far", F.sum("added").over(in_hour)), "talk_time/changes")

    of_month = Window.partitionBy("caller", "month")
    hours = changes.groupBy("caller", "month", "hour").agg(F.sum("added").alias("added"), F.max("so_far").alias("most")).select(
        "caller", "month", "hour", "most", F.sum("added").over(of_month).alias("final_s"),
        (F.sum("added").over(of_month.orderBy("hour")) - F.col("added")).alias("before"))
    first = hours.where(F.col("before") + F.col("most") >= limit).groupBy("caller", "month").agg(
        F.min(F.struct("hour", "before", "final_s")).alias("h")).select("caller", "month", "h.*")
    total = F.col("before") + F.col("so_far")
    reached = changes.join(first, ["caller", "month", "hour"]).where(total >= limit).groupBy("caller", "month", "final_s").agg(
        F.min(F.struct("publish_ts", "seq", total.alias("total"))).alias("r"))
    return reached.select("caller", "month", F.col("r.publish_ts").alias("reached_at"), F.col("r.total").alias("reached_s"), "final_s")
