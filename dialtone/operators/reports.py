"""Reports over the keyed call table.

Every report counts distinct calls (call triples), never messages.  Inputs
are either call keys (``caller, callee, calltime``) or latest calls (keys
plus ``duration_s``), see :mod:`dialtone.operators.calls`.

Skew: one number may make a large share of all calls.  Counting reports
therefore aggregate in stages whose keys spread evenly (a call triple, a
caller-callee pair) before grouping by the hot key, and each stage is a hash
aggregate with map-side combining, so a hot caller ships one partial row per
map task instead of all of its calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtone.functions.values import (
    call_timestamp,
    epoch_seconds_utc,
    is_month_key,
    month_from_index,
    month_index,
    month_of,
)


def monthly_call_counts(keys: DataFrame) -> DataFrame:
    """Distinct outgoing calls per caller per month: ``caller, month, sum_count``.

    Only the caller is credited; the month is the first six characters of
    the call time, so a 30 February call still counts in ``201802``.
    """
    return keys.groupBy("caller", month_of("calltime").alias("month")).agg(F.count(F.lit(1)).alias("sum_count"))


def incoming_monthly_counts(keys: DataFrame) -> DataFrame:
    """Received calls per callee per month: ``callee, month, received_count``."""
    return keys.groupBy("callee", month_of("calltime").alias("month")).agg(F.count(F.lit(1)).alias("received_count"))


def pair_call_counts(keys: DataFrame) -> DataFrame:
    """Distinct calls per directed pair: ``caller, callee, call_count``.

    A to B and B to A are separate rows; not weighted and not limited in time.
    """
    return keys.groupBy("caller", "callee").agg(F.count(F.lit(1)).alias("call_count"))


def pair_monthly_counts(keys: DataFrame) -> DataFrame:
    """Directed pair counts per month: ``caller, callee, month, call_count``."""
    return keys.groupBy("caller", "callee", month_of("calltime").alias("month")).agg(
        F.count(F.lit(1)).alias("call_count")
    )


def _unordered(pairs: DataFrame) -> DataFrame:
    """Pair counts folded onto the unordered pair (smaller number first, binary order)."""
    a = F.least("caller", "callee")
    b = F.greatest("caller", "callee")
    return pairs.groupBy(a.alias("number_a"), b.alias("number_b")).agg(
        F.sum("call_count").alias("call_count"),
        F.sum(F.when(F.col("caller") == a, F.col("call_count")).otherwise(0)).alias("a_to_b"),
        F.sum(F.when((F.col("caller") == b) & (F.col("caller") != F.col("callee")), F.col("call_count")).otherwise(0)).alias("b_to_a"),
    )


def undirected_pair_counts(keys: DataFrame) -> DataFrame:
    """Calls between two numbers in either direction: ``number_a, number_b, call_count, a_to_b``.

    ``number_a`` is the smaller number in binary order; a self call gives
    ``number_a = number_b`` and counts in ``a_to_b``.
    """
    return _unordered(pair_call_counts(keys)).select("number_a", "number_b", "call_count", "a_to_b")


def reciprocal_pairs(keys: DataFrame) -> DataFrame:
    """Pairs of different numbers that called each other both ways: ``number_a, number_b, a_to_b, b_to_a``.

    One aggregate over the unordered pair, no self-join.
    """
    folded = _unordered(pair_call_counts(keys))
    return folded.where(
        (F.col("number_a") != F.col("number_b")) & (F.col("a_to_b") > 0) & (F.col("b_to_a") > 0)
    ).select("number_a", "number_b", "a_to_b", "b_to_a")


def top_callees_per_caller(keys: DataFrame, k: int = 3, spread: int = 32) -> DataFrame:
    """Each caller's ``k`` most called numbers: ``caller, rank, callee, call_count``.

    Ranked by count descending, then callee ascending in binary order; ranks
    have no gaps.  The ranking runs in two steps so that a caller with a huge
    number of callees is never sorted in one task: first the top ``k`` within
    each of ``spread`` callee hash groups, then the top ``k`` of those
    ``spread * k`` candidates.  Every pair lives in exactly one group, so the
    result is exact.
    """
    pairs = pair_call_counts(keys).withColumn("_g", F.pmod(F.xxhash64("callee"), F.lit(spread)))
    order = [F.col("call_count").desc(), F.col("callee").asc()]
    local = pairs.withColumn("_r", F.row_number().over(Window.partitionBy("caller", "_g").orderBy(*order)))
    candidates = local.where(F.col("_r") <= k).drop("_r", "_g")
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("caller").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("caller", F.col("rank").cast("int"), "callee", "call_count")


def distinct_callees_per_month(keys: DataFrame) -> DataFrame:
    """Different numbers each caller reached each month: ``caller, month, callees, calls``."""
    per_callee = keys.groupBy("caller", month_of("calltime").alias("month"), "callee").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_callee.groupBy("caller", "month").agg(
        F.count(F.lit(1)).alias("callees"), F.sum("n").cast("bigint").alias("calls")
    )


def monthly_duration_stats(calls: DataFrame) -> DataFrame:
    """Duration totals per caller per month from the latest duration of each call.

    Columns: ``caller, month, calls, timed_calls, total_duration_s, avg_duration_s``.
    """
    return calls.groupBy("caller", month_of("calltime").alias("month")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("duration_s").alias("timed_calls"),
        F.sum("duration_s").cast("bigint").alias("total_duration_s"),
        F.avg("duration_s").alias("avg_duration_s"),
    )


def monthly_counts_rollup(keys: DataFrame) -> DataFrame:
    """Caller-month counts with month subtotals and a grand total: ``level, caller, month, sum_count``."""
    monthly = monthly_call_counts(keys)
    rolled = monthly.rollup("month", "caller").agg(
        F.sum("sum_count").cast("bigint").alias("sum_count"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "caller_month").when(F.col("_gid") == 1, "month").otherwise("all")
    return rolled.select(level.alias("level"), "caller", "month", "sum_count")


def _valid_monthly(keys: DataFrame) -> DataFrame:
    monthly = monthly_call_counts(keys).where(is_month_key("month"))
    return monthly.withColumn("_mi", month_index("month"))


def caller_month_over_month(keys: DataFrame) -> DataFrame:
    """Each caller's month next to the previous calendar month: ``caller, month, calls, prev_calls, change``.

    The window holds one row per month a caller was active, so even the
    busiest caller's partition is bounded by the number of months.
    """
    monthly = _valid_monthly(keys)
    prev = Window.partitionBy("caller").orderBy("_mi").rangeBetween(-1, -1)
    out = monthly.withColumn("prev_calls", F.coalesce(F.sum("sum_count").over(prev), F.lit(0)).cast("bigint"))
    return out.select(
        "caller",
        "month",
        F.col("sum_count").alias("calls"),
        "prev_calls",
        (F.col("sum_count") - F.col("prev_calls")).alias("change"),
    )


def rolling_quarter_counts(keys: DataFrame) -> DataFrame:
    """Calls over the current and two preceding calendar months: ``caller, month, calls, calls_3m``."""
    monthly = _valid_monthly(keys)
    quarter = Window.partitionBy("caller").orderBy("_mi").rangeBetween(-2, 0)
    return monthly.select(
        "caller",
        "month",
        F.col("sum_count").alias("calls"),
        F.sum("sum_count").over(quarter).cast("bigint").alias("calls_3m"),
    )


def pair_first_last_call(keys: DataFrame) -> DataFrame:
    """First and last valid call time per directed pair: ``caller, callee, calls, first_call, last_call``."""
    ts = call_timestamp("calltime")
    return keys.groupBy("caller", "callee").agg(
        F.count(F.lit(1)).alias("calls"), F.min(ts).alias("first_call"), F.max(ts).alias("last_call")
    )


def hourly_call_profile(calls: DataFrame) -> DataFrame:
    """Calls and duration by hour of day over calls with a valid time: ``hour, calls, total_duration_s``."""
    timed = calls.select(call_timestamp("calltime").alias("ts"), "duration_s").where(F.col("ts").isNotNull())
    return timed.groupBy(F.hour("ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("duration_s").cast("bigint").alias("total_duration_s")
    )


def daily_call_volume(calls: DataFrame) -> DataFrame:
    """Calls, distinct callers and total duration per calendar day: ``day, calls, callers, total_duration_s``."""
    timed = calls.select("caller", F.to_date(call_timestamp("calltime")).alias("day"), "duration_s").where(
        F.col("day").isNotNull()
    )
    per_caller = timed.groupBy("day", "caller").agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration_s").alias("d"), F.count("duration_s").alias("dn")
    )
    return per_caller.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("calls"),
        F.count(F.lit(1)).alias("callers"),
        F.when(F.sum("dn") > 0, F.sum("d")).cast("bigint").alias("total_duration_s"),
    )


SESSION_GAP_S = 1800


def call_sessions(keys: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Bursts of each caller's calls separated by more than ``gap_s`` seconds of quiet.

    Columns: ``caller, session_start, session_end, calls``.

    Calls are first folded into (caller, ``gap_s``-wide time slot) groups by a
    hash aggregate.  Any two calls in one slot are less than ``gap_s`` apart,
    so a slot never splits a session.  The ordered pass then runs over
    occupied slots only, at most one per ``gap_s`` seconds of a caller's
    history however many calls they make, so no task has to sort the calls
    of a hot caller.
    """
    ts = call_timestamp("calltime")
    timed = keys.select("caller", ts.alias("ts")).where(F.col("ts").isNotNull())
    secs = epoch_seconds_utc(F.col("ts"))
    slots = timed.groupBy("caller", F.floor(secs / gap_s).alias("slot")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n")
    )
    by_caller = Window.partitionBy("caller").orderBy("slot")
    prev_last = F.lag("last_ts").over(by_caller)
    starts = slots.withColumn(
        "_new",
        F.when(prev_last.isNull(), 1)
        .when(epoch_seconds_utc(F.col("first_ts")) - epoch_seconds_utc(prev_last) > gap_s, 1)
        .otherwise(0),
    )
    numbered = starts.withColumn("_session", F.sum("_new").over(by_caller.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("caller", "_session").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum("n").cast("bigint").alias("calls"),
    ).drop("_session")


def number_roles(keys: DataFrame) -> DataFrame:
    """Calls made and received per number: ``tel, calls_made, calls_received``.

    Each call is exploded into its two roles and summed in one aggregate, so
    the calls are read once.
    """
    roles = F.array(
        F.struct(F.col("caller").alias("tel"), F.lit(1).alias("m"), F.lit(0).alias("r")),
        F.struct(F.col("callee").alias("tel"), F.lit(0).alias("m"), F.lit(1).alias("r")),
    )
    return keys.select(F.inline(roles)).groupBy("tel").agg(
        F.sum("m").cast("bigint").alias("calls_made"), F.sum("r").cast("bigint").alias("calls_received")
    )


def number_degrees(keys: DataFrame) -> DataFrame:
    """Calls and distinct partners in each direction: ``tel, out_calls, in_calls, out_partners, in_partners``.

    Built from pair counts, so each number's distinct partners are counted
    by a partial aggregate instead of gathering its partner set in one task.
    A self call counts on both sides.
    """
    pairs = pair_call_counts(keys)
    out = pairs.select(
        F.col("caller").alias("tel"),
        F.col("call_count").alias("out_calls"),
        F.lit(0).cast("bigint").alias("in_calls"),
        F.lit(1).alias("out_partners"),
        F.lit(0).alias("in_partners"),
    )
    inn = pairs.select(
        F.col("callee").alias("tel"),
        F.lit(0).cast("bigint").alias("out_calls"),
        F.col("call_count").alias("in_calls"),
        F.lit(0).alias("out_partners"),
        F.lit(1).alias("in_partners"),
    )
    return out.unionByName(inn).groupBy("tel").agg(
        F.sum("out_calls").cast("bigint").alias("out_calls"),
        F.sum("in_calls").cast("bigint").alias("in_calls"),
        F.sum("out_partners").cast("bigint").alias("out_partners"),
        F.sum("in_partners").cast("bigint").alias("in_partners"),
    )


def self_calls(calls: DataFrame) -> DataFrame:
    """Calls whose caller and callee are the same text: ``caller, calltime, duration_s``."""
    return calls.where(F.col("caller") == F.col("callee")).select("caller", "calltime", "duration_s")


def hot_caller_share(keys: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Callers holding at least ``threshold`` of all calls: ``caller, calls, share``.

    The total is a scalar subquery over the per-caller counts (whose shuffle
    is reused), so it needs neither a join nor a trip through the driver.
    """
    per_caller = keys.groupBy("caller").agg(F.count(F.lit(1)).alias("calls"))
    total = per_caller.agg(F.sum("calls")).scalar()
    share = F.col("calls") / total
    return per_caller.where(share >= F.lit(threshold)).select("caller", "calls", share.alias("share"))


def invalid_calltime_report(keys: DataFrame) -> DataFrame:
    """Calls whose time is not a real ``yyyyMMddHHmmss`` moment, by month text: ``month, bad_calls, example``."""
    bad = keys.where(call_timestamp("calltime").isNull())
    return bad.groupBy(month_of("calltime").alias("month")).agg(
        F.count(F.lit(1)).alias("bad_calls"), F.min("calltime").alias("example")
    )


def caller_churn(keys: DataFrame) -> DataFrame:
    """Callers active in a calendar month and silent in the next: ``month, churned, active, churn_rate``.

    Only valid ``yyyyMM`` months count; the last month of the data has no
    following month to compare with and is left out.  The per-caller pass holds one
    row per active month, and the last month is found on the per-month table
    (one row per month).
    """
    monthly = _valid_monthly(keys).select("caller", "_mi")
    following = Window.partitionBy("caller").orderBy("_mi")
    flagged = monthly.withColumn("_next", F.lead("_mi").over(following))
    churned = F.col("_next").isNull() | (F.col("_next") != F.col("_mi") + 1)
    per_month = flagged.groupBy("_mi").agg(
        F.sum(churned.cast("bigint")).alias("churned"), F.count(F.lit(1)).alias("active")
    )
    # One row per month: a window over the whole table is small by construction.
    last = F.max("_mi").over(Window.partitionBy(F.lit(0)))
    compared = per_month.withColumn("_last", last).where(F.col("_mi") < F.col("_last"))
    return compared.select(
        month_from_index("_mi").alias("month"), "churned", "active", (F.col("churned") / F.col("active")).alias("churn_rate")
    )


def pair_duration_totals(calls: DataFrame) -> DataFrame:
    """Latest durations per directed pair: ``caller, callee, calls, timed_calls, total_duration_s, avg_duration_s``."""
    return calls.groupBy("caller", "callee").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("duration_s").alias("timed_calls"),
        F.sum("duration_s").cast("bigint").alias("total_duration_s"),
        F.avg("duration_s").alias("avg_duration_s"),
    )


def callee_concentration(keys: DataFrame) -> DataFrame:
    """How concentrated each caller's calls are: ``caller, calls, callees, top_share, hhi``.

    ``top_share`` is the share of calls to the most called number and ``hhi``
    the sum of squared shares over all callees (1 for a caller with one
    callee, near 0 for one who spreads calls evenly over many).  Built from
    pair counts, so a caller's callees are combined map-side.
    """
    pairs = pair_call_counts(keys)
    per_caller = pairs.groupBy("caller").agg(
        F.sum("call_count").alias("calls"),
        F.count(F.lit(1)).alias("callees"),
        F.max("call_count").alias("top"),
        F.sum(F.col("call_count") * F.col("call_count")).alias("sq"),
    )
    return per_caller.select(
        "caller",
        F.col("calls").cast("bigint").alias("calls"),
        F.col("callees").cast("bigint").alias("callees"),
        (F.col("top") / F.col("calls")).alias("top_share"),
        (F.col("sq") / (F.col("calls") * F.col("calls"))).alias("hhi"),
    )


def partner_churn(keys: DataFrame) -> DataFrame:
    """Partners each caller gained and lost against the previous calendar month.

    Columns: ``caller, month, partners, gained, lost``, one row per caller and
    valid month in which the caller called anyone or had called someone the
    month before, up to the last month with any calls.  Every (caller, callee,
    month) is emitted once as "this month" and once as "the next month's
    previous month", and one aggregate compares the two, so no self-join is
    needed.
    """
    valid = keys.where(is_month_key(month_of("calltime")))
    present = valid.select("caller", "callee", month_index(month_of("calltime")).alias("_mi")).distinct()
    sides = F.array(
        F.struct(F.col("_mi").alias("mi"), F.lit(1).alias("cur"), F.lit(0).alias("prev")),
        F.struct((F.col("_mi") + 1).alias("mi"), F.lit(0).alias("cur"), F.lit(1).alias("prev")),
    )
    flags = present.select("caller", "callee", F.inline(sides)).groupBy("caller", "callee", "mi").agg(
        F.max("cur").alias("cur"), F.max("prev").alias("prev")
    )
    per_month = flags.groupBy("caller", "mi").agg(
        F.sum("cur").cast("bigint").alias("partners"),
        F.sum(((F.col("cur") == 1) & (F.col("prev") == 0)).cast("bigint")).alias("gained"),
        F.sum(((F.col("cur") == 0) & (F.col("prev") == 1)).cast("bigint")).alias("lost"),
    )
    last = per_month.where("partners > 0").agg(F.max("mi")).scalar()
    return per_month.where(F.col("mi") <= last).select("caller", month_from_index("mi").alias("month"), "partners", "gained", "lost")


def caller_reactivation(keys: DataFrame) -> DataFrame:
    """Callers who call again after at least one silent calendar month.

    Columns: ``month, caller, last_month, silent_months, calls``.  The window
    holds one row per month a caller was active.
    """
    before = F.lag("_mi").over(Window.partitionBy("caller").orderBy("_mi"))
    back = _valid_monthly(keys).withColumn("_last", before).where(F.col("_mi") - F.col("_last") > 1)
    return back.select(
        "month", "caller", month_from_index("_last").alias("last_month"),
        (F.col("_mi") - F.col("_last") - 1).cast("int").alias("silent_months"), F.col("sum_count").cast("bigint").alias("calls"),
    )
