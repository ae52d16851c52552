"""Lookups of one subscriber's calls over a span of months.

A request names a number and two bounds; only the first six characters of
each bound count, so spans are whole months with both ends included.  In
the salted store layout a subscriber-month lives in one salt bucket, so a
request expands into one key range per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.values import is_month_key, month_from_index, month_index, month_of, salt_bucket

NO_TEL = "no_tel"
BAD_START = "bad_start"
BAD_END = "bad_end"


def _reason(requests: DataFrame):
    return (
        F.when(F.col("tel").isNull(), F.lit(NO_TEL))
        .when(~is_month_key("start_time"), F.lit(BAD_START))
        .when(~is_month_key("end_time"), F.lit(BAD_END))
    )


def request_rejects(requests: DataFrame) -> DataFrame:
    """Requests that cannot be answered: ``request_id, reason``; a reversed span is valid."""
    return requests.select("request_id", _reason(requests).alias("reason")).where(F.col("reason").isNotNull())


def valid_requests(requests: DataFrame) -> DataFrame:
    """Answerable requests with month indexes of their bounds: ``request_id, tel, first_mi, last_mi``."""
    return requests.where(_reason(requests).isNull()).select(
        "request_id",
        "tel",
        month_index(month_of("start_time")).alias("first_mi"),
        month_index(month_of("end_time")).alias("last_mi"),
    )


def request_months(requests: DataFrame) -> DataFrame:
    """One row per valid request and month of its span: ``request_id, tel, month``.

    A start month after the end month gives no rows (``sequence`` would count
    down instead, so those spans are filtered first).
    """
    valid = valid_requests(requests).where(F.col("first_mi") <= F.col("last_mi"))
    months = valid.select("request_id", "tel", F.explode(F.sequence("first_mi", "last_mi")).alias("mi"))
    return months.select("request_id", "tel", month_from_index("mi").alias("month"))


def month_scan_ranges(requests: DataFrame, buckets: int = 6) -> DataFrame:
    """Salted key range per request and month: ``request_id, tel, month, salt, start_row, stop_row``."""
    months = request_months(requests).withColumn("salt", salt_bucket("tel", "month", buckets))
    start = F.concat(F.col("salt").cast("string"), F.lit("_"), F.col("tel"), F.lit("_"), F.col("month"))
    return months.select(
        "request_id", "tel", "month", "salt", start.alias("start_row"), F.concat(start, F.lit("|")).alias("stop_row")
    )


def lookup_call_counts(requests: DataFrame, monthly: DataFrame) -> DataFrame:
    """Months spanned and outgoing calls found per valid request: ``request_id, months, calls``.

    Joins the request months to the monthly report (one row per caller and
    month) instead of to the calls, so a subscriber with many calls costs
    one row per month.
    """
    found = (
        request_months(requests)
        .join(monthly.select(F.col("caller").alias("tel"), "month", "sum_count"), ["tel", "month"])
        .groupBy("request_id")
        .agg(F.sum("sum_count").alias("found"))
    )
    valid = valid_requests(requests).select(
        "request_id", F.greatest(F.col("last_mi") - F.col("first_mi") + 1, F.lit(0)).cast("int").alias("months")
    )
    return valid.join(found, "request_id", "left").select(
        "request_id", "months", F.coalesce("found", F.lit(0)).cast("bigint").alias("calls")
    )


#: Requests for one number and month that one task answers; more are dealt with the calls over several.
REQUESTS_TOGETHER = 100


def _answers(calls: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """Each request of ``asked`` (``request_id, *keys``) with every call that has its keys.

    Many requests may ask for a number with many calls, and each gets rows of
    its own.  Such a number's calls are dealt into pieces, more for more
    requests, so that no task writes all its rows; requests are matched in
    lists of at most ``REQUESTS_TOGETHER`` different ids.
    """
    block = F.floor(F.col("request_id") / REQUESTS_TOGETHER)
    lists = asked.groupBy(*keys, block.alias("block")).agg(F.collect_list("request_id").alias("ids"))
    busy = asked.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / REQUESTS_TOGETHER).cast("int").alias("pieces")).where("pieces > 1")
    dealt = calls.join(busy, keys, "left").withColumn("piece", F.coalesce(F.pmod(F.xxhash64("caller", "callee", "calltime"), "pieces"), F.lit(0)).cast("int"))
    spread = lists.join(busy, keys, "left").withColumn("piece", F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1)))
    found = dealt.join(spread.select(*keys, "piece", "ids"), [*keys, "piece"])
    return found.select(F.explode("ids").alias("request_id"), "caller", "callee", "calltime", "duration_s")


def calls_lookup(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """A subscriber's outgoing calls in every month of each request.

    Columns: ``request_id, caller, callee, calltime, duration_s``.  An
    equi-join on (number, month); overlapping requests each get their own
    rows.  When ``calls`` is a month-partitioned table the month join key
    lets the scan skip other months.
    """
    months = request_months(requests).select("request_id", F.col("tel").alias("caller"), "month")
    return _answers(calls.withColumn("month", month_of("calltime")), months, ["caller", "month"])


def requested_messages(accepted: DataFrame, requests: DataFrame) -> DataFrame:
    """The accepted messages of the callers and months that the requests ask for.

    Caller and month are the same for all messages of a call, so a lookup
    needs to reduce only these messages to calls.
    """
    wanted = request_months(requests).select(F.col("tel").alias("caller"), "month").distinct()
    return accepted.withColumn("month", month_of("calltime")).join(wanted, ["caller", "month"], "left_semi").select(*accepted.columns)


def received_lookup(index: DataFrame, requests: DataFrame, buckets: int = 6) -> DataFrame:
    """A subscriber's received calls in every month of each request, from an index of received calls.

    Month and the callee's salt are join keys, so Spark reads only the index
    folders that the requests touch.  Columns as in :func:`calls_lookup`.
    """
    keyed = month_scan_ranges(requests, buckets).select("request_id", F.col("tel").alias("callee"), "month", "salt")
    return _answers(index, keyed, ["callee", "month", "salt"])


def calls_lookup_salted(salted: DataFrame, requests: DataFrame, buckets: int = 6) -> DataFrame:
    """:func:`calls_lookup` over a month/salt-partitioned call table.

    Month and salt are join keys, so Spark reads only the partition folders
    that the requests touch.
    """
    keyed = month_scan_ranges(requests, buckets).select("request_id", F.col("tel").alias("caller"), "month", "salt")
    return _answers(salted, keyed, ["caller", "month", "salt"])
