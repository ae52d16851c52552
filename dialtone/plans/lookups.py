"""Jobs that answer lookup requests for a subscriber's calls over spans of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtone.operators import calls as C
from dialtone.operators import lookup as L
from dialtone.operators import reports as R
from dialtone.operators import store as T
from dialtone.operators.decode import accepted_messages
from dialtone.plans.call_reports import CALLS_SQL, java_hash_sql
from dialtone.sources.tables import read_messages, read_requests
from dialtone.sources.workspace import fresh_dir

# SQL: valid requests with month indexes (``req``) and their months (``req_months``).
REQUESTS_SQL = r"""
, rq AS (
  SELECT request_id, tel, start_time, end_time,
         CASE WHEN tel IS NULL THEN 'no_tel'
              WHEN start_time IS NULL OR NOT regexp_matches(substr(start_time, 1, 6), '^[0-9]{4}(0[1-9]|1[0-2])$') THEN 'bad_start'
              WHEN end_time IS NULL OR NOT regexp_matches(substr(end_time, 1, 6), '^[0-9]{4}(0[1-9]|1[0-2])$') THEN 'bad_end'
         END AS reason
  FROM lookup_requests),
req AS (
  SELECT request_id, tel,
         CAST(substr(start_time, 1, 4) AS INTEGER) * 12 + CAST(substr(start_time, 5, 2) AS INTEGER) - 1 AS a,
         CAST(substr(end_time, 1, 4) AS INTEGER) * 12 + CAST(substr(end_time, 5, 2) AS INTEGER) - 1 AS b
  FROM rq WHERE reason IS NULL),
req_months AS (
  SELECT request_id, tel, printf('%04d%02d', mi // 12, mi % 12 + 1) AS month
  FROM req, LATERAL (SELECT unnest(range(a, b + 1)) AS mi) WHERE a <= b)
"""

_REQ_ONLY = "WITH dummy AS (SELECT 1)" + REQUESTS_SQL

LOOKUP_REQUESTS_REJECTS_SQL = _REQ_ONLY + "SELECT request_id, reason FROM rq WHERE reason IS NOT NULL"

LOOKUP_CALL_COUNTS_SQL = CALLS_SQL + REQUESTS_SQL + """
SELECT r.request_id, CAST(greatest(r.b - r.a + 1, 0) AS INTEGER) AS months,
       (SELECT count(*) FROM req_months m JOIN calls c ON c.caller = m.tel AND c.month = m.month
        WHERE m.request_id = r.request_id) AS calls
FROM req r
"""

CALL_LOOKUP_BATCH_SQL = CALLS_SQL + REQUESTS_SQL + """
SELECT m.request_id, c.caller, c.callee, c.calltime, c.duration_s
FROM req_months m JOIN calls c ON c.caller = m.tel AND c.month = m.month
"""


MONTH_SCAN_RANGES_SQL = _REQ_ONLY + f"""
, s AS (
  SELECT request_id, tel, month,
         CAST(abs(xor({java_hash_sql("lpad(right(tel, 4), 4, '0')", 4)}, {java_hash_sql("month", 6)})) % 6 AS INTEGER) AS salt
  FROM req_months)
SELECT request_id, tel, month, salt, salt || '_' || tel || '_' || month AS start_row,
       salt || '_' || tel || '_' || month || '|' AS stop_row
FROM s
"""


def lookup_requests_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup requests that cannot be answered, with the reason."""
    return L.request_rejects(read_requests(spark, data_dir))


def month_scan_ranges(spark: SparkSession, data_dir: str, buckets: int = 6) -> DataFrame:
    """One salted store key range per request and month of its span."""
    return L.month_scan_ranges(read_requests(spark, data_dir), buckets)


def lookup_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months spanned and outgoing calls found for each valid request."""
    requests = read_requests(spark, data_dir)
    asked = L.requested_messages(accepted_messages(read_messages(spark, data_dir)), requests)
    return L.lookup_call_counts(requests, R.monthly_call_counts(asked.select(*C.CALL_KEY).distinct()))


def call_lookup_batch(spark: SparkSession, data_dir: str, rejects_to: str | None = None) -> DataFrame:
    """Each valid request's outgoing calls in every month of its span.

    Invalid requests are written with their reasons to the folder ``rejects_to``.
    """
    requests = read_requests(spark, data_dir)
    L.request_rejects(requests).write.parquet(rejects_to or fresh_dir(spark, "lookup_rejects"))
    asked = L.requested_messages(accepted_messages(read_messages(spark, data_dir)), requests)
    return L.calls_lookup(requests, C.upsert_calls(asked))


SALTED_CALL_LOOKUP_SQL = CALL_LOOKUP_BATCH_SQL


def salted_call_lookup(spark: SparkSession, data_dir: str, buckets: int = 6) -> DataFrame:
    """Answer the lookup requests from the salted, month-partitioned call table.

    Compacts the message log into the salted layout, then reads only the
    (month, salt) folders the requests need.  Same rows as
    :func:`call_lookup_batch`.
    """
    path = fresh_dir(spark, "salted_lookup")
    T.write_salted(C.latest_calls(read_messages(spark, data_dir)), path, buckets)
    return L.calls_lookup_salted(T.read_salted(spark, path), read_requests(spark, data_dir), buckets)


RECEIVED_CALL_LOOKUP_SQL = CALLS_SQL + REQUESTS_SQL + """
SELECT m.request_id, c.caller, c.callee, c.calltime, c.duration_s
FROM req_months m JOIN calls c ON c.callee = m.tel AND c.month = m.month
"""


def received_call_lookup(spark: SparkSession, data_dir: str, index: str | None = None, rejects_to: str | None = None,
                         buckets: int = 6) -> DataFrame:
    """Each valid request's received calls in every month of its span, from an index of received calls.

    ``index`` names the index of an earlier run; without it one is written.
    Invalid requests are written with their reasons to ``rejects_to``.
    """
    requests = read_requests(spark, data_dir)
    L.request_rejects(requests).write.parquet(rejects_to or fresh_dir(spark, "lookup_rejects"))
    if index is None:
        index = fresh_dir(spark, "received_index")
        T.write_received_index(C.latest_calls(read_messages(spark, data_dir)), index, buckets)
    return L.received_lookup(T.read_received_index(spark, index), requests, buckets)
