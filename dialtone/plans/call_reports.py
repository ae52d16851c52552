"""Jobs that read the call message log and report on the keyed call table.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing runs until the caller acts on it.  The ``*_SQL``
constants state the same results in plain SQL over the raw tables; the test
suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtone.operators import calls as C
from dialtone.operators import load
from dialtone.operators import reports as R
from dialtone.operators import timing
from dialtone.operators.decode import accepted_messages
from dialtone.sources.exports import export_lines, tuple_line
from dialtone.sources.tables import read_messages
from dialtone.sources.workspace import fresh_dir, materialize

# SQL prefix: accepted messages (``msg``), call keys and the keyed call table
# (``calls``), written over the raw ``call_messages`` table.
CALLS_SQL = r"""
WITH msg AS (
  SELECT DISTINCT seq, value, publish_ts, kafka_partition, kafka_offset,
    CASE WHEN value IS NULL THEN 'malformed'
         WHEN NOT json_valid(value) THEN 'malformed'
         WHEN json_type(value) <> 'OBJECT' THEN 'malformed'
         WHEN json_extract_string(value, '$.call1') IS NULL OR json_extract_string(value, '$.call2') IS NULL
           OR json_extract_string(value, '$.calltime') IS NULL OR json_extract_string(value, '$.duration') IS NULL
           THEN 'missing_field'
         WHEN length(json_extract_string(value, '$.calltime')) < 6 THEN 'short_calltime'
    END AS reason
  FROM call_messages),
acc AS (
  SELECT seq, publish_ts,
         json_extract_string(value, '$.call1') AS caller,
         json_extract_string(value, '$.call2') AS callee,
         json_extract_string(value, '$.calltime') AS calltime,
         json_extract_string(value, '$.duration') AS duration
  FROM msg WHERE reason IS NULL),
calls AS (
  SELECT caller, callee, calltime, arg_max(duration, seq) AS duration,
         CASE WHEN regexp_matches(arg_max(duration, seq), '^\s*[+-]?[0-9]+\s*$')
              THEN TRY_CAST(regexp_replace(arg_max(duration, seq), '\s', '', 'g') AS INTEGER) END AS duration_s,
         max(seq) AS seq,
         substr(calltime, 1, 6) AS month,
         CASE WHEN regexp_matches(calltime, '^[0-9]{14}$') THEN try_strptime(calltime, '%Y%m%d%H%M%S') END AS call_ts
  FROM acc GROUP BY caller, callee, calltime)
"""



def java_hash_sql(expr: str, n: int) -> str:
    """SQL for the JVM string hash of an ``n``-character text, wrapped to 32 bits."""
    terms = " + ".join(f"CAST(unicode(substr({expr}, {i + 1}, 1)) AS BIGINT) * {31 ** (n - 1 - i)}" for i in range(n))
    return f"((({terms}) + 2147483648) % 4294967296 - 2147483648)"


MONTHLY_CALL_COUNTS_SQL = CALLS_SQL + """
SELECT caller, month, count(*) AS sum_count FROM calls GROUP BY caller, month
"""

CALLS_UPSERT_SQL = CALLS_SQL + """
SELECT caller, callee, calltime, duration, duration_s, seq FROM calls
"""

PAIR_CALL_COUNTS_SQL = CALLS_SQL + """
SELECT caller, callee, count(*) AS call_count FROM calls GROUP BY caller, callee
"""

INCOMING_MONTHLY_COUNTS_SQL = CALLS_SQL + """
SELECT callee, month, count(*) AS received_count FROM calls GROUP BY callee, month
"""

PAIR_MONTHLY_COUNTS_SQL = CALLS_SQL + """
SELECT caller, callee, month, count(*) AS call_count FROM calls GROUP BY caller, callee, month
"""

UNDIRECTED_PAIR_COUNTS_SQL = CALLS_SQL + """
SELECT least(caller, callee) AS number_a, greatest(caller, callee) AS number_b, count(*) AS call_count,
       count(*) FILTER (WHERE caller = least(caller, callee)) AS a_to_b
FROM calls GROUP BY 1, 2
"""

RECIPROCAL_PAIRS_SQL = CALLS_SQL + """
SELECT * FROM (
  SELECT least(caller, callee) AS number_a, greatest(caller, callee) AS number_b,
         count(*) FILTER (WHERE caller < callee) AS a_to_b,
         count(*) FILTER (WHERE caller > callee) AS b_to_a
  FROM calls WHERE caller <> callee GROUP BY 1, 2)
WHERE a_to_b > 0 AND b_to_a > 0
"""

TOP_CALLEES_PER_CALLER_SQL = CALLS_SQL + """
SELECT caller, CAST(rank AS INTEGER) AS rank, callee, call_count FROM (
  SELECT caller, callee, call_count,
         row_number() OVER (PARTITION BY caller ORDER BY call_count DESC, callee) AS rank
  FROM (SELECT caller, callee, count(*) AS call_count FROM calls GROUP BY caller, callee))
WHERE rank <= 3
"""

DISTINCT_CALLEES_PER_MONTH_SQL = CALLS_SQL + """
SELECT caller, month, count(DISTINCT callee) AS callees, count(*) AS calls FROM calls GROUP BY caller, month
"""

MONTHLY_DURATION_STATS_SQL = CALLS_SQL + """
SELECT caller, month, count(*) AS calls, count(duration_s) AS timed_calls,
       CAST(sum(duration_s) AS BIGINT) AS total_duration_s, avg(duration_s) AS avg_duration_s
FROM calls GROUP BY caller, month
"""

MONTHLY_COUNTS_ROLLUP_SQL = CALLS_SQL + """
SELECT 'caller_month' AS level, caller, month, count(*) AS sum_count FROM calls GROUP BY caller, month
UNION ALL SELECT 'month', NULL, month, count(*) FROM calls GROUP BY month
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM calls
"""

_VALID_MONTHLY_SQL = """
, m AS (
  SELECT caller, month, count(*) AS calls,
         CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 5, 2) AS INTEGER) - 1 AS mi
  FROM calls WHERE regexp_matches(month, '^[0-9]{4}(0[1-9]|1[0-2])$') GROUP BY caller, month)
"""

CALLER_MONTH_OVER_MONTH_SQL = CALLS_SQL + _VALID_MONTHLY_SQL + """
SELECT a.caller, a.month, a.calls, coalesce(b.calls, 0) AS prev_calls, a.calls - coalesce(b.calls, 0) AS change
FROM m a LEFT JOIN m b ON a.caller = b.caller AND b.mi = a.mi - 1
"""

ROLLING_QUARTER_COUNTS_SQL = CALLS_SQL + _VALID_MONTHLY_SQL + """
SELECT a.caller, a.month, a.calls, sum(b.calls) AS calls_3m
FROM m a JOIN m b ON a.caller = b.caller AND b.mi BETWEEN a.mi - 2 AND a.mi
GROUP BY a.caller, a.month, a.calls
"""

PAIR_FIRST_LAST_CALL_SQL = CALLS_SQL + """
SELECT caller, callee, count(*) AS calls, min(call_ts) AS first_call, max(call_ts) AS last_call
FROM calls GROUP BY caller, callee
"""

HOURLY_CALL_PROFILE_SQL = CALLS_SQL + """
SELECT CAST(hour(call_ts) AS INTEGER) AS hour, count(*) AS calls, CAST(sum(duration_s) AS BIGINT) AS total_duration_s
FROM calls WHERE call_ts IS NOT NULL GROUP BY 1
"""

DAILY_CALL_VOLUME_SQL = CALLS_SQL + """
SELECT CAST(call_ts AS DATE) AS day, count(*) AS calls, count(DISTINCT caller) AS callers,
       CAST(sum(duration_s) AS BIGINT) AS total_duration_s
FROM calls WHERE call_ts IS NOT NULL GROUP BY 1
"""

CALL_SESSIONS_SQL = CALLS_SQL + """
, t AS (
  SELECT caller, call_ts,
         CASE WHEN lag(call_ts) OVER (PARTITION BY caller ORDER BY call_ts) IS NULL
                OR epoch(call_ts) - epoch(lag(call_ts) OVER (PARTITION BY caller ORDER BY call_ts)) > 1800
              THEN 1 ELSE 0 END AS new_session
  FROM calls WHERE call_ts IS NOT NULL),
s AS (
  SELECT caller, call_ts, sum(new_session) OVER (PARTITION BY caller ORDER BY call_ts
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM t)
SELECT caller, min(call_ts) AS session_start, max(call_ts) AS session_end, count(*) AS calls
FROM s GROUP BY caller, sid
"""

NUMBER_DEGREES_SQL = CALLS_SQL + """
, o AS (SELECT caller AS tel, count(*) AS c, count(DISTINCT callee) AS p FROM calls GROUP BY 1),
  i AS (SELECT callee AS tel, count(*) AS c, count(DISTINCT caller) AS p FROM calls GROUP BY 1)
SELECT coalesce(o.tel, i.tel) AS tel, coalesce(o.c, 0) AS out_calls, coalesce(i.c, 0) AS in_calls,
       coalesce(o.p, 0) AS out_partners, coalesce(i.p, 0) AS in_partners
FROM o FULL OUTER JOIN i ON o.tel = i.tel
"""

SELF_CALLS_SQL = CALLS_SQL + """
SELECT caller, calltime, duration_s FROM calls WHERE caller = callee
"""

HOT_CALLER_SHARE_SQL = CALLS_SQL + """
SELECT caller, count(*) AS calls, count(*) / (SELECT count(*) FROM calls) AS share
FROM calls GROUP BY caller HAVING count(*) / (SELECT count(*) FROM calls) >= 0.01
"""

INVALID_CALLTIME_REPORT_SQL = CALLS_SQL + """
SELECT month, count(*) AS bad_calls, min(calltime) AS example FROM calls WHERE call_ts IS NULL GROUP BY month
"""


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.call_keys(read_messages(spark, data_dir))


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.latest_calls(read_messages(spark, data_dir))


def calls_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed call table of the whole message log, latest message per call winning."""
    return _latest(spark, data_dir)


def monthly_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct outgoing calls per caller per month (the monthly report)."""
    return R.monthly_call_counts(_keys(spark, data_dir))


def pair_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calls per directed caller-callee pair (the intimacy report)."""
    return R.pair_call_counts(_keys(spark, data_dir))


def incoming_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received calls per number per month."""
    return R.incoming_monthly_counts(_keys(spark, data_dir))


def pair_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed caller-callee call counts per month."""
    return R.pair_monthly_counts(_keys(spark, data_dir))


def undirected_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls between two numbers regardless of direction."""
    return R.undirected_pair_counts(_keys(spark, data_dir))


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that called each other in both directions."""
    return R.reciprocal_pairs(_keys(spark, data_dir))


def top_callees_per_caller(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each caller's ``k`` most called numbers, ranked."""
    return R.top_callees_per_caller(_keys(spark, data_dir), k=k)


def distinct_callees_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different numbers each caller reached each month."""
    return R.distinct_callees_per_month(_keys(spark, data_dir))


def monthly_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and average latest call duration per caller per month."""
    return R.monthly_duration_stats(_latest(spark, data_dir))


def monthly_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts with per-month subtotals and a grand total."""
    return R.monthly_counts_rollup(_keys(spark, data_dir))


def caller_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each caller's monthly count next to the previous calendar month's."""
    return R.caller_month_over_month(_keys(spark, data_dir))


def rolling_quarter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each caller's calls over the current and two preceding calendar months."""
    return R.rolling_quarter_counts(_keys(spark, data_dir))


def pair_first_last_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last call time and call count per directed pair."""
    return R.pair_first_last_call(_keys(spark, data_dir))


def hourly_call_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and duration by hour of day."""
    return R.hourly_call_profile(_latest(spark, data_dir))


def daily_call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, active callers and total duration per calendar day."""
    return R.daily_call_volume(_latest(spark, data_dir))


def call_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each caller's calls grouped into bursts split by more than thirty minutes of quiet."""
    return R.call_sessions(_keys(spark, data_dir))


def number_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing and incoming calls and distinct partners per number."""
    return R.number_degrees(_keys(spark, data_dir))


def self_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls whose caller and callee are the same number."""
    return R.self_calls(_latest(spark, data_dir))


def hot_caller_share(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Callers holding at least ``threshold`` of all calls."""
    return R.hot_caller_share(_keys(spark, data_dir), threshold)


def invalid_calltime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls whose call time is not a real moment, by month text."""
    return R.invalid_calltime_report(_keys(spark, data_dir))


PAIR_REPORT_EXPORT_SQL = CALLS_SQL + """
SELECT '(' || caller || ',' || callee || ',' || count(*) || ')' AS line FROM calls GROUP BY caller, callee
"""


def pair_report_export(spark: SparkSession, data_dir: str, export_to: str | None = None) -> DataFrame:
    """Write the pair report as ``(caller,callee,count)`` text lines and return them, one row per pair."""
    pairs = materialize(spark, R.pair_call_counts(_keys(spark, data_dir)), "pair_counts")
    export_lines(pairs, export_to or fresh_dir(spark, "pair_report"), "caller", "callee", "call_count")
    return pairs.select(tuple_line("caller", "callee", "call_count").alias("line"))


CALLER_CHURN_SQL = CALLS_SQL + _VALID_MONTHLY_SQL + """
, last AS (SELECT max(mi) AS last_mi FROM m)
SELECT printf('%04d%02d', a.mi // 12, a.mi % 12 + 1) AS month,
       count(*) FILTER (WHERE b.caller IS NULL) AS churned, count(*) AS active,
       count(*) FILTER (WHERE b.caller IS NULL) / count(*) AS churn_rate
FROM m a LEFT JOIN m b ON b.caller = a.caller AND b.mi = a.mi + 1, last
WHERE a.mi < last.last_mi
GROUP BY a.mi
"""

PAIR_DURATION_TOTALS_SQL = CALLS_SQL + """
SELECT caller, callee, count(*) AS calls, count(duration_s) AS timed_calls,
       CAST(sum(duration_s) AS BIGINT) AS total_duration_s, avg(duration_s) AS avg_duration_s
FROM calls GROUP BY caller, callee
"""


def caller_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, callers active that month and silent the next, and their share."""
    return R.caller_churn(_keys(spark, data_dir))


def pair_duration_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and average latest call duration per directed caller-callee pair."""
    return R.pair_duration_totals(_latest(spark, data_dir))


CALLEE_CONCENTRATION_SQL = CALLS_SQL + """
, p AS (SELECT caller, callee, count(*) AS n FROM calls GROUP BY 1, 2)
SELECT caller, sum(n) AS calls, count(*) AS callees, max(n) / sum(n) AS top_share,
       sum(n * n) / (sum(n) * sum(n)) AS hhi
FROM p GROUP BY caller
"""


def callee_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per caller, the share of calls to the top callee and the concentration index over callees."""
    return R.callee_concentration(_keys(spark, data_dir))


PARTNER_CHURN_SQL = CALLS_SQL + """
, p AS (
  SELECT DISTINCT caller, callee,
         CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 5, 2) AS INTEGER) - 1 AS mi
  FROM calls WHERE regexp_matches(month, '^[0-9]{4}(0[1-9]|1[0-2])$')),
  f AS (
  SELECT coalesce(c.caller, b.caller) AS caller, coalesce(c.callee, b.callee) AS callee,
         coalesce(c.mi, b.mi + 1) AS mi, c.caller IS NOT NULL AS cur, b.caller IS NOT NULL AS prev
  FROM p c FULL OUTER JOIN p b ON b.caller = c.caller AND b.callee = c.callee AND b.mi + 1 = c.mi)
SELECT caller, printf('%04d%02d', mi // 12, mi % 12 + 1) AS month,
       count(*) FILTER (WHERE cur) AS partners,
       count(*) FILTER (WHERE cur AND NOT prev) AS gained,
       count(*) FILTER (WHERE prev AND NOT cur) AS lost
FROM f WHERE mi <= (SELECT max(mi) FROM p) GROUP BY caller, mi
"""


CALLER_REACTIVATION_SQL = CALLS_SQL + _VALID_MONTHLY_SQL + """
, b AS (SELECT *, lag(month) OVER w AS last_month, mi - lag(mi) OVER w - 1 AS silent
        FROM m WINDOW w AS (PARTITION BY caller ORDER BY mi))
SELECT month, caller, last_month, CAST(silent AS INTEGER) AS silent_months, calls FROM b WHERE silent > 0
"""


def caller_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the callers who call again after one or more silent calendar months."""
    return R.caller_reactivation(_keys(spark, data_dir))


def partner_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per caller and month, partners called, and partners gained and lost since the previous month."""
    return R.partner_churn(_keys(spark, data_dir))


CALL_VERSION_HISTORY_SQL = CALLS_SQL + """
, before AS (
  SELECT *, lag(duration) OVER (PARTITION BY caller, callee, calltime ORDER BY seq) AS earlier FROM acc)
SELECT caller, callee, calltime, CAST(row_number() OVER w AS INTEGER) AS version, duration,
       publish_ts AS valid_from, lead(publish_ts) OVER w AS valid_to
FROM before WHERE earlier IS DISTINCT FROM duration
WINDOW w AS (PARTITION BY caller, callee, calltime ORDER BY seq)
"""

# SQL: calls with the moments at which they start and end (``timed``).
_ENDS_SQL = CALLS_SQL + """
, timed AS (SELECT caller, callee, call_ts AS s, call_ts + to_seconds(duration_s) AS e FROM calls
            WHERE call_ts IS NOT NULL AND duration_s > 0)
"""

SIMULTANEOUS_CALLS_SQL = _ENDS_SQL + """
, part AS (SELECT caller AS tel, s, e FROM timed UNION ALL SELECT callee, s, e FROM timed WHERE callee <> caller),
level AS (
  SELECT a.tel, a.s AS since, count(*) AS n FROM (SELECT DISTINCT tel, s FROM part) a
  JOIN part b ON a.tel = b.tel AND b.s <= a.s AND a.s < b.e GROUP BY 1, 2)
SELECT tel, max(n) AS peak_calls, arg_min(since, (-n, since)) AS peak_start FROM level GROUP BY tel HAVING max(n) > 1
"""

DAILY_PEAK_LOAD_SQL = _ENDS_SQL + """
, moment AS (
  SELECT s AS since FROM timed
  UNION SELECT unnest(range(date_trunc('day', s) + INTERVAL 1 DAY, e, INTERVAL 1 DAY)) FROM timed),
level AS (SELECT since, count(*) AS n FROM moment JOIN timed ON s <= since AND since < e GROUP BY 1)
SELECT CAST(since AS DATE) AS day, max(n) AS peak_calls, arg_min(since, (-n, since)) AS peak_start FROM level GROUP BY 1
"""


def call_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each call record with the time it was valid."""
    return C.call_versions(read_messages(spark, data_dir))


def simultaneous_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers that were in several calls at once, a sign of cloned numbers or wrong records."""
    return load.simultaneous_calls(C.latest_calls(read_messages(spark, data_dir)))


def daily_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most calls in progress at once on each day, to size the network's lines."""
    return load.daily_peak_load(C.latest_calls(read_messages(spark, data_dir)))


RETURNED_CALLS_SQL = CALLS_SQL + """
, c AS (SELECT caller, callee, call_ts FROM calls WHERE call_ts IS NOT NULL AND caller <> callee),
back AS (
  SELECT a.caller, a.callee, a.call_ts, min(b.call_ts) AS answer FROM c a
  LEFT JOIN c b ON b.caller = a.callee AND b.callee = a.caller AND b.call_ts > a.call_ts AND b.call_ts <= a.call_ts + INTERVAL 24 HOUR
  GROUP BY 1, 2, 3)
SELECT callee AS tel, count(*) AS received, count(answer) AS returned, avg(epoch(answer) - epoch(call_ts)) AS avg_delay_s
FROM back GROUP BY callee
"""

USAGE_LIMIT_ALERTS_SQL = CALLS_SQL + r"""
, spoken AS (
  SELECT *, CASE WHEN regexp_matches(duration, '^\s*[+-]?[0-9]+\s*$')
    THEN coalesce(TRY_CAST(regexp_replace(duration, '\s', '', 'g') AS INTEGER), 0) ELSE 0 END AS s FROM acc),
changes AS (
  SELECT caller, substr(calltime, 1, 6) AS month, publish_ts, seq,
    s - coalesce(lag(s) OVER (PARTITION BY caller, callee, calltime ORDER BY publish_ts, seq), 0) AS added FROM spoken),
level AS (SELECT *, sum(added) OVER (PARTITION BY caller, month ORDER BY publish_ts, seq) AS total FROM changes)
SELECT caller, month, arg_min(publish_ts, (publish_ts, seq)) FILTER (total >= 18000) AS reached_at,
  CAST(arg_min(total, (publish_ts, seq)) FILTER (total >= 18000) AS BIGINT) AS reached_s,
  CAST(arg_max(total, (publish_ts, seq)) AS BIGINT) AS final_s
FROM level GROUP BY caller, month HAVING max(total) >= 18000
"""


def returned_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the calls it receives each number returns within a day, and how soon."""
    return timing.returned_calls(C.call_keys(read_messages(spark, data_dir)))


def usage_limit_alerts(spark: SparkSession, data_dir: str, limit: int = 18_000) -> DataFrame:
    """When each caller's talk time in a month first reached the limit, as it was known at that moment."""
    return timing.talk_time_limits(accepted_messages(read_messages(spark, data_dir), keep=("publish_ts",)), limit)
