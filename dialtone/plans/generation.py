"""Jobs that generate seeded call tables and render them as topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.values import pad_duration
from dialtone.operators import calls as C
from dialtone.operators import contacts as K
from dialtone.operators import generate as G
from dialtone.plans.call_reports import CALLS_SQL
from dialtone.plans.directory import ENTRIES_SQL
from dialtone.sources.stream import publish_to_kafka
from dialtone.sources.tables import read_contact_lines, read_messages
from dialtone.sources.workspace import fresh_dir, materialize

DEFAULT_SEED = 42


def _draw_sql(k: int, seed: int = DEFAULT_SEED) -> str:
    return f"CAST('0x' || substr(md5(concat('{seed}:', id, ':{k}')), 1, 15) AS BIGINT)"


_GENERATED_SQL = CALLS_SQL.rstrip() + "\n" + ENTRIES_SQL + f"""
, idx AS (SELECT row_number() OVER (ORDER BY line_no) - 1 AS idx, tel FROM entries),
  m AS (SELECT count(*) AS m FROM idx),
  ids AS (SELECT range AS id FROM range((SELECT count(*) FROM call_messages))),
  d AS (
    SELECT id, {_draw_sql(1)} % m AS i, {_draw_sql(2)} % (m - 1) AS j0,
           {_draw_sql(3)} % 31536000 AS secs, CAST({_draw_sql(4)} % 3000 AS INTEGER) AS duration_s
    FROM ids, m),
  gen AS (
    SELECT d.id, a.tel AS caller, b.tel AS callee,
           strftime(TIMESTAMP '2018-01-01 00:00:00' + to_seconds(d.secs), '%Y%m%d%H%M%S') AS calltime, d.duration_s
    FROM d, m JOIN idx a ON a.idx = d.i JOIN idx b ON b.idx = (d.i + 1 + d.j0) % m.m)
"""

CALLS_GENERATE_SQL = _GENERATED_SQL + "SELECT id, caller, callee, calltime, duration_s FROM gen"

PRODUCE_CALL_MESSAGES_SQL = _GENERATED_SQL + """
SELECT id, caller, callee, calltime, lpad(CAST(duration_s AS VARCHAR), 4, '0') AS duration,
       json_object('call1', caller, 'call2', callee, 'calltime', calltime,
                   'duration', lpad(CAST(duration_s AS VARCHAR), 4, '0'))::VARCHAR AS value
FROM gen
"""

CALLS_PUBLISH_SQL = CALLS_SQL + """
SELECT caller, callee, calltime,
       json_object('call1', caller, 'call2', callee, 'calltime', calltime, 'duration',
         CASE WHEN duration_s IS NULL THEN NULL
              WHEN duration_s < 0 THEN '-' || CASE WHEN length(CAST(-CAST(duration_s AS BIGINT) AS VARCHAR)) < 4
                   THEN lpad(CAST(-CAST(duration_s AS BIGINT) AS VARCHAR), 4, '0') ELSE CAST(-CAST(duration_s AS BIGINT) AS VARCHAR) END
              WHEN length(CAST(duration_s AS VARCHAR)) < 4 THEN lpad(CAST(duration_s AS VARCHAR), 4, '0')
              ELSE CAST(duration_s AS VARCHAR) END)::VARCHAR AS value
FROM calls
"""


def _default_n(spark: SparkSession, data_dir: str) -> int:
    """As many calls as the message log holds, so generated volume follows the data."""
    return read_messages(spark, data_dir).count()


def calls_generate(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` reproducible random calls between directory entries (default: one per logged message)."""
    entries = K.contacts_load(read_contact_lines(spark, data_dir))
    return G.generate_calls(spark, entries, _default_n(spark, data_dir) if n is None else n, seed)


def produce_call_messages(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = DEFAULT_SEED,
                          target: str | None = None, kafka_servers: str | None = None,
                          topic: str = "calllog") -> DataFrame:
    """Load the directory, draw calls, render each as a JSON message and publish it.

    Messages go to the Kafka ``topic`` when ``kafka_servers`` is given, else
    to a folder, one message per line.  Columns: ``id, caller, callee,
    calltime, duration, value``.
    """
    calls = calls_generate(spark, data_dir, n, seed)
    rendered = calls.select(
        "id", "caller", "callee", "calltime", pad_duration("duration_s").alias("duration"),
        G.render_message(F.col("caller"), F.col("callee"), F.col("calltime"), F.col("duration_s")).alias("value"),
    )
    rendered = materialize(spark, rendered, "generated_calls")
    if kafka_servers:
        publish_to_kafka(rendered, kafka_servers, topic)
    else:
        G.write_messages(rendered, target or fresh_dir(spark, "produced_messages"))
    return rendered


def calls_publish(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Render every call of the keyed table as its topic message and publish the messages to a folder."""
    published = materialize(spark, G.publish_calls(C.latest_calls(read_messages(spark, data_dir))), "rendered_calls")
    G.write_messages(published, target or fresh_dir(spark, "published_messages"))
    return published
