"""Jobs that analyse the call graph built from the keyed call table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.values import call_timestamp, is_month_key
from dialtone.operators import calls as C
from dialtone.operators import graph as G
from dialtone.operators import reports as R
from dialtone.operators import schedules
from dialtone.operators.decode import accepted_messages
from dialtone.operators.number_changes import number_changes
from dialtone.plans.call_reports import CALLS_SQL
from dialtone.sources.tables import read_messages, read_requests
from dialtone.sources.workspace import materialize

_EDGES_SQL = """
, nodes AS (SELECT caller AS tel FROM calls UNION SELECT callee FROM calls),
  edges AS (SELECT DISTINCT least(caller, callee) AS a, greatest(caller, callee) AS b FROM calls WHERE caller <> callee),
  arcs AS (SELECT a AS src, b AS dst FROM edges UNION ALL SELECT b, a FROM edges)
"""

CALL_GRAPH_COMPONENTS_SQL = CALLS_SQL + _EDGES_SQL + """
, reach AS (
  WITH RECURSIVE r(tel, comp) AS (
    SELECT tel, tel FROM nodes
    UNION
    SELECT arcs.dst, r.comp FROM r JOIN arcs ON arcs.src = r.tel)
  SELECT tel, min(comp) AS component FROM r GROUP BY tel)
SELECT tel, component FROM reach
"""

TRIANGLE_COUNTS_SQL = CALLS_SQL + _EDGES_SQL + """
, tri AS (
  SELECT e1.a AS x, e1.b AS y, e2.b AS z FROM edges e1
  JOIN edges e2 ON e2.a = e1.a AND e2.b > e1.b
  JOIN edges e3 ON e3.a = e1.b AND e3.b = e2.b),
  credit AS (SELECT x AS tel FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri),
  touched AS (SELECT a AS tel FROM edges UNION SELECT b FROM edges)
SELECT t.tel, (SELECT count(*) FROM credit c WHERE c.tel = t.tel) AS triangles FROM touched t
"""

SCHEDULED_PAIRS_SQL = CALLS_SQL + """
, t AS (SELECT DISTINCT caller, callee, epoch(try_strptime(calltime, '%Y%m%d%H%M%S')) AS sec FROM calls
        WHERE regexp_matches(calltime, '^[0-9]{14}$') AND try_strptime(calltime, '%Y%m%d%H%M%S') IS NOT NULL),
g AS (SELECT caller, callee, sec - lag(sec) OVER (PARTITION BY caller, callee ORDER BY sec) AS gap FROM t),
p AS (SELECT caller, callee, count(*) AS gaps, quantile_cont(gap, 0.5) AS period, avg(gap) AS mean FROM g WHERE gap IS NOT NULL GROUP BY 1, 2),
k AS (SELECT caller, callee, gaps, period, mean, count(*) FILTER (abs(gap - period) <= 0.05 * period) AS regular
      FROM p JOIN g USING (caller, callee) WHERE gap IS NOT NULL GROUP BY ALL),
e AS (SELECT *, regular / gaps AS share, exp(-0.95 * period / mean) - exp(-1.05 * period / mean) AS expected FROM k),
c AS (SELECT *, ln(gaps) + CASE WHEN share > expected THEN -gaps * (share * ln(share / expected)
        + CASE WHEN regular < gaps THEN (1 - share) * ln((1 - share) / (1 - expected)) ELSE 0 END) ELSE 0 END AS chance FROM e)
SELECT caller, callee, gaps + 1 AS calls, period AS period_s, share AS regular_share, chance / ln(10) AS log10_chance FROM c
WHERE 2 * regular >= gaps AND chance + ln((SELECT greatest(count(*), 1) FROM p)) < ln(0.01)
"""


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per directed pair, written once so that the message log is parsed once however often they are read."""
    return materialize(spark, R.pair_call_counts(C.call_keys(read_messages(spark, data_dir))), "graph/pairs")


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different numbers with a call between them; how many calls there were doesn't matter, so they aren't told apart."""
    return G.undirected_edges(accepted_messages(read_messages(spark, data_dir)))


def call_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each number with the smallest number of its connected component (calls in either direction)."""
    pairs = _pairs(spark, data_dir)
    return G.connected_components(spark, G.nodes_of(pairs), G.undirected_edges(pairs))


def call_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every number in the directed call graph weighted by call counts."""
    pairs = _pairs(spark, data_dir)
    return G.pagerank(spark, G.nodes_of(pairs), pairs)


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed triangles of mutual contacts per number."""
    return G.triangle_counts(_edges(spark, data_dir))


def call_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of numbers that call each other densely.

    Columns: ``tel, community, community_size``.
    """
    pairs = _pairs(spark, data_dir)
    labels = G.communities(spark, G.nodes_of(pairs), pairs)
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "community").select("tel", "community", "community_size")


def number_change_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of an old and a new number that seem to belong to one subscriber."""
    return number_changes(C.call_keys(read_messages(spark, data_dir)))


def scheduled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of numbers that call on a fixed schedule, with its period."""
    return schedules.scheduled_pairs(C.call_keys(read_messages(spark, data_dir)))


def call_graph_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep inside the tightly knit core of the call graph each number lies."""
    return G.core_numbers(_edges(spark, data_dir))


def news_spread_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who could have heard the news from the subscribers of the lookup requests, and when at the earliest.

    Each subscriber knows it from the first day of the earliest month asked for.
    """
    month = F.substring("start_time", 1, 6)
    start = call_timestamp(F.concat(month, F.lit("01000000")))
    sources = read_requests(spark, data_dir).where(is_month_key("start_time") & F.col("tel").isNotNull()).groupBy("tel").agg(
        F.min(start).alias("known_from"))
    calls = C.call_keys(read_messages(spark, data_dir)).select("caller", "callee", call_timestamp("calltime").alias("call_ts"))
    return G.news_times(calls, sources)
