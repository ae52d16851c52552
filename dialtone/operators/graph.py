"""Graph analytics on the call graph: numbers are nodes, calls are edges.

All algorithms are iterative DataFrame jobs.  Every iteration's state is
written as a table in the shared work folder and read back, which cuts the
lineage (plans stay small however many rounds run) and lets a lost
executor's work be re-read instead of recomputed from the start.

Edges are pre-aggregated to one row per pair, so a number with a huge call
volume contributes one row per partner, not per call.  Joins keyed by a
hot number are left to adaptive execution, which splits skewed partitions.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialtone.sources.workspace import materialize, work_root


def nodes_of(keys: DataFrame) -> DataFrame:
    """Distinct numbers appearing as caller or callee: ``tel``."""
    return keys.select(F.col("caller").alias("tel")).unionByName(keys.select(F.col("callee").alias("tel"))).distinct()


def undirected_edges(pairs: DataFrame) -> DataFrame:
    """Simple undirected edges ``a < b`` (binary order) from directed pairs, self loops dropped."""
    a = F.least("caller", "callee")
    b = F.greatest("caller", "callee")
    return pairs.where(F.col("caller") != F.col("callee")).select(a.alias("a"), b.alias("b")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def component_links(spark: SparkSession, links: DataFrame, purpose: str = "components") -> DataFrame:
    """The smallest node of its component for every linked node but that smallest: ``node, component``.

    ``links`` holds pairs ``a, b`` of any one sortable type, in any order,
    repeated or not; pairs with a NULL and self loops are ignored.  Each round
    points a node's larger neighbours at its smallest neighbour, then its
    smaller ones, so a component folds onto its minimum in about log(n)
    rounds: a randomly numbered chain of 16,000 nodes takes 11.
    """
    links = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    links = materialize(spark, links, purpose)

    def lowest(of: DataFrame) -> DataFrame:
        return of.groupBy(F.col("node").alias("at")).agg(F.min("component").alias("low"), F.count(F.lit(1)).alias("n"))

    while True:
        low = lowest(links)
        inner = links.join(low.select("at"), F.col("component") == F.col("at"), "left_semi").select(F.lit(1).alias("open"))
        if not inner.unionAll(low.where("n > 1").select(F.lit(1).alias("open"))).head(1):
            return links
        wide = links.join(low, F.col("component") == F.col("at"), "left").select(
            "node", F.coalesce("low", "component").alias("component")).distinct()
        near = wide.join(lowest(wide), F.col("node") == F.col("at")).select(
            F.explode(F.array(F.struct("node", "low"), F.struct(F.col("component").alias("node"), "low"))).alias("link"))
        links = materialize(spark, near.select("link.node", F.col("link.low").alias("component")).where(
            "node != component").distinct(), purpose)


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest number of its connected component: ``tel, component``."""
    found = component_links(spark, edges).withColumnRenamed("node", "tel")
    return nodes.join(found, "tel", "left").select("tel", F.coalesce("component", "tel").alias("component"))


DAMPING = 0.85


def pagerank(spark: SparkSession, nodes: DataFrame, pairs: DataFrame, damping: float = DAMPING,
             tol: float | None = None, check_every: int = 4) -> DataFrame:
    """Weighted PageRank on the directed call graph: ``tel, rank``.

    ``r(v) = (1-d)/N + d * (sum_a r(a) w(a,v) / W(a) + D/N)`` where ``w`` is
    the call count of a pair (self calls excluded), ``W(a)`` a node's total
    outgoing weight and ``D`` the rank held by nodes without outgoing calls.
    Power iteration stops when the L1 change of a round guarantees every
    rank within relative ``1e-4`` of the fixed point: the error after a
    round is at most ``d/(1-d)`` times the change, and no rank is below
    ``(1-d)/N``.
    """
    work_root(spark)
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("tel", F.lit(None).cast("double").alias("rank"))
    if tol is None:
        tol = 1e-4 * ((1 - damping) / n_nodes) * (1 - damping) / damping
    weighted = pairs.where(F.col("caller") != F.col("callee")).select(
        F.col("caller").alias("src"), F.col("callee").alias("dst"), F.col("call_count").cast("double").alias("w")
    )
    out_weight = weighted.groupBy("src").agg(F.sum("w").alias("out_w"))
    arcs = materialize(spark, weighted.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")), "pagerank/arcs")
    base = (1 - damping) / n_nodes
    node_info = nodes.join(out_weight.select(F.col("src").alias("tel"), F.lit(True).alias("has_out")), "tel", "left").select(
        "tel", F.coalesce("has_out", F.lit(False)).alias("has_out")
    )
    ranks = materialize(spark, node_info.select("tel", "has_out", F.lit(1.0 / n_nodes).alias("rank")), "pagerank/ranks")
    for round_no in itertools.count(1):
        # Joined by shuffle: a broadcast would pass all ranks through Spark's driver in every round.
        inflow = arcs.join(ranks.select(F.col("tel").alias("src"), "rank").hint("shuffle_hash"), "src").groupBy(
            F.col("dst").alias("tel")
        ).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        # Rank held by numbers without outgoing calls, spread evenly: a scalar subquery.
        dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        new = ranks.join(inflow.hint("shuffle_hash"), "tel", "left").select(
            "tel", "has_out",
            (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + dangling / n_nodes)).alias("rank"),
            F.col("rank").alias("_old"),
        )
        new = materialize(spark, new, "pagerank/ranks")
        ranks = new.drop("_old")
        if round_no % check_every == 0:
            delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
            if delta <= tol:
                break

    return ranks.select("tel", "rank")


def _short_ids(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges between short ids, and the numbers these stand for: ``a, b, da, db`` and ``id, tel, partners``.

    Ids follow the order of the numbers, so the smallest id is the smallest
    number.  ``da`` and ``db`` count the partners of both ends; other columns of
    ``edges`` are kept.  Lists of ids take a fraction of the room of lists of numbers.
    """
    spark = edges.sparkSession
    edges = materialize(spark, edges, "ids/edges")
    partners = edges.select(F.explode(F.array("a", "b")).alias("tel")).groupBy("tel").agg(F.count(F.lit(1)).alias("partners"))
    numbers = materialize(spark, partners.orderBy("tel").select(F.monotonically_increasing_id().alias("id"), "tel", "partners"), "ids/numbers")
    of_a = numbers.select(F.col("tel").alias("a"), F.col("id").alias("ia"), F.col("partners").alias("da"))
    of_b = numbers.select(F.col("tel").alias("b"), F.col("id").alias("ib"), F.col("partners").alias("db"))
    short = edges.join(of_a, "a").join(of_b, "b").drop("a", "b").withColumnsRenamed({"ia": "a", "ib": "b"})
    return materialize(spark, short, "ids/short"), numbers


def closed_edges(edges: DataFrame) -> DataFrame:
    """Edges with the contacts that close triangles over them: ``u, v, ws``, each triangle once.

    ``edges`` are those of :func:`_short_ids`.  Every edge points from the number
    with fewer partners to the one with more, so no list of outgoing partners
    grows beyond the square root of twice the number of edges.  Intersecting two
    lists replaces enumerating neighbour pairs.  The list that travels with an
    edge is that of the number with more partners, as fewer of them lie ahead of it.
    """
    a_first = F.struct("da", "a") < F.struct(F.col("db").alias("da"), F.col("b").alias("a"))
    oriented = edges.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                            F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"))
    lists = materialize(edges.sparkSession, oriented.groupBy("u").agg(F.collect_list("v").alias("nbrs")), "triangles/lists")
    # Joined by hash: sorting would write the edges with their lists to disk once more.
    with_v = oriented.join(lists.select(F.col("u").alias("v"), F.col("nbrs").alias("nv")).hint("shuffle_hash"), "v")
    with_u = with_v.join(lists.select("u", F.col("nbrs").alias("nu")).hint("shuffle_hash"), "u")
    return with_u.select("u", "v", F.array_intersect("nu", "nv").alias("ws")).where(F.size("ws") > 0)


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Closed triangles each number belongs to: ``tel, triangles`` for every number with an edge."""
    edges, numbers = _short_ids(edges)
    found = F.size("ws").cast("bigint")
    credits = F.concat(
        F.array(F.struct(F.col("u").alias("id"), found.alias("t")), F.struct(F.col("v").alias("id"), found.alias("t"))),
        F.transform("ws", lambda w: F.struct(w.alias("id"), F.lit(1).cast("bigint").alias("t"))))
    counts = closed_edges(edges).select(F.inline(credits)).groupBy("id").agg(F.sum("t").alias("triangles"))
    return numbers.join(counts, "id", "left").select("tel", F.coalesce("triangles", F.lit(0).cast("bigint")).alias("triangles"))


def communities(spark: SparkSession, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Numbers that call each other densely: ``tel, community``, named by its smallest number.

    The tie between two numbers is as strong as the calls between them times
    one more than the contacts they share.  Every number belongs with the one
    it has the strongest tie to, and communities are what these choices connect.
    A number's choice depends on its own ties only, so the result is exact after
    one pass and the rounds of the component search.
    """
    a, b = F.least("caller", "callee"), F.greatest("caller", "callee")
    calls, numbers = _short_ids(pairs.where(F.col("caller") != F.col("callee")).groupBy(a.alias("a"), b.alias("b")).agg(
        F.sum("call_count").alias("calls")))

    def shared(x, y, n):
        return F.struct(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"), n.cast("bigint").alias("shared"))

    one = F.lit(1)
    over = F.concat(
        F.array(shared(F.col("u"), F.col("v"), F.size("ws"))), F.transform("ws", lambda w: shared(F.col("u"), w, one)),
        F.transform("ws", lambda w: shared(F.col("v"), w, one)))
    common = closed_edges(calls).select(F.inline(over)).groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    ties = calls.join(common, ["a", "b"], "left").select(
        "a", "b", (F.col("calls") * (1 + F.coalesce("shared", F.lit(0)))).alias("tie"))
    choices = ties.select(F.inline(F.array(
        F.struct(F.col("a").alias("id"), "tie", F.col("b").alias("other")), F.struct(F.col("b").alias("id"), "tie", F.col("a").alias("other")))))
    chosen = choices.groupBy("id").agg(F.max(F.struct("tie", "other"))["other"].alias("other"))
    found = component_links(spark, chosen.select(F.col("id").alias("a"), F.col("other").alias("b")))
    named = found.join(numbers.select(F.col("id").alias("node"), "tel"), "node").join(
        numbers.select(F.col("id").alias("component"), F.col("tel").alias("community")), "component")
    return nodes.join(named, "tel", "left").select("tel", F.coalesce("community", "tel").alias("community"))


# Share of the numbers below which following those that fell costs less than looking at all.
FEW_FALLEN = 0.02


def core_numbers(edges: DataFrame) -> DataFrame:
    """How deep in the core of the graph each number lies: ``tel, core`` for every number with an edge.

    A number is in core ``k`` if it belongs to a set whose members each have
    ``k`` contacts in it.  Starting from the number of contacts, every number
    takes the greatest ``h`` for which ``h`` of its contacts have ``h`` or more,
    until nothing falls any further.  Contacts are counted by value before
    they reach a number, and there are fewer different values than twice the
    square root of the edges, so a number with many contacts gathers few rows.
    Once few numbers fall in a round, the next one looks only at those that had
    counted on them: the last numbers fall one after another, over many rounds.
    """
    spark = edges.sparkSession
    edges, numbers = _short_ids(edges)
    arcs = materialize(spark, _both_ways(edges), "cores/arcs")
    cores = numbers.select("id", F.col("partners").alias("core"))
    n_numbers = cores.count()
    from_the_top = Window.partitionBy("src").orderBy(F.desc("core"))
    unsure = arcs
    while True:
        held = unsure.join(cores.withColumnRenamed("id", "dst").hint("shuffle_hash"), "dst").groupBy("src", "core").agg(F.count(F.lit(1)).alias("n"))
        reached = held.select("src", F.least("core", F.sum("n").over(from_the_top)).alias("h")).groupBy(
            F.col("src").alias("id")).agg(F.max("h").alias("now"))
        fallen = materialize(spark, cores.join(reached, "id").where("now < core").select("id", "now", F.col("core").alias("was")), "cores/fallen")
        n_fallen = fallen.count()
        if n_fallen == 0:
            return numbers.join(cores, "id").select("tel", "core")
        cores = materialize(spark, cores.join(fallen, "id", "left").select("id", F.coalesce("now", "core").alias("core")), "cores/cores")
        unsure = arcs
        if n_fallen < FEW_FALLEN * n_numbers:
            let_down = arcs.join(fallen.withColumnRenamed("id", "src"), "src").join(cores.withColumnRenamed("id", "dst"), "dst").where(
                "now < core AND core <= was").select(F.col("dst").alias("src")).distinct()
            unsure = arcs.join(materialize(spark, let_down, "cores/let_down"), "src", "left_semi")


def news_times(calls: DataFrame, sources: DataFrame) -> DataFrame:
    """When each number could first know what the sources know: ``tel, known_from, source``.

    ``calls`` has ``caller, callee, call_ts``; ``sources`` has ``tel`` and the
    time ``known_from`` which each knows the news, one row per number.  In a
    call, whoever knew before it began tells the other.  Each round follows
    only the calls of numbers that now know earlier than in the round before.
    """
    spark = calls.sparkSession
    calls = calls.where("caller != callee AND call_ts IS NOT NULL")
    arcs = materialize(spark, calls.select(F.inline(F.array(
        F.struct(F.col("caller").alias("src"), F.col("callee").alias("dst"), "call_ts"),
        F.struct(F.col("callee").alias("src"), F.col("caller").alias("dst"), "call_ts")))), "news/arcs")
    known = materialize(spark, sources.select("tel", "known_from", F.lit(True).alias("source"), F.lit(True).alias("earlier")), "news/known")
    while known.where("earlier").head(1):
        tellers = known.where("earlier").select(F.col("tel").alias("src"), "known_from")
        heard = arcs.join(tellers, "src").where("call_ts > known_from").groupBy(F.col("dst").alias("tel")).agg(F.min("call_ts").alias("heard"))
        known = materialize(spark, known.join(heard, "tel", "full").select(
            "tel", F.least("known_from", "heard").alias("known_from"), F.coalesce("source", F.lit(False)).alias("source"),
            F.expr("heard IS NOT NULL AND (known_from IS NULL OR heard < known_from)").alias("earlier")), "news/known")
    return known.drop("earlier")
