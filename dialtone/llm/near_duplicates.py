"""Near duplicates: an exact Jaccard join over word 5-grams with grouped prefixes.

A text's set holds its distinct runs of five words (ASCII letters
lower-cased).  Two texts are linked when their sets share at least 80 % of
their union.  All sets are sorted in one global order that puts shingles
common to many texts last.  Linked sets of sizes n and m then agree in at
least one of their first ``n - ceil(0.8 n) + 1`` shingles, their prefixes, so
only texts that share a prefix shingle are compared.

Texts with the same prefix and size form one group, and only groups enter the
join.  No shingle's groups are paired all with all: each group is first
checked against the most typical one of those it resembles, which connects
clusters of copies with one comparison per copy.  Only groups that remain in
different components are then paired, and only at shingles early enough in both
sets for what follows to make a link: a copy with too many words of its own
meets nobody.  Pairs are filtered by the number of prefix shingles they share,
and their members verified on the full sets.  Links found inside a component
would not change it, so the components are those of all links.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_128_digest

from dialtone.llm.batches import few_at_once
from dialtone.llm.words import window_hashes, word_hashes
from dialtone.operators.graph import component_links
from dialtone.sources.workspace import materialize

SHINGLE = 5
#: Shingles found this often among about a million of one task count as common there.
COMMON_IN_TASK = 6
#: So many of the most common shingles are sent to every task (8 bytes each); the rest keep hash order.
COMMON_KEPT = 100_000
_TASK_SHINGLES = 1_000_000
#: Rows with whole texts or sets that a Python task takes at once.
ROWS_AT_ONCE = 500
#: Up to so many ids of documents (24 bytes each) are sent to the texts; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct shingle hashes of a text; fewer than five words make one shingle."""
    if not text:
        return np.empty(0, np.uint64)
    words = word_hashes(text.encode().lower().split())
    return np.unique(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def _overlap_needed(n: Column, m: Column) -> Column:
    """Shared shingles with which sets of these sizes reach 80 % of their union."""
    return F.ceil(4 * (n + m) / 9)


def _written(rows: DataFrame, purpose: str) -> DataFrame:
    with few_at_once(rows.sparkSession, ROWS_AT_ONCE):
        return materialize(rows.sparkSession, rows, purpose)


def _few(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The texts a few hundred at a time, so that the sets of a whole batch are never held together."""
    for batch in texts:
        for at in range(0, len(batch), 500):
            yield batch.iloc[at:at + 500]


def _common_in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each million shingles of a task, those that many texts hold."""
    held: list[np.ndarray] = []

    def common() -> pd.DataFrame:
        values, times = np.unique(np.concatenate(held or [np.empty(0, np.uint64)]), return_counts=True)
        held.clear()
        often = times >= COMMON_IN_TASK
        return pd.DataFrame({"shingle": values[often].view(np.int64), "n": times[often]})

    size = 0
    for batch in batches:
        for text in batch["text"]:
            held.append(shingle_set(text))
            size += len(held[-1])
            if size > _TASK_SHINGLES:
                yield common()
                size = 0
    yield common()


def common_shingles(docs: DataFrame) -> np.ndarray:
    """The most common shingles, commonest last: these end every set's order.

    Which shingles are listed only decides how much the join compares, never
    what it finds.
    """
    found = docs.select("text").mapInPandas(_common_in_task, "shingle long, n long")
    with few_at_once(docs.sparkSession, ROWS_AT_ONCE):
        top = found.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(COMMON_KEPT).toPandas()
    return top["shingle"].to_numpy(np.int64)[::-1].view(np.uint64).copy()


def _prefixes(common: np.ndarray):
    """A function giving each text's set size, a digest of the set, and its prefix."""
    by_value = np.argsort(common)
    values = common[by_value]

    def prefix(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
        """The prefix, and the place of its last shingle in the global order as sortable bytes."""
        n = len(shingles)
        if not n:
            return shingles, b""
        rank = np.zeros(n, np.int64)
        if len(values):
            at = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
            rank = np.where(values[at] == shingles, by_value[at] + 1, 0)
        order = np.argsort(rank, kind="stable")[:n - -(-4 * n // 5) + 1]
        return shingles[order], struct.pack(">IQ", int(rank[order[-1]]), int(shingles[order[-1]]))

    def row(shingles: np.ndarray) -> tuple[int, bytes, np.ndarray, bytes]:
        first, last = prefix(shingles)
        return len(shingles), xxh3_128_digest(shingles.tobytes()), first.view(np.int64), last

    @F.pandas_udf("n_shingles long, digest binary, prefix array<long>, last binary")
    def describe(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in _few(texts):
            yield pd.DataFrame([row(shingle_set(t)) for t in batch], columns=["n_shingles", "digest", "prefix", "last"])

    return describe


def _full_sets(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in _few(texts):
        sets = [shingle_set(t).tobytes() for t in batch]
        yield pd.DataFrame({"digest": [xxh3_128_digest(s) for s in sets], "shingles": sets})


def _set_digests(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in _few(texts):
        yield pd.Series([xxh3_128_digest(shingle_set(t).tobytes()) for t in batch], dtype=object)


def _linked(left: pd.Series, right: pd.Series) -> pd.Series:
    def linked(a: bytes, b: bytes) -> bool:
        x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= 80 * (len(x) + len(y) - both)

    return pd.Series([linked(a, b) for a, b in zip(left, right)], dtype=bool)


def _sendable(rows: DataFrame) -> DataFrame:
    """Small rows, written and counted, to be broadcast to the texts if there are few enough."""
    rows = materialize(rows.sparkSession, rows, "near_duplicates/ids")
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _sets_for(pairs: DataFrame, docs: DataFrame, members: DataFrame) -> DataFrame:
    """``doc_id, shingles``: the full sets of the documents in the pairs ``a, b``."""
    # Not deterministic only for the optimiser, which would else compute the sets once more for the filter on them.
    sets_of = F.pandas_udf(_full_sets, "digest binary, shingles binary").asNondeterministic()
    wanted = _sendable(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().join(
        members.select(F.col("doc_id"), F.col("digest").alias("wanted")), "doc_id"))
    sets = docs.join(wanted, "doc_id").select("doc_id", "wanted", sets_of("text").alias("s")).where(
        "s.digest = wanted").select("doc_id", "s.*").dropDuplicates(["doc_id", "digest"]).drop("digest")
    return _written(sets, "near_duplicates/sets")


def _verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are known and linked."""
    linked = F.pandas_udf(_linked, "boolean")
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    found = pairs.join(a, "a").join(b, "b").where(linked("sa", "sb")).select("a", "b").distinct()
    return _written(found, "near_duplicates/links")


def _still_open(shared: DataFrame, members: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members with their components so far, and the shared shingles whose groups lie in several components."""
    spark = shared.sparkSession
    joined = members.join(component_links(spark, links, "near_duplicates/components"), F.col("doc_id") == F.col("node"), "left")
    joined = materialize(spark, joined.select(
        "doc_id", "g", "n", F.coalesce("component", "doc_id").alias("component")), "near_duplicates/joined")
    spread = joined.groupBy("g").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    groups = shared.select("shingle", "place", "g", "n").join(spread, "g")
    shingles = groups.groupBy("shingle").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l != h")
    return joined, materialize(spark, groups.join(shingles.select("shingle"), "shingle", "left_semi"), "near_duplicates/open")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's
    own included.  A NULL, empty or blank text has no shingles and is its own
    component.  Rows that repeat an id are one document, linked through any of
    its texts.  A row without an id takes part only through another row with
    the same set of shingles; failing that its component is NULL.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    described = _written(docs.select(
        "doc_id", _prefixes(common_shingles(docs))("text").alias("d")).select("doc_id", "d.*"), "near_duplicates/described")

    group = F.xxhash64("n_shingles", "prefix")
    sets = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    members = materialize(spark, sets.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first(group).alias("key"), F.first("last").alias("last")), "near_duplicates/members")
    groups = members.groupBy("key", "n").agg(F.min("doc_id").alias("g"))
    members = members.join(groups, ["key", "n"]).select("digest", "doc_id", "n", "g", "last")
    members = materialize(spark, members, "near_duplicates/members")

    heads = members.where("doc_id = g").select("digest", "g")
    prefixes = sets.select("digest", "doc_id", "n_shingles", "prefix").join(
        heads, (sets["digest"] == heads["digest"]) & (sets["doc_id"] == heads["g"]), "left_semi").dropDuplicates(["doc_id", "digest"])
    # Size and place travel as one number: these are by far the most rows that are shuffled.
    shared = prefixes.select(F.col("doc_id").alias("g"), "n_shingles", F.posexplode("prefix").alias("place", "shingle")).select(
        "g", "shingle", (F.shiftleft("n_shingles", 32) + F.col("place")).alias("n_place"))
    shared = shared.withColumn("held", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("held > 1").select(
        "g", F.shiftright("n_place", 32).alias("n"), F.col("n_place").bitwiseAND((1 << 32) - 1).alias("place"), "shingle", "held")
    shared = materialize(spark, shared, "near_duplicates/shared")

    # A shingle's head is its most typical group, whose other shingles are held by most.  Each group meets the head
    # with which it shares most of its prefix, if that is a quarter at least.
    typical = shared.groupBy("g").agg(F.sum("held").alias("held"))
    heads = shared.select("shingle", "g").join(typical, "g").groupBy("shingle").agg(F.max(F.struct("held", "g"))["g"].alias("head"))
    stars = shared.join(heads, "shingle").where("g != head").groupBy("g", "head").agg(
        F.count(F.lit(1)).alias("common"), F.first("n").alias("n")).where(F.col("common") >= F.col("n") / 20)
    stars = stars.groupBy(F.col("g").alias("a")).agg(F.max(F.struct("common", "head"))["head"].alias("b"))
    stars = stars.unionAll(members.where("doc_id != g").select(F.col("g").alias("a"), F.col("doc_id").alias("b")))
    links = _verify(stars, _sets_for(stars, docs, members))

    joined, open_groups = _still_open(shared, members, links)
    # Linked sets agree in nothing before their first common shingle, so from there on both must be long enough.
    x, y = open_groups.alias("x"), open_groups.alias("y")
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.g") < F.col("y.g"))
                   & (F.least(F.expr("x.n - x.place"), F.expr("y.n - y.place")) >= _overlap_needed(F.col("x.n"), F.col("y.n")))
                   & (F.least("x.low", "y.low") != F.greatest("x.high", "y.high"))).select(
        F.col("x.g").alias("ga"), F.col("y.g").alias("gb"), F.col("x.n").alias("n"), F.col("y.n").alias("m")).distinct()

    # Whichever prefix ends first in the global order, the sets agree in their common prefix shingles and at most in
    # what lies behind that prefix.  All shingles that such a pair has in common are open, so only these are compared.
    # An id with several texts has no single prefix and is not filtered.
    pairs = materialize(spark, pairs, "near_duplicates/close")
    close = pairs.select(F.explode(F.array("ga", "gb")).alias("g")).distinct()
    single = members.where("doc_id = g").groupBy("g").agg(F.count(F.lit(1)).alias("texts"), F.first("last").alias("last")).where("texts = 1")
    single = open_groups.join(close, "g", "left_semi").groupBy("g").agg(F.collect_list("shingle").alias("prefix")).join(single, "g")
    single = materialize(spark, single, "near_duplicates/prefixes")
    pairs = pairs.join(single.select(F.col("g").alias("ga"), F.col("prefix").alias("pa"), F.col("last").alias("la")), "ga", "left").join(
        single.select(F.col("g").alias("gb"), F.col("prefix").alias("pb"), F.col("last").alias("lb")), "gb", "left")
    behind = F.ceil(4 * F.when(F.col("la") <= F.col("lb"), F.col("n")).otherwise(F.col("m")) / 5) - 1
    linkable = F.size(F.array_intersect("pa", "pb")) + behind >= _overlap_needed(F.col("n"), F.col("m"))
    pairs = pairs.where(F.col("pa").isNull() | F.col("pb").isNull() | linkable).select("ga", "gb").distinct()
    within = joined.where("doc_id != g").select(F.col("g").alias("ga"), F.col("g").alias("gb")).distinct()
    ma = joined.select(F.col("g").alias("ga"), F.col("doc_id").alias("a"), F.col("component").alias("ca"))
    mb = joined.select(F.col("g").alias("gb"), F.col("doc_id").alias("b"), F.col("component").alias("cb"))
    pairs = pairs.unionAll(within).join(ma, "ga").join(mb, "gb").where(
        "ca != cb AND (ga != gb OR a < b)").select("a", "b")
    pairs = materialize(spark, pairs, "near_duplicates/pairs")
    links = links.unionAll(_verify(pairs, _sets_for(pairs, docs, members)))

    found = members.join(component_links(spark, links, "near_duplicates/components"), F.col("doc_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component_id"))
    return described.select("doc_id", "n_shingles", "digest").join(found, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_per_component(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that stay when each component keeps its smallest ``doc_id``.

    Rows without shingles or without an id stay.  Of rows that repeat a kept
    id, one stays for each different set of shingles.
    """
    found = near_duplicates(docs)
    copies = _sendable(found.where("doc_id != component_id").select("doc_id").distinct())
    repeated = _sendable(found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    rows = docs.select("doc_id", F.struct("*").alias("doc")).join(copies, "doc_id", "left_anti")
    digest = F.pandas_udf(_set_digests, "binary")("doc.text")
    once = rows.join(repeated, "doc_id", "left_semi").withColumn("digest", digest).dropDuplicates(["doc_id", "digest"]).drop("digest")
    return rows.join(repeated, "doc_id", "left_anti").unionAll(once).select("doc.*")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size and near-duplicate component of all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
