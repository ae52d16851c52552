"""How document filters interact: what each removes in every order they could be applied in.

A document passes or fails each of five filters, so a part of the corpus (here
a language) is described by 32 counts: a 2x2x2x2x2 tensor with one axis for
each filter.  Every figure about a filter order is a contraction of that
tensor: along each axis it selects the documents that pass, those that fail or
all of them.  Texts are read once; the 120 orders cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dialtone.sources.workspace import materialize

#: Fewer than 200 words; under half of the words distinct; over 3 % capitals; symbols; copy of an earlier text.
FILTERS = "ABCDE"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"
_COPY = FILTERS.index("E")

#: What a contraction takes along one axis, as weights of (pass, fail).
_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)
_MEASURES = ["docs", "good", "toxic"]


def failed_by_text(text: str | None) -> int:
    """The filters that a text fails by itself, as bits in the order of ``FILTERS``."""
    raw = (text or "").encode()
    # The bytes at which ``bytes.split`` cuts are the space and the controls tab to carriage return.
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    failed = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text or ""),
              len(raw.translate(None, _SYMBOLS)) < len(raw))
    return sum(bit << k for k, bit in enumerate(failed))


def _judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame({"failed": [failed_by_text(t) for t in batch],
                            "digest": [xxh3_128_digest((t or "").encode()) for t in batch]})


def order_figures(tensor: np.ndarray) -> pd.DataFrame:
    """All figures of one part for every order and step, from counts shaped ``(3, 2, 2, 2, 2, 2)``.

    The first axis holds all documents, the good and the toxic ones.
    """
    orders = list(permutations(range(len(FILTERS))))
    steps = [(order, k) for order in orders for k in range(len(FILTERS))]

    def contract(earlier, this, later) -> np.ndarray:
        """One row of measures for each order and step."""
        chosen = np.array([[earlier if order.index(f) < k else this if order[k] == f else later for f in range(len(FILTERS))]
                           for order, k in steps], np.int64)
        return np.einsum("mabcde,na,nb,nc,nd,ne->nm", tensor, *chosen.transpose(1, 0, 2))

    removed = contract(_PASS, _FAIL, _ALL)
    this = np.array([order[k] for order, k in steps])
    over_all_orders = np.bincount(this, removed[:, 0]).round().astype(np.int64)
    return pd.DataFrame({
        "filter_order": ["".join(FILTERS[f] for f in order) for order, _ in steps],
        "step": [k + 1 for _, k in steps],
        "kept": contract(_PASS, _PASS, _ALL)[:, 0],
        "removed": removed[:, 0],
        "redundant": contract(_ALL, _FAIL, _ALL)[:, 0] - removed[:, 0],
        "unique_fails": contract(_PASS, _FAIL, _PASS)[:, 0],
        "good_lost": removed[:, 1],
        "toxic_lost": removed[:, 2],
        "shapley": over_all_orders[this],
    })


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, docs, good, toxic``: documents by the exact set of filters they fail, 32 rows a part at most.

    A text is a copy if a smaller ``doc_id`` has the same text.  The first of
    each text is found by an aggregate and met again by id and text, so no
    task gathers the copies.
    """
    judge = F.pandas_udf(_judge, "failed int, digest binary")
    judged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), judge("text").alias("j"))
    judged = judged.groupBy("doc_id", "part", "j.failed", "j.digest").agg(F.count(F.lit(1)).alias("docs"))
    judged = materialize(docs.sparkSession, judged, "filter_audit/judged")
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marked = judged.join(firsts, ["doc_id", "digest"], "left").join(labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")), "doc_id", "left")
    copy = F.when(F.col("doc_id").isNotNull() & F.col("first").isNull(), 1 << _COPY).otherwise(0)
    return marked.groupBy("part", (F.col("failed") + copy).alias("failed")).agg(
        F.sum("docs").alias("docs"), *(F.sum(F.col("docs") * F.coalesce(name, F.lit(0))).alias(name) for name in ("good", "toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Figures of every part, filter order and step, from ``doc_id, text, lang`` and ``doc_id, quality, toxic``.

    ``kept`` documents remain after a step and ``removed`` ones go at it;
    ``redundant`` ones fail its filter but went earlier; ``unique_fails`` fail
    no other filter.  ``good_lost`` and ``toxic_lost`` are the removed
    documents labelled so.  ``shapley`` is what the filter removes summed over
    all orders, a fair measure of its own contribution.

    A NULL text is empty and a NULL language the part ``''``.  Every row of
    ``docs`` counts, repeated rows too: they are no copies of each other, as
    their id is the same.  A row without an id is never a copy and makes none.
    If labels of one id differ, a 1 counts.  No documents give no rows.
    """
    cells = failure_counts(docs, labels).groupBy("part").agg(F.collect_list(F.struct("failed", *_MEASURES)).alias("cells"))

    def contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, found in zip(batch["part"], batch["cells"]):
                counts = np.zeros((len(_MEASURES), 2 ** len(FILTERS)), np.int64)
                for cell in found:
                    counts[:, cell["failed"]] = [cell[name] for name in _MEASURES]
                # The lowest bit is the first filter, which reshaping puts on the last axis.
                tensor = counts.reshape(-1, *(2,) * len(FILTERS)).transpose(0, *range(len(FILTERS), 0, -1))
                figures = order_figures(tensor)
                figures.insert(0, "part", part)
                yield figures

    return cells.mapInPandas(contract, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                       "unique_fails long, good_lost long, toxic_lost long, shapley long")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction of the filters on all documents, by language."""
    return audit_filters(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
