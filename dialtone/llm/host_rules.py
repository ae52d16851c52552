"""Quality rules whose verdict also weighs how a document's host does as a whole.

Each text is measured against simple rules.  Failures are then counted per
host, each host's failure rate is shrunk towards the rate of all hosts with a
beta prior fitted to the corpus, and documents of hosts that mostly fail are
dropped even where they pass on their own: what such a host publishes is
rarely worth keeping, while a host of few documents is given the benefit of
the doubt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm.words import window_hashes, word_hashes
from dialtone.sources.workspace import materialize

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
#: A host is dropped when its shrunk failure rate is above this share.
MAX_HOST_FAILURE = 0.5

_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words inside repeated 8-word windows."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = window_hashes(word_hashes(words), REPEAT_WINDOW)
    repeated = 0
    if len(windows):
        _, back, times = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[back] > 1)
        if len(starts):
            edges = np.zeros(len(words) + 1, np.int64)
            edges[starts] += 1
            np.subtract.at(edges, starts + REPEAT_WINDOW, 1)
            repeated = int((np.cumsum(edges[:-1]) > 0).sum())
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def _measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([text_counts(t) for t in batch], columns=[c.split()[0] for c in _COUNTS.split(", ")])


def host_verdicts(measured: DataFrame) -> DataFrame:
    """``host, host_docs, host_failure_rate`` from rows of ``host, base_failed``.

    The prior is the beta distribution with the mean and variance of the
    hosts' own rates (method of moments, hosts weighted by their documents);
    where hosts do not differ by more than chance, the prior dominates.
    """
    hosts = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("host_docs"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("host_docs")
    moments = hosts.agg(
        F.sum("failed").alias("failed"), F.sum("host_docs").alias("docs"), F.count(F.lit(1)).alias("hosts"),
        F.sum(F.col("host_docs") * rate * rate).alias("squares")).first()
    docs = moments.docs or 1
    mean = min(max((moments.failed or 0) / docs, 1e-3), 1 - 1e-3)
    chance = mean * (1 - mean) * (moments.hosts or 0) / docs
    between = max((moments.squares or 0) / docs - mean * mean - chance, 1e-4)
    strength = max(mean * (1 - mean) / between - 1, 1.0)
    return hosts.select("host", "host_docs", (
        (F.col("failed") + mean * strength) / (F.col("host_docs") + strength)).alias("host_failure_rate"))


def apply_host_rules(docs: DataFrame, host: str = "source", max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """Measures, own verdict and final verdict of every document.

    Reads ``doc_id``, ``text`` and the host column.  One row per input row,
    repeated rows included; a NULL or empty text has no words and fails.
    Documents without a host form no host and keep their own verdict.  An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    measure = F.pandas_udf(_measure, _COUNTS)
    measured = docs.select("doc_id", F.col(host).alias("host"), measure("text").alias("m")).select("doc_id", "host", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = materialize(spark, measured.withColumn("base_failed", failed), "host_rules")
    verdicts = materialize(spark, host_verdicts(measured.where("host IS NOT NULL")), "host_rules")
    bad_host = F.coalesce(F.col("host_failure_rate") > max_host_failure, F.lit(False))
    return measured.join(verdicts, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~bad_host).alias("kept"), "host_failure_rate")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and verdicts of all documents, with ``source`` as the host."""
    return apply_host_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
