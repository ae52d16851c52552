"""Text quality learned from good examples and unlabelled web text only.

Lists of good documents exist; lists of bad ones would describe yesterday's
junk.  The classifier therefore learns from trusted positives and from all
unlabelled documents, a mixture of both kinds, by minimising the non-negative
unbiased risk (a logistic model).  The share of good documents in the mixture
is estimated first: it is the least ratio, over kinds of text, of their
frequency in the mixture to that among the positives.

Texts are described by a few traits in coarse levels.  Only the number of
documents for each combination of levels reaches Spark's driver, so every
document counts in training while what is collected stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm.folds import held_out
from dialtone.sources.workspace import materialize

#: Upper bounds of the levels of a share; with six traits at most 6 ** 5 * 8 combinations exist.
SHARES = np.array([0.002, 0.01, 0.03, 0.08, 0.2])
WORDS = np.array([1, 5, 20, 100, 500, 2000, 10000])
TRAITS = ("symbols", "shouts", "capitals", "digits", "repeats", "words")
GOOD_SCORE = 0.5

_SYMBOLS = b"#*$%&|<>@^~_=+{}[]\\/`"
_SHOUTS = b"!?"
_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_LEVELS = ", ".join(f"{t} int" for t in TRAITS)


def text_traits(text: str | None) -> list[float]:
    """Shares of symbols, exclamations, capitals and digits among the bytes, of repeated word pairs, and the word count."""
    raw = text.encode() if text else b""
    words = raw.split()
    size = max(len(raw), 1)
    shares = [(len(raw) - len(raw.translate(None, kind))) / size for kind in (_SYMBOLS, _SHOUTS, _CAPITALS, _DIGITS)]
    pairs = len(words) - 1
    return [*shares, 1 - len(set(zip(words, words[1:]))) / pairs if pairs > 0 else 0.0, len(words)]


def trait_levels(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the level of each trait."""

    def levels(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            traits = np.array([text_traits(t) for t in batch]).reshape(-1, len(TRAITS))
            found = np.searchsorted(SHARES, traits, side="left")
            found[:, -1] = np.searchsorted(WORDS, traits[:, -1], side="right")
            yield pd.DataFrame(found, columns=list(TRAITS))

    return docs.select("doc_id", F.pandas_udf(levels, _LEVELS)("text").alias("t")).select("doc_id", "t.*")


def share_of_good(unlabelled: np.ndarray, positive: np.ndarray, enough: float = 0.05) -> float:
    """The class prior, from counts by kind of text; kinds rare among the positives say too little."""
    u, p = unlabelled / max(unlabelled.sum(), 1), positive / max(positive.sum(), 1)
    common = p >= enough
    if not common.any():
        return 0.5
    # Sampling error makes the least ratio too small, so it is allowed for.
    error = np.sqrt(1 / np.maximum(positive[common], 1) + 1 / np.maximum(unlabelled[common], 1))
    return float(np.clip((u[common] / p[common] * (1 + error)).min(), 0.05, 0.99))


def fit(cells: np.ndarray, unlabelled: np.ndarray, positive: np.ndarray, rounds: int = 600, rate: float = 0.05) -> np.ndarray:
    """Weights by trait and level, from the levels of each combination and its counts.

    The risk is ``prior * loss(positives as good) + max(0, loss(unlabelled as
    bad) - prior * loss(positives as bad))``.  Where the second part would be
    negative the fit has begun to explain away the positives, and the step is
    taken in the opposite direction for that part.
    """
    width = max(len(WORDS), len(SHARES)) + 1
    columns = cells + width * np.arange(cells.shape[1])
    weights = np.zeros(width * cells.shape[1])
    if not positive.sum() or not unlabelled.sum():
        return weights.reshape(-1, width)
    prior = share_of_good(unlabelled, positive)
    u, p = unlabelled / unlabelled.sum(), positive / positive.sum()
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        margin = weights[columns].sum(1)
        good = 1 / (1 + np.exp(-margin))
        as_bad = np.logaddexp(0, margin)
        rest = (u - prior * p) @ as_bad
        slope = (u - prior * p) * good
        slope = slope - prior * p * (1 - good) if rest >= 0 else -slope
        grad = np.bincount(columns.ravel(), np.repeat(slope, cells.shape[1]), len(weights)) + 1e-4 * weights
        mean += 0.1 * (grad - mean)
        spread += 0.01 * (grad * grad - spread)
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return weights.reshape(-1, width)


def quality_score(weights: np.ndarray) -> Column:
    margin = sum((F.element_at(F.array(*map(F.lit, row)), F.col(trait) + 1) for trait, row in zip(TRAITS, weights.tolist())), F.lit(0.0))
    return 1 / (1 + F.exp(-margin))


def score_quality(docs: DataFrame, positives: DataFrame) -> DataFrame:
    """``doc_id, score`` for each row of ``doc_id, text``; ``positives`` lists the ``doc_id`` of trusted good ones.

    NULL and empty texts are one kind of text like any other.  Without
    positives every score is 0.5.  One row per input row.
    """
    levels = materialize(docs.sparkSession, trait_levels(docs), "quality/levels")
    trusted = positives.select("doc_id").distinct().withColumn("trusted", F.lit(1))
    cells = levels.join(trusted, "doc_id", "left").groupBy(*TRAITS).agg(
        F.count(F.lit(1)).alias("n"), F.count("trusted").alias("positive")).orderBy(*TRAITS).toPandas()
    weights = fit(cells[list(TRAITS)].to_numpy(int), cells["n"].to_numpy(float), cells["positive"].to_numpy(float))
    return levels.select("doc_id", quality_score(weights).alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents; a third of them never serves as a positive and is marked ``held_out``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), labels.where((F.col("quality") == 1) & ~held_out(3, 1)))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
