"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1.  For each bit, one binary
classifier weighs character trigrams by how much more often they occur in the
languages with +1 than in those with -1.  A text's bit margins are compared
with every codeword under the logistic loss, each bit weighted by how well its
classifier separates the two sides, and the codeword with the smallest loss
names the language.  A text whose two best languages are close is flagged.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm.folds import held_out

BINS = 1 << 14
#: Trigrams of one text are worth at most this many independent ones.
EVIDENCE = 40.0
AMBIGUOUS_GAP = 0.1
UNDETERMINED = "und"


_RESULT = "lang_pred string, score double, ambiguous boolean"


def trigram_bins(text: str) -> np.ndarray:
    """Hash bins of the byte trigrams of the lower-cased text with a space on either side."""
    b = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    codes = (b[:-2] | (b[1:-1] << np.uint32(8)) | (b[2:] << np.uint32(16))) * np.uint32(2654435761)
    return codes >> np.uint32(32 - 14)


def codewords(classes: int) -> np.ndarray:
    """One row of +1 and -1 per class: every split of up to seven classes, else the farthest apart of 64 random codes."""
    if classes <= 7:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=max(classes - 1, 0)) if -1 in rest]
        return np.array(splits or [(1,) * classes], float).T
    rng = np.random.default_rng(classes)
    bits = 10 * int(np.ceil(np.log2(classes)))
    codes = [rng.choice([-1.0, 1.0], (classes, bits)) for _ in range(64)]

    def nearest(code: np.ndarray) -> float:
        agreement = code @ code.T - 2 * bits * np.eye(classes)
        return -agreement.max()

    best = max(codes, key=nearest)
    return best[:, (best.min(0) < 0) & (best.max(0) > 0)]


def _count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if lang not in counts:
                counts[lang] = np.zeros(BINS, np.int64)
            counts[lang] += np.bincount(trigram_bins(text), minlength=BINS)
    for lang, found in counts.items():
        bins = np.flatnonzero(found)
        yield pd.DataFrame({"lang": lang, "bin": bins, "n": found[bins]})


class LanguageModel:
    """Codewords, trigram weights and bit weights; at most ``BINS`` weights for each bit."""

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        self.code = codewords(len(self.langs))
        share = np.zeros((len(self.langs), BINS))
        share[[self.langs.index(x) for x in counts["lang"]], counts["bin"]] = counts["n"]
        share = (share + 0.1) / (share + 0.1).sum(1, keepdims=True)
        plus, minus = (self.code > 0).astype(float), (self.code < 0).astype(float)
        a = plus.T @ share / np.maximum(plus.sum(0), 1)[:, None]
        b = minus.T @ share / np.maximum(minus.sum(0), 1)[:, None]
        weights = np.where(b > 0, np.log(np.maximum(a, 1e-12) / np.maximum(b, 1e-12)), 0.0)
        self.weights = weights.T.astype(np.float32)
        apart = ((a - b) * weights).sum(1)
        self.bit_weights = apart / max(apart.sum(), 1e-12) if len(self.langs) > 1 else np.ones(self.code.shape[1])

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        if not text or not self.langs or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        bins = trigram_bins(text)
        margins = self.weights[bins].mean(0) * min(len(bins), EVIDENCE)
        loss = np.logaddexp(0, -self.code * margins) @ self.bit_weights
        odds = np.exp((loss.min() - loss) * 2)
        odds /= odds.sum()
        best = int(odds.argmax())
        rest = np.delete(odds, best)
        return self.langs[best], float(odds[best]), bool(len(rest) and odds[best] - rest.max() < AMBIGUOUS_GAP)


def train(docs: DataFrame) -> LanguageModel:
    """Learn from all rows with a text and a language; the driver receives one row per language and trigram bin."""
    known = docs.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    counts = known.mapInPandas(_count_trigrams, "lang string, bin int, n long")
    return LanguageModel(counts.groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())


def language_of(model: LanguageModel, text: str = "text") -> Column:
    """A struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``."""

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang_pred", "score", "ambiguous"])

    return F.pandas_udf(predict, _RESULT)(text)


def identify_languages(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` of every row of ``doc_id, text, lang``.

    Learns from the rows that ``learn_from`` selects (all by default).  A NULL
    text, one without letters, and any text where no row has a known language
    give ``und``, score 0 and ``ambiguous``.  One row per input row.
    """
    model = train(docs if learn_from is None else docs.where(learn_from))
    return docs.select("doc_id", language_of(model).alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents; a fifth of them is never learned from and marked ``held_out``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(docs, learn_from=~held_out(5, 0))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score", "ambiguous")
