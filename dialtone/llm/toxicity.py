"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Only whole documents are labelled, so tokens are labelled first: a token is
toxic if it stands in a toxic document and its beginning occurs in such
documents far more often than chance allows, given all beginnings tried.  A two-state field with
features of the word, its beginnings and its endings then learns from windows
of labelled tokens.  For every document, forward and backward passes give each
token's marginal probability; runs of probable tokens are the offending spans,
and the likeliest tokens make the document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from dialtone.llm.folds import held_out
from dialtone.sources.workspace import materialize

#: Labelled documents to learn from, drawn by a hash of their ids.
LABELLED_DOCUMENTS = 20_000
#: Windows of tokens that train the field, from as many documents.
WINDOWS = 6_000
WINDOW = 32
BINS = 1 << 16
#: Share of toxic ones among the documents that hold a telling beginning.
TELLING_SHARE = 0.75
SPAN_PROBABILITY = 0.5
#: Tokens whose marginals make a document's score.
LIKELIEST = 5
TOXIC_SCORE = 0.3
#: Emission scores of words that one task remembers; emptied when full.
REMEMBERED = 500_000

_WORD = re.compile(r"\w+")
_RESULT = "score double, spans array<struct<start: int, end: int, probability: double>>"


def beginnings(word: str) -> list[str]:
    """The word itself and each beginning after which it goes on, marked ``+``."""
    return [word, *(word[:k] + "+" for k in range(3, min(len(word), 8)))]


def token_features(word: str) -> list[int]:
    """Hash bins of the word, its beginnings and its endings; the first bin is shared by all words."""
    parts = (*beginnings(word), "$" + word[-3:], "$" + word[-4:])
    return [0] + [1 + xxh3_64_intdigest(p) % (BINS - 1) for p in parts]


def telling_beginnings(toxic: pd.Series, clean: pd.Series, n_toxic: int, n_clean: int, tried: int) -> set[str]:
    """Beginnings that occur mostly in toxic documents, beyond chance (log-likelihood ratio)."""
    base = n_toxic / max(n_toxic + n_clean, 1)
    if not 0 < base < 1:
        return set()
    total = toxic + clean
    share = toxic / total
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = toxic * np.log(share / base) + np.where(clean > 0, clean * np.log((1 - share) / (1 - base)), 0)
    return set(toxic.index[(share > max(TELLING_SHARE, base)) & (gain > np.log(max(tried, 2)))])


def _cuttable(text: str) -> str:
    """The text as words are cut from it: lower-cased, unless that would move its characters."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else text


def words_of(text: str) -> list[str]:
    """The lower-cased words of a text, one for each match in :func:`_cuttable`."""
    cut = _cuttable(text)
    found = _WORD.findall(cut)
    return found if cut is not text else [w.lower() for w in found]


class TokenField:
    """A conditional random field with the states harmless and toxic."""

    def __init__(self):
        self.emit = np.zeros(BINS, np.float64)
        self.emit[0] = -4.0
        #: Log potentials from the first state to the second.
        self.moves = np.array([[0.0, -1.0], [0.0, 0.0]])
        self.known: dict[str, float] = {}

    def __getstate__(self):
        return {"emit": self.emit.astype(np.float32), "moves": self.moves, "known": {}}

    def _passes(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Odds of the toxic state for each token, given itself and what stands before it, and given what follows.

        All texts, which lie end to end in ``scores``, step together, longest
        first, so that each step works on those that still have tokens.
        """
        (m00, m01), (m10, m11) = np.exp(self.moves)
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        forward, backward = np.zeros(len(scores)), np.zeros(len(scores))
        odds = np.ones(len(lengths))
        weight = np.exp(np.clip(scores, -30, 30))
        for t, k in enumerate(active):
            at = starts[:k] + t
            odds = odds[:k]
            odds = weight[at] * (odds if t == 0 else (m01 + m11 * odds) / (m00 + m10 * odds))
            np.clip(odds, 1e-13, 1e13, out=odds)
            forward[at] = odds
        back = np.ones(0)
        for t in range(len(active) - 1, -1, -1):
            k = active[t]
            at = starts[:k] + t
            back = np.concatenate([back, np.ones(k - len(back))])
            backward[at] = back
            ahead = weight[at] * back
            back = np.clip((m10 + m11 * ahead) / (m00 + m01 * ahead), 1e-13, 1e13)
        return forward, backward

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of the toxic state for each token of texts that lie end to end in ``scores``."""
        forward, backward = self._passes(scores, lengths)
        return forward * backward / (1 + forward * backward)

    def expectations(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`marginals`, and how often each move between neighbours is expected."""
        forward, backward = self._passes(scores, lengths)
        last = np.zeros(len(scores), bool)
        last[np.cumsum(lengths) - 1] = True
        here = np.flatnonzero(~last)
        before, after = forward[here], np.exp(np.clip(scores[here + 1], -30, 30)) * backward[here + 1]
        (m00, m01), (m10, m11) = np.exp(self.moves)
        pairs = np.stack([np.full(len(here), m00), m01 * after, m10 * before, m11 * before * after])
        return forward * backward / (1 + forward * backward), (pairs / pairs.sum(0)).sum(1).reshape(2, 2)

    def learn(self, tokens: list[list[str]], labels: list[list[int]], rounds: int = 150, rate: float = 0.1, decay: float = 1e-4) -> None:
        """Raise the likelihood of labelled windows by gradient steps (Adam).

        The gradient is the labels' counts of features and moves less those
        expected under the field.
        """
        if not tokens:
            return
        lengths = np.array([len(t) for t in tokens])
        listed = [token_features(w) for t in tokens for w in t]
        owner = np.repeat(np.arange(len(listed)), [len(f) for f in listed])
        features = np.concatenate(listed)
        truth = np.concatenate([np.array(x, float) for x in labels])
        inner = np.ones(len(truth), bool)
        inner[np.cumsum(lengths) - 1] = False
        here = np.flatnonzero(inner)
        seen = np.array([[((truth[here] == a) & (truth[here + 1] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
        state = [np.zeros(BINS), np.zeros(BINS), np.zeros((2, 2)), np.zeros((2, 2))]
        for step in range(1, rounds + 1):
            p, expected = self.expectations(np.bincount(owner, self.emit[features]), lengths)
            grad = np.bincount(features, (truth - p)[owner], BINS) / len(tokens) - decay * self.emit
            moves = (seen - expected) / len(tokens) - decay * self.moves
            moves[:, 0] = 0
            for value, g, m, v in ((self.emit, grad, *state[:2]), (self.moves, moves, *state[2:])):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                value += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
            np.clip(self.moves, -5, 5, out=self.moves)

    def score_of(self, word: str) -> float:
        return float(self.emit[token_features(word)].sum())

    def scores(self, words: list[str]) -> list[float]:
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.score_of(word)
        return list(map(known.__getitem__, words))

    def spans(self, text: str, marginals: np.ndarray) -> list[dict]:
        """Runs of probably toxic tokens, as character offsets."""
        found: list[dict] = []
        last = -2
        for k, m in enumerate(_WORD.finditer(_cuttable(text))):
            if marginals[k] >= SPAN_PROBABILITY:
                if k == last + 1:
                    found[-1] |= {"end": m.end(), "probability": max(found[-1]["probability"], float(marginals[k]))}
                else:
                    found.append({"start": m.start(), "end": m.end(), "probability": float(marginals[k])})
                last = k
        return found


def _beginning_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[int(toxic)].update({b for w in set(words_of(text)) for b in beginnings(w)})
            counts[int(toxic)][""] += 1
    for toxic, found in enumerate(counts):
        yield pd.DataFrame({"beginning": pd.Series(list(found), dtype=object), "toxic": toxic, "n": list(found.values())})


def train(docs: DataFrame, labels: DataFrame) -> TokenField:
    """Learn from up to ``LABELLED_DOCUMENTS`` rows of ``doc_id, toxic`` and the texts they label."""
    spark = docs.sparkSession
    drawn = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic").limit(LABELLED_DOCUMENTS)
    known = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(drawn), "doc_id")
    known = materialize(spark, known, "toxicity/labelled")
    counts = known.select("text", "toxic").mapInPandas(_beginning_counts, "beginning string, toxic int, n long").groupBy("beginning").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("clean"))
    # Only beginnings met in several toxic documents can pass the test.
    counts = materialize(spark, counts, "toxicity/beginnings")
    told = counts.where("toxic > 2").toPandas().set_index("beginning")
    n_toxic, n_clean = (int(x) for x in told.loc[""]) if "" in told.index else (0, 0)
    told = told.drop("", errors="ignore")
    telling = telling_beginnings(told["toxic"], told["clean"], n_toxic, n_clean, counts.count())

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, toxic in zip(batch["doc_id"], batch["text"], batch["toxic"]):
                words = words_of(text)
                marks = [int(not telling.isdisjoint(beginnings(w))) for w in words]
                start = max(0, marks.index(1) - WINDOW // 2) if 1 in marks else doc_id % max(len(words) - WINDOW, 1)
                # In a harmless document no token is toxic, whatever it looks like.
                marks = [int(m and toxic) for m in marks]
                rows.append((doc_id, words[start:start + WINDOW], marks[start:start + WINDOW]))
            yield pd.DataFrame(rows, columns=["doc_id", "words", "marks"])

    sample = known.mapInPandas(windows, "doc_id long, words array<string>, marks array<int>").where(
        "size(words) > 0").orderBy(F.xxhash64("doc_id", F.lit(1)), "words").limit(WINDOWS).collect()
    field = TokenField()
    field.learn([r.words for r in sample], [r.marks for r in sample])
    return field


def score_toxicity(docs: DataFrame, field: TokenField) -> DataFrame:
    """``doc_id, score, spans`` for each row of ``doc_id, text``.

    The score is the chance that any of the likeliest tokens is toxic; NULL,
    empty and wordless texts score 0.  Spans hold offsets into the text.
    """

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for at in range(0, len(batch), 2000):
                part = [t or "" for t in batch.iloc[at:at + 2000]]
                scores = [field.scores(words_of(t)) for t in part]
                lengths = np.array([len(s) for s in scores])
                p = field.marginals(np.concatenate(scores), lengths)
                for text, marginals in zip(part, np.split(p, np.cumsum(lengths)[:-1])):
                    top = np.sort(marginals)[-LIKELIEST:]
                    spans = field.spans(text, marginals) if len(top) and top[-1] >= SPAN_PROBABILITY else []
                    rows.append((float(1 - np.prod(1 - top)), spans))
            yield pd.DataFrame(rows, columns=["score", "spans"])

    return docs.select("doc_id", F.pandas_udf(score, _RESULT)("text").alias("s")).select("doc_id", "s.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a quarter of them is never learned from and marked ``held_out``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    field = train(docs, labels.where(~held_out(4, 2)))
    return score_toxicity(docs, field).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "spans")
