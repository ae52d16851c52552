"""Benchmark decontamination: find test items quoted in training documents.

Items are indexed by their words with BM25 weights, scaled so that a passage
holding all of an item scores 1 for it.  Word rarity is counted over the
training documents, so everyday words weigh next to nothing.  An item is
listed only under its rarest words, just enough of them that a passage with
none of these cannot reach the threshold.  Each passage of each document then
looks up all items above the threshold by block-max WAND: lists are read in
item order and blocks whose greatest weights cannot add up to the threshold
are skipped.  A match counts once enough word triples of both the item's
question and its answer, or most triples of the whole item, occur in the passage.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Share of an item's BM25 weight that a passage must hold.
THRESHOLD = 0.5
#: Share of the word triples of question and answer that must occur in the passage.
MIN_OVERLAP = 0.5
#: An answer has at least so many words, if the item has twice as many.
ANSWER_WORDS = 8
#: Items indexed at a time: the index of one block is sent to every task, further blocks take further passes.
ITEMS_PER_BLOCK = 20_000
_POSTINGS_PER_BLOCK = 16
_K1, _B = 1.2, 0.75

_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"(?<=[.!?:])\s+")
_LEAKS = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double, first_word: long>>"


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words of an item's last sentence are its answer; of a single sentence, the last third.

    A short answer is extended by the words before it, up to half of the item,
    so that one changed word does not hide it.
    """
    sentences = [s for s in map(words_of, _SENTENCE_END.split(text)) if s]
    words = [w for s in sentences for w in s]
    answer = len(sentences[-1]) if len(sentences) > 1 else len(words) // 3
    cut = len(words) - max(answer, min(ANSWER_WORDS, len(words) // 2))
    return words[:cut], words[cut:]


def triples(words: list[str]) -> set[tuple[str, ...]]:
    size = min(3, len(words))
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if size else set()


def overlap(part: list[str], passage: list[str]) -> float:
    """Share of the part's word triples that occur in the passage; an empty part is always there."""
    wanted = triples(part)
    if not wanted:
        return 1.0
    size = min(3, len(part))
    return len(wanted & {tuple(passage[k:k + size]) for k in range(len(passage) - size + 1)}) / len(wanted)


class ItemIndex:
    """Inverted index of test items with the greatest weight of each block of postings."""

    def __init__(self, items: list[tuple[int, str]], found_in: dict[str, int], documents: int):
        parts = [(i, *question_and_answer(text)) for i, text in items]
        self.items = [p for p in parts if p[1] or p[2]]
        lengths = [len(q) + len(a) for _, q, a in self.items]
        mean = sum(lengths) / max(len(lengths), 1)
        #: Passages overlap by half, so any run of words as long as the longest item lies within one.
        self.step = max([32, *lengths])
        self.weights: list[dict[str, float]] = []
        lists: dict[str, list[tuple[int, float]]] = defaultdict(list)
        rest = []
        for at, (_, question, answer) in enumerate(self.items):
            weights = {}
            for word, n in Counter(question + answer).items():
                seen = found_in.get(word, 0)
                rarity = math.log(1 + (documents - min(seen, documents) + 0.5) / (seen + 0.5))
                weights[word] = rarity * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * lengths[at] / mean))
            total = sum(weights.values())
            weights = {w: x / total for w, x in weights.items()}
            self.weights.append(weights)
            left = 1.0
            for word in sorted(weights, key=lambda w: (-weights[w], w)):
                if left < THRESHOLD:
                    break
                lists[word].append((at, weights[word]))
                left -= weights[word]
            rest.append(max(left, 0.0))
        #: What the words under which an item isn't listed can add at most.
        self.rest = max(rest, default=0.0)
        self.lists = dict(lists)
        self.blocks = {w: [max(x for _, x in found[k:k + _POSTINGS_PER_BLOCK]) for k in range(0, len(found), _POSTINGS_PER_BLOCK)]
                       for w, found in lists.items()}
        self.most = {w: max(blocks) for w, blocks in self.blocks.items()}

    def search(self, words: set[str]) -> list[tuple[int, float]]:
        """All items, as positions in ``items``, for which a passage with these words reaches the threshold."""
        at = {w: 0 for w in sorted(words & self.lists.keys())}
        found = []
        while at:
            order = sorted(at, key=lambda w: self.lists[w][at[w]][0])
            bound, pivot = self.rest, None
            for word in order:
                bound += self.most[word]
                if bound >= THRESHOLD:
                    pivot = self.lists[word][at[word]][0]
                    break
            if pivot is None:
                break
            # Lists that stand at the pivot or before it; nothing before it can reach the threshold.
            ahead = [w for w in order if self.lists[w][at[w]][0] <= pivot]
            following = [self.lists[w][at[w]][0] for w in order[len(ahead):len(ahead) + 1]]
            if self.lists[ahead[0]][at[ahead[0]]][0] < pivot:
                target = pivot
            elif self.rest + sum(self.blocks[w][at[w] // _POSTINGS_PER_BLOCK] for w in ahead) < THRESHOLD:
                # Nor can any item within all of these blocks, until the next list begins.
                ends = [self.lists[w][at[w] // _POSTINGS_PER_BLOCK * _POSTINGS_PER_BLOCK:][:_POSTINGS_PER_BLOCK][-1][0] for w in ahead]
                target = min([min(ends) + 1, *following])
            else:
                score = sum(x for w, x in self.weights[pivot].items() if w in words)
                if score >= THRESHOLD:
                    found.append((pivot, score))
                target = pivot + 1
            for word in ahead:
                postings, k = self.lists[word], at[word]
                while k < len(postings) and postings[k][0] < target:
                    k += 1
                if k < len(postings):
                    at[word] = k
                else:
                    del at[word]
        return found

    def leaks(self, text: str | None) -> list[dict]:
        """Verified items of a text, each with its best passage."""
        words = words_of(text)
        if self.lists.keys().isdisjoint(words):
            return []
        best: dict[int, dict] = {}
        for start in range(0, max(len(words) - self.step, 1), self.step):
            passage = words[start:start + 2 * self.step]
            if self.lists.keys().isdisjoint(passage):
                continue
            for item, score in self.search(set(passage)):
                item_id, question, answer = self.items[item]
                shares = overlap(question, passage), overlap(answer, passage)
                told = min(shares) >= MIN_OVERLAP or overlap(question + answer, passage) > 0.5
                if told and score > best.get(item_id, {"score": 0})["score"]:
                    best[item_id] = {"item_id": item_id, "score": min(score, 1.0), "question_overlap": shares[0],
                                     "answer_overlap": shares[1], "first_word": start}
        return list(best.values())


def _document_counts(docs: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """In how many documents each word of the vocabulary occurs; all documents under the empty string."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(vocabulary.intersection(words_of(text)))
            found[""] += len(batch)
        yield pd.DataFrame({"word": pd.Series(list(found), dtype=object), "n": list(found.values())})

    rows = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in rows.toLocalIterator()}


def index_items(docs: DataFrame, items: DataFrame) -> Iterator[ItemIndex]:
    """One index for each block of test items (``item_id, text``); items without a text or id are left out."""
    items = items.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    blocks = max(1, math.ceil(items.count() / ITEMS_PER_BLOCK))
    for k in range(blocks):
        block = [(r.item_id, r.text) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()]
        found_in = _document_counts(docs, {w for _, text in block for w in words_of(text)})
        yield ItemIndex(block, found_in, found_in.get("", 0))


def leaks_of(index: ItemIndex, text: str = "text") -> Column:
    """The test items of one index found in a text, as an array of structs."""

    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(index.leaks)

    # Not deterministic only for the optimiser, which would else search again for every use of the result.
    return F.pandas_udf(find, _LEAKS).asNondeterministic()(text)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id`` with score and overlaps for every test item quoted in a document.

    Reads ``doc_id, text`` and ``item_id, text``.  A NULL or empty text quotes
    nothing.  A document quoting an item several times gives one row; repeated
    document rows each give theirs.
    """
    found = None
    for index in index_items(docs, items):
        rows = docs.select("doc_id", F.explode(leaks_of(index)).alias("leak")).select("doc_id", "leak.*")
        found = rows if found is None else found.unionAll(rows)
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, with all their columns, that quote no test item."""
    for index in index_items(docs, items):
        kept = docs.select(F.struct("*").alias("doc"), leaks_of(index).alias("leaks"))
        docs = kept.where(F.size("leaks") == 0).select("doc.*")
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items quoted in the documents."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
