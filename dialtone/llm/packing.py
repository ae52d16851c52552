"""Packing documents into training sequences as a cutting-stock problem.

Documents are tokenized and pieces of at most a sequence's length counted by
length.  That histogram, whose size does not depend on the corpus, is solved on
Spark's driver: a linear program over filling patterns ("two pieces of 1,300
tokens and one of 1,400") gets its columns one by one from a knapsack dynamic
program, fractional counts are rounded down, and the few pieces left over are
packed by first fit.  Every piece then finds its place from its rank among the
pieces of its length.  A document is cut only if it is longer than a sequence.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dialtone.llm.batches import few_at_once
from dialtone.llm.tokens import TextTokenizer
from dialtone.sources.workspace import materialize

SEQUENCE = 4096
#: More share more words, which are tokenized once; fewer take less memory.
DOCUMENTS_AT_ONCE = 2000
#: Lengths are rounded up to this many tokens for the patterns.
UNIT = 16
END_OF_TEXT = 2
#: The linear program stops once no solution can save more than this share of its sequences.
SLACK = 0.001


def pieces(ids: bytes, with_ids: bool) -> list[dict]:
    """A document's pieces: whole sequences, then the rest."""
    parts = [(at, ids[at:at + 4 * SEQUENCE]) for at in range(0, len(ids), 4 * SEQUENCE)]
    return [{"start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part), "doc_tokens": len(ids) // 4,
             "ids": part if with_ids else None} for at, part in parts]


def tokenized_pieces(docs: DataFrame, tokenizer: str, with_ids: bool) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, ids``: each document's ids and an end mark, cut into pieces."""
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    fields = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())]
    fields += [("ids", pa.binary())] if with_ids else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TextTokenizer(tokenizer)
        for batch in batches:
            found = ((k, p) for k, ids in enumerate(tokens.ids_of(batch.column(1))) for p in pieces(ids.tobytes() + end, with_ids))
            # A few hundred pieces at a time, so that little is held beside the batch itself.
            for some in itertools.batched(found, 500):
                columns = [pa.array([p[name] for _, p in some], kind) for name, kind in fields]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([k for k, _ in some], pa.int64())), *columns], ["doc_id", *(name for name, _ in fields)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _best_pattern(worth: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The filling of one sequence with the greatest worth (unbounded knapsack) and how often it takes each size."""
    best = np.zeros(capacity + 1)
    take = np.full(capacity + 1, -1)
    by_size = np.argsort(sizes)
    ordered, gain = sizes[by_size], worth[by_size]
    for room in range(1, capacity + 1):
        fits = np.searchsorted(ordered, room, side="right")
        best[room] = best[room - 1]
        if fits:
            offers = best[room - ordered[:fits]] + gain[:fits]
            k = int(offers.argmax())
            if offers[k] > best[room] + 1e-12:
                best[room], take[room] = offers[k], by_size[k]
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if take[room] < 0:
            room -= 1
        else:
            pattern[take[room]] += 1
            room -= sizes[take[room]]
    return float(best[capacity]), pattern


def filling_patterns(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces by size) and how many sequences use each; together they hold exactly the demand.

    Column generation for the cutting-stock linear program: the simplex basis
    starts with patterns of one size each, and the dual prices of each basis
    choose the next pattern, until none saves a sequence.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    want = np.array([demand[s] for s in sizes], float)
    basis = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    # Slightly different demands keep the simplex method from cycling among equally good bases.
    used = inverse @ (want + np.linspace(1e-7, 1e-6, len(want)))
    while True:
        value, pattern = _best_pattern(inverse.sum(0), sizes, capacity)
        if value <= 1 + SLACK:
            break
        step = inverse @ pattern
        ratios = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        used = np.maximum(used - ratios[out] * step, 0)
        used[out] = ratios[out]
        basis[:, out] = pattern
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    whole = np.floor(np.maximum(np.linalg.solve(basis, want), 0) + 1e-6)
    found = [({int(s): int(n) for s, n in zip(sizes, basis[:, k]) if n}, int(whole[k])) for k in np.flatnonzero(whole)]
    rest = np.repeat(sizes, (want - basis @ whole).round().astype(int))[::-1]
    bins: list[list[int]] = []
    room = np.empty(0, int)
    for size in rest:
        fits = np.flatnonzero(room >= size)
        if len(fits):
            bins[fits[0]].append(int(size))
            room[fits[0]] -= size
        else:
            bins.append([int(size)])
            room = np.append(room, capacity - size)
    return found + [(dict(Counter(b)), 1) for b in bins]


def place(found: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` and a unique ``_row``, both read from files.

    The rows are numbered by more than one job, so their numbers must not
    depend on how Spark deals out the files at the time.
    """
    spark = found.sparkSession
    found = found.withColumn("_size", F.ceil(F.col("length") / UNIT).cast("int"))
    # Ranks within a size are counted in blocks of rows, so a size that most pieces share is not ranked by one task.
    found = found.withColumn("_block", F.shiftright("_row", 33) * 10_000 + F.floor(F.col("_row") % (1 << 33) / 100_000))
    blocks = found.groupBy("_size", "_block").count()
    before = Window.partitionBy("_size").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = materialize(spark, blocks.withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))), "packing/blocks")
    demand = {r["_size"]: r["n"] for r in blocks.groupBy("_size").agg(F.sum("count").alias("n")).collect()}
    slots, sequence, taken = [], 0, Counter()
    for pattern, times in filling_patterns(demand, SEQUENCE // UNIT):
        for size, each in pattern.items():
            slots.append((size, taken[size], taken[size] + each * times, sequence, each))
            taken[size] += each * times
        sequence += times
    # At most one row for each size in each pattern, and no more patterns than about twice the sizes.
    slots = F.broadcast(spark.createDataFrame(slots, "_size int, _low long, _high long, _first long, _each long"))
    in_block = Window.partitionBy("_size", "_block").orderBy("_row")
    ranked = found.join(blocks.drop("count"), ["_size", "_block"]).withColumn(
        "_rank", F.col("_before") + F.row_number().over(in_block) - 1)
    placed = ranked.alias("r").join(slots.alias("s"), (F.col("r._size") == F.col("s._size")) & (
        F.col("_rank") >= F.col("_low")) & (F.col("_rank") < F.col("_high"))).select(
        "r.*", (F.col("_first") + F.floor((F.col("_rank") - F.col("_low")) / F.col("_each"))).alias("sequence_id"))
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("_size"), "_row").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).drop(
        "_size", "_row", "_block", "_before", "_rank")


def pack(docs: DataFrame, tokenizer: str, with_ids: bool = True) -> DataFrame:
    """One row per piece of the documents in ``doc_id, text``: where its tokens lie in the training sequences.

    ``start`` and ``length`` name the piece within its document, ``sequence_id``
    and ``offset`` its place, ``ids_crc32`` checks its ids and ``ids``, if asked
    for, holds them as little-endian 32-bit integers.  A NULL or empty text is
    the end mark alone.  Each input row is a document of its own, whether or
    not its id is repeated or NULL.  ``tokenizer`` is a ``tokenizers`` file.
    """
    found = tokenized_pieces(docs, tokenizer, with_ids).withColumn("_row", F.monotonically_increasing_id())
    with few_at_once(docs.sparkSession, DOCUMENTS_AT_ONCE):
        found = materialize(docs.sparkSession, found, "packing/pieces")
    if not with_ids:
        return place(found)
    # The ids are most of the data and are joined at the end, so that they are not sorted with every step.
    placed = place(found.drop("ids").withColumn("_piece", F.col("_row")))
    return placed.join(found.select(F.col("_row").alias("_piece"), "ids"), "_piece").select(
        *[c for c in found.columns if c != "_row"], "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in sequences of 4,096 tokens, with the tokenizer in ``$TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, with_ids=False)
