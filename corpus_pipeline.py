"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame that is written as Parquet and read again as the next
step's ``docs``.  All but the last return the columns of ``docs``.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUT``.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm import batches
from dialtone.llm.credentials import redacted
from dialtone.llm.decontaminate import without_leaks
from dialtone.llm.language import language_of, train
from dialtone.llm.near_duplicates import one_per_component
from dialtone.llm.packing import pack
from dialtone.sources.workspace import materialize


#: Documents that Python takes at once; some are very long.
DOCUMENTS_AT_ONCE = 1000


def _session(spark: SparkSession) -> None:
    """Settings for the jobs that write a stage's result."""
    spark.conf.set(batches.SETTING, DOCUMENTS_AT_ONCE)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; empty texts, texts without letters and those as close to another language go."""
    _session(spark)
    found = docs.select(F.struct("*").alias("doc"), language_of(train(docs)).alias("found"))
    return found.where(~F.col("found.ambiguous")).select("doc.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    _session(spark)
    return one_per_component(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item of the benchmark table."""
    _session(spark)
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts and count their characters anew; no document is dropped."""
    _session(spark)
    cleaned = docs.withColumn("text", redacted())
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and their places in the training sequences."""
    _session(spark)
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", clean_of_benchmarks),
    ("credentials", without_credentials),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
