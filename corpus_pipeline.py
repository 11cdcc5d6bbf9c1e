"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept, which are written
as Parquet and read again in between. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stockwright.llm.decontamination import drop_contaminated
from stockwright.llm.line_runs import drop_repeated_lines
from stockwright.llm.near_duplicates import keep_one_of_each
from stockwright.llm.packing import pack_documents
from stockwright.llm.toxicity import learn_toxicity, tag_toxicity
from stockwright.session import new_run_dir

TOXIC_FROM = 0.5
SIMILAR_FROM = 0.8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from ``labels``, finds clean."""
    scored = tag_toxicity(docs, learn_toxicity(spark, sf_dir))
    return scored.filter(scored["toxic_score"] < TOXIC_FROM).select(docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of passages of 50 words or more."""
    return drop_repeated_lines(docs, spark)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs, spark, similarity=SIMILAR_FROM)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in training windows."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeats),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir`` and return the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
