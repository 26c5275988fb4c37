"""From raw documents to tokenized training data.

Each stage gets what the one before it kept, written as Parquet in between:

1. toxicity: documents that the classifier rejects go,
2. exact_dedup: one of each group of equal texts stays,
3. near_dedup: one of each group of near-duplicates stays,
4. mixing: sources are cut or repeated to their target weights,
5. encoding: every text becomes token ids.

The classifier learns from the data folder's ``labels`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.llm import bpe, exact_dedup, mixing, simhash, toxicity
from meridian.llm.texts import read_corpus_table
from meridian.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_corpus_table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return bpe.encode_documents(docs, bpe.BpeTokenizer.from_file(bpe.vocabulary_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
