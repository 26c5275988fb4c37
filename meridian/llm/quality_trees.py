"""Document quality by gradient-boosted trees over document statistics.

The statistics describe how a text is written, not what it says: lengths, character
classes, repetition and line structure.  They cost a few passes over the text's bytes.
"""

from __future__ import annotations

import operator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.learning import BoostedTrees
from meridian.llm.texts import LONGEST_SAMPLED, in_fold, labelled_sample, map_texts, read_corpus_table

THRESHOLD = 0.7
FOLDS, HELD_OUT = 4, 2  # labels of this fold are never used
# Bounds of the labelled sample that the trees are fitted on, per label.
GOOD_SAMPLE, POOR_SAMPLE = 4000, 3000

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SYMBOLS = b"#*$%&|<>~^_=+{}[]\\/@"
STOPS = b".,;:?"
CLASSES = (UPPER, DIGITS, SYMBOLS, b"!", b"|", STOPS, b"\n")


def statistics(text: bytes) -> list[float]:
    """Statistics of one text; all zero for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * (len(CLASSES) + 8)
    size, number = len(text), len(words)
    shares = [(size - len(text.translate(None, kind))) / size for kind in CLASSES]
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [*shares, np.log1p(number), size / number, len(set(words)) / number,
            sum(map(operator.eq, words, words[1:])) / number, len(set(lines)) / len(lines),
            number / len(lines), max(map(len, words)), text.count(b". ") / number]


def score_texts(model: BoostedTrees, texts: list[bytes]) -> np.ndarray:
    return model.predict(np.array([statistics(t) for t in texts], np.float64))


def train(docs: DataFrame, labels: DataFrame, good_sample: int = GOOD_SAMPLE,
          poor_sample: int = POOR_SAMPLE, longest: int = LONGEST_SAMPLED) -> BoostedTrees:
    """Fit the trees on a bounded sample of labelled documents outside the held-out fold.

    Texts of more than ``longest`` characters are scored but not learned from.
    With labels of one kind only, or none, every score is 0.5.
    """
    texts, good = labelled_sample(docs, labels, "quality", {1: good_sample, 0: poor_sample}, FOLDS, HELD_OUT,
                                  longest)
    if len(set(good.tolist())) < 2:
        return BoostedTrees(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 0.0)
    return BoostedTrees.fit(np.array([statistics(t) for t in texts]), good.astype(float))


def score_documents(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Quality of every whole text: doc_id, held_out, score and predicted.

    ``score`` is the probability of good quality and ``predicted`` is 1 from ``THRESHOLD``
    on.  ``held_out`` marks documents whose labels training never sees.  Null, empty and
    blank texts share one score, that of a text without words.  One row per input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = map_texts(docs, {"score": "double"}, lambda texts: [score_texts(shared.value, texts)])
    return scored.select("doc_id", in_fold("doc_id", FOLDS, HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the documents table, learned from the labels table."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_documents(docs, train(docs, read_corpus_table(spark, data_dir, "labels")))
