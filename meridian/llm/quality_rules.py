"""Keep or drop documents by fixed rules and a hashed n-gram classifier.

The rules are cheap counts over the whole text.  The classifier is a logistic regression
over hashed words, word pairs and the letter triples inside words, averaged over the
text, so a text's score is a sum of one looked-up value per word and word pair.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from meridian.llm.learning import fit_logistic, sigmoid
from meridian.llm.texts import (LONGEST_SAMPLED, WordTable, labelled_sample, map_texts, padded, per_text, read_corpus_table,
                                split_words)

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words in repeated windows
WINDOW = 3
KEEP_FROM = 0.5
BUCKETS = 1 << 11
PIECE = 1 << 16  # longer words are read in pieces of so many bytes
FOLDS, HELD_OUT = 4, 2  # labels of this fold are never used
GOOD_SAMPLE, POOR_SAMPLE = 2500, 2000

NOT_IN_WORDS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))  # white space, and what continues a code point
SYMBOLS = b"#*$%&|<>"


def repeated_words(numbers: np.ndarray) -> int:
    """Words inside windows of three that occur more than once, the first occurrence included."""
    windows = len(numbers) - WINDOW + 1
    if windows < 2:
        return 0
    _, own = np.unique(numbers, return_inverse=True)
    _, pairs = np.unique(own[:-1] * len(own) + own[1:], return_inverse=True)
    _, triple, times = np.unique(pairs[:windows] * len(own) + own[2:], return_inverse=True, return_counts=True)
    repeated = times[triple] > 1
    covered = np.zeros(len(numbers), bool)
    for step in range(WINDOW):
        covered[step:step + windows] |= repeated
    return int(covered.sum())


def word_buckets(words: list[bytes]) -> np.ndarray:
    """Bucket of each word as a whole."""
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS


def letter_buckets(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte triples of zero-padded words, edges included, and which are real."""
    wide = np.zeros((len(matrix), matrix.shape[1] + 2), np.int64)
    wide[:, 1:-1] = matrix
    codes = (wide[:, :-2] * 257 + wide[:, 1:-1]) * 257 + wide[:, 2:]
    return BUCKETS + (codes * 0x9E3779B1 >> 13) % BUCKETS, matrix > 0


def word_letters(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Letter buckets of all words: (positions, buckets, which are real, real ones in the whole word).

    A very long word comes in several pieces.  Each is read with the bytes beside it, so
    that together they have the triples of the whole word.
    """
    for some, matrix in padded(words, PIECE):
        letters, real = letter_buckets(matrix)
        yield some, letters, real, np.maximum(real.sum(axis=1), 1)
    for i, word in enumerate(words):
        for at in range(0, len(word), PIECE) if len(word) > PIECE else ():
            first = min(at, 1)
            letters, real = letter_buckets(np.frombuffer(word[at - first:at + PIECE + 1], np.uint8)[None, :])
            own = slice(first, first + PIECE)
            yield np.array([i]), letters[:, own], real[:, own], np.array([max(len(word) - word.count(0), 1)])


def pair_buckets(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bucket of each word with the one before it, from their own buckets.

    The first word of a text is paired with nothing.
    """
    before = np.concatenate([[0], words[:-1]]) + 1
    before[(np.cumsum(counts) - counts)[counts > 0]] = 0
    return 2 * BUCKETS + (before * 31 + words) % BUCKETS


class NgramModel:
    """One weight per bucket, the bias last, and the slope and offset of the calibration."""

    def __init__(self, weights: np.ndarray, calibration: np.ndarray):
        self.weights, self.calibration = weights, calibration
        self.known = WordTable(self.word_values)

    def __reduce__(self):
        return NgramModel, (self.weights, self.calibration)

    def word_values(self, words: list[bytes]) -> np.ndarray:
        """Per word its bucket, and the weights of itself and, on average, of its letters."""
        buckets = word_buckets(words)
        values = self.weights[buckets].astype(np.float64)
        for some, letters, real, number in word_letters(words):
            values[some] += (self.weights[letters] * real).sum(axis=1) / number
        return np.column_stack([buckets, values])

    def margins(self, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Decision value of each text, from its words' values."""
        pairs = self.weights[pair_buckets(values[:, 0].astype(np.int64), counts)]
        return per_text(np.add, values[:, 1] + pairs, counts) / np.maximum(counts, 1) + self.weights[-1]

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.calibration[0] * margins + self.calibration[1])


def ngram_shares(texts: list[bytes]) -> np.ndarray:
    """Training rows: how often each bucket occurs per word of a text, as the model sums it."""
    rows = np.zeros((len(texts), 3 * BUCKETS + 1), np.float32)
    rows[:, -1] = 1
    for row, text in zip(rows, texts):
        words = text.split()
        if not words:
            continue
        own = word_buckets(words)
        np.add.at(row, own, 1 / len(words))
        np.add.at(row, pair_buckets(own, np.array([len(words)])), 1 / len(words))
        for _, letters, real, number in word_letters(words):
            share = real / number[:, None] / len(words)
            row += np.bincount(letters.ravel(), share.ravel(), len(row)).astype(np.float32)
    return rows


def fit(texts: list[bytes], good: np.ndarray, steps: int = 300, penalty: float = 1e-5) -> NgramModel:
    """Logistic regression by accelerated gradient steps; every fourth text calibrates it."""
    rows, fitted = ngram_shares(texts), np.arange(len(texts)) % 4 != 0
    x, y = rows[fitted], good[fitted].astype(np.float32)
    weights = np.zeros(x.shape[1], np.float32)
    moving = weights.copy()
    rate = 4 * len(x) / max(float(np.einsum("ij,ij->", x, x)), 1e-9)
    for step in range(steps):
        gradient = x.T @ (sigmoid(x @ moving) - y).astype(np.float32) / len(x) + penalty * moving
        new = moving - rate * gradient
        moving = new + step / (step + 3) * (new - weights)
        weights = new
    margins = (rows[~fitted] @ weights)[:, None]
    return NgramModel(weights, fit_logistic(margins, good[~fitted].astype(float), 0.01))


def measure(texts: list[bytes], model: NgramModel):
    """All columns of the rules, for a list of whole texts."""
    words, counts = split_words(texts)
    numbers = model.known.number(words)
    verdict = model.probabilities(model.margins(model.known.values[numbers], counts)) >= KEEP_FROM
    repeated = np.array([repeated_words(own) for own in np.split(numbers, np.cumsum(counts)[:-1])], np.int64)
    letters = [len(t.translate(None, NOT_IN_WORDS)) for t in texts]
    symbols = [len(t) - len(t.translate(None, SYMBOLS)) for t in texts]
    repeated_lines = []
    for text in texts:
        lines = [line for line in text.split(b"\n") if line.strip()]
        repeated_lines.append(len(lines) - len(set(lines)))
    failed = (counts < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * counts)
    return counts, letters, symbols, repeated_lines, repeated, failed, ~failed & verdict


def train(docs: DataFrame, labels: DataFrame, good_sample: int = GOOD_SAMPLE,
          poor_sample: int = POOR_SAMPLE, longest: int = LONGEST_SAMPLED) -> NgramModel:
    """Fit the classifier on a bounded sample of labelled documents outside the held-out fold.

    Texts of more than ``longest`` characters are scored but not learned from.
    With labels of one kind only, or none, the classifier keeps everything.
    """
    texts, good = labelled_sample(docs, labels, "quality", {1: good_sample, 0: poor_sample}, FOLDS, HELD_OUT,
                                  longest)
    if len(set(good.tolist())) < 2:
        return NgramModel(np.zeros(3 * BUCKETS + 1, np.float32), np.array([0.0, 5.0]))
    return fit(texts, good == 1)


def apply_rules(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Counts, rule verdict and final verdict of every whole text.

    Returns one row per input row: doc_id, n_words, word_chars (code points inside words),
    n_symbols, n_dup_lines (lines with a word that repeat an earlier line),
    n_repeat_words (words inside repeated windows of three), base_failed (too few words or
    too many repeated ones) and kept (passed the rules, and good quality is likelier than
    not).  Null, empty and blank texts have no words and fail.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    counts = dict.fromkeys(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), "bigint")
    return map_texts(docs, {**counts, "base_failed": "boolean", "kept": "boolean"},
                     lambda texts: measure(texts, shared.value))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over the documents table, with a classifier learned from the labels table."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return apply_rules(docs, train(docs, read_corpus_table(spark, data_dir, "labels")))
