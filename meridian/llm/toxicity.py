"""Toxicity of documents by a subsequence string kernel and a support vector machine.

Insults are single words, often misspelt, spaced out or padded with extra letters.  Two
words are compared by the letter triples they share as subsequences; each gap inside a
triple multiplies its weight by ``GAP_WEIGHT``, so an inserted letter costs little.  A
linear support vector machine works on the Nyström features of that kernel: similarities
to a set of landmark words, whitened by the landmarks' own kernel matrix.  All of it is
linear in a word's triples, so the trained model folds into one weight per triple.

Labels belong to documents, not words.  Training therefore alternates between fitting the
machine and choosing, in each toxic document, the words it finds most toxic; every word
of a clean document is clean.  A document scores by its worst words, calibrated to a
probability by a small logistic regression.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.learning import fit_logistic, fit_squared_hinge, sigmoid
from meridian.llm.texts import (LONGEST_SAMPLED, WordTable, free_name, in_fold, labelled_sample, map_texts, padded,
                                per_text, read_corpus_table, split_words)

LETTERS = 32
GAP_WEIGHT = 0.6
SPAN = 4  # a triple's last letter is at most this far behind its first
LONGEST_WORD = 64  # longer words are read in overlapping pieces
START_MARK = b"\x1b"
CLEAN_MARGIN = -1.5
THRESHOLD = 0.7
FOLDS, HELD_OUT = 3, 1  # labels of this fold are never used
# Bounds of the labelled sample that the model is fitted on.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1500, 4000


def _letter_codes() -> bytes:
    """Bytes to letter codes: a-z 1 to 26 without accents, other letters 28 to 31, the rest 0."""
    codes = bytearray(256)
    for i in range(26):
        codes[97 + i] = codes[65 + i] = i + 1
    for digit, letter in zip(b"013457@", b"oieasta"):  # digits that stand for letters
        codes[digit] = letter - 96
    # The second byte of an accented Latin letter, U+00C0 to U+00FF.
    for i, letter in enumerate("aaaaaaaceeeeiiiidnooooo\0ouuuuyts"):
        codes[0x80 + i] = codes[0xA0 + i] = ord(letter) - 96 if letter != "\0" else 0
    for lead in range(0xC4, 0xF5):
        codes[lead] = 28 + lead % 4
    return bytes(codes)


CODES = _letter_codes()
SILENT = bytes(b for b in range(256) if not CODES[b])
# Bytes of a UTF-8 character by its first byte.
CHARACTER_BYTES = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])
# Offsets of a triple's second and third letter, and its weight.
TRIPLES = [(j, k, GAP_WEIGHT ** (k - 2)) for k in range(2, SPAN + 1) for j in range(1, k)]


def letters_of(word: bytes) -> bytes:
    """The letter codes of a word behind a start mark; punctuation and case do not count."""
    return START_MARK + word.translate(CODES, SILENT)


def triple_codes(matrix: np.ndarray):
    """For each kind of triple its weight and the codes at every place of zero-padded rows.

    Triples that reach into the padding have codes that are multiples of ``LETTERS``.
    """
    wide = np.zeros((len(matrix), matrix.shape[1] + SPAN), np.intp)
    wide[:, :matrix.shape[1]] = matrix
    width = matrix.shape[1]
    for j, k, weight in TRIPLES:
        yield weight, (wide[:, :width] * LETTERS + wide[:, j:j + width]) * LETTERS + wide[:, k:k + width]


def sizes(matrix: np.ndarray) -> np.ndarray:
    """What a word's kernel values are divided by, so that long words do not weigh more."""
    lengths = np.count_nonzero(matrix, axis=1)
    return np.sqrt(np.maximum(sum(w * w * np.maximum(lengths - k, 0) for _, k, w in TRIPLES), 1.0))


def cut_long(words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Letter rows of words, and the word each row belongs to; long words give several.

    Pieces overlap by half, so an insult inside a long word stays whole in one of them.
    """
    rows, owner = list(map(letters_of, words)), np.arange(len(words))
    long = [i for i, row in enumerate(rows) if len(row) > LONGEST_WORD]
    if long:
        more = [(rows[i][at:at + LONGEST_WORD], i) for i in long
                for at in range(LONGEST_WORD // 2, len(rows[i]), LONGEST_WORD // 2)]
        for i in long:
            rows[i] = rows[i][:LONGEST_WORD]
        rows += [row for row, _ in more]
        owner = np.concatenate([owner, [i for _, i in more]])
    return rows, owner


def kernel_sums(words: list[bytes], table: np.ndarray) -> np.ndarray:
    """Sum of a table's rows over each word's triples, weighted and scaled; maximum over pieces.

    With one column of folded weights this is the decision value, with one column per
    landmark the kernel.
    """
    rows, owner = cut_long(words)
    sums = np.zeros((len(rows), table.shape[1]), np.float32)
    step = max(1, 200_000 // table.shape[1] // 16)
    for some, matrix in padded(rows, LONGEST_WORD):
        for at in range(0, len(some), step):
            part = matrix[at:at + step]
            total = sum(weight * table[codes].sum(axis=1) for weight, codes in triple_codes(part))
            sums[some[at:at + step]] = total / sizes(part)[:, None]
    if len(rows) == len(words):
        return sums
    out = np.full((len(words), table.shape[1]), -np.inf, np.float32)
    np.maximum.at(out, owner, sums)
    return out


def landmark_table(words: list[bytes]) -> np.ndarray:
    """One column per landmark word: its weight for every triple code."""
    table = np.zeros((LETTERS ** 3, len(words)), np.float32)
    for column, word in enumerate(words):
        matrix = np.frombuffer(letters_of(word), np.uint8)[None, :]
        for weight, codes in triple_codes(matrix):
            np.add.at(table[:, column], codes[0], weight)
        table[:, column] /= sizes(matrix)[0]
    table[::LETTERS] = 0
    return table


def spaced_out(words: list[bytes], counts: np.ndarray) -> list[tuple[int, bytes]]:
    """Words written as three or more single characters with spaces between: (text, word).

    A run ends with its text, so a neighbouring text's characters never join it.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    short = lengths == CHARACTER_BYTES[np.fromiter((word[0] for word in words), np.uint8, len(words))]
    text_of = np.cumsum(counts)
    border = np.zeros(len(words) + 1, bool)
    border[0] = True
    border[text_of] = True
    beside = np.concatenate([[False], short, [False]])
    starts = np.flatnonzero(short & (border[:-1] | ~beside[:-2]))
    ends = np.flatnonzero(short & (border[1:] | ~beside[2:])) + 1
    return [(int(np.searchsorted(text_of, a, side="right")), b"".join(words[a:b]))
            for a, b in zip(starts.tolist(), ends.tolist()) if b - a >= 3]


class ToxicityModel:
    """Folded kernel machine and its calibration: plain arrays, to be sent to the tasks."""

    def __init__(self, triple_weights: np.ndarray, bias: float, calibration: np.ndarray):
        self.triple_weights, self.bias, self.calibration = triple_weights, bias, calibration
        self.known = WordTable(self.margins)

    def __reduce__(self):
        return ToxicityModel, (self.triple_weights, self.bias, self.calibration)

    def margins(self, words: list[bytes]) -> np.ndarray:
        """Distance of every word from the decision border; above 0 is toxic."""
        return kernel_sums(words, self.triple_weights)[:, 0] + np.float32(self.bias)

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Per text: the worst word's margin, whether any word is beyond the border, and how many."""
        words, counts = split_words(texts)
        spaced = spaced_out(words, counts)
        margins = self.known.look_up(words + [word for _, word in spaced])
        worst = per_text(np.maximum, margins[:len(words)], counts, CLEAN_MARGIN)
        beyond = per_text(np.add, (margins[:len(words)] > 0).astype(np.int64), counts)
        for (text, _), margin in zip(spaced, margins[len(words):]):
            worst[text] = max(worst[text], margin)
            beyond[text] += margin > 0
        return np.column_stack([np.clip(worst, CLEAN_MARGIN, -CLEAN_MARGIN), beyond > 0, np.log1p(beyond)])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic."""
        return sigmoid(self.features(texts) @ self.calibration[:-1] + self.calibration[-1])


def unlike(texts: list[set[bytes]], most_shared: float = 0.3) -> list[set[bytes]]:
    """The texts that share few words with those before them: one of each group of near copies."""
    kept: list[set[bytes]] = []
    for words in texts:
        if all(len(words & other) <= most_shared * min(len(words), len(other)) for other in kept):
            kept.append(words)
    return kept


def telling_words(toxic_texts: list[set[bytes]], in_clean: Counter, clean_texts: int) -> set[bytes]:
    """Words that are rare in clean texts, and more frequent among toxic texts than chance
    allows with so many words."""
    in_toxic = Counter(w for words in toxic_texts for w in words)
    share = len(toxic_texts) / max(1, len(toxic_texts) + clean_texts)
    least = (np.log(max(2, len(in_toxic))) + 1) / -np.log(min(share, 0.999))
    return {w for w, n in in_toxic.items() if n >= least and n / (n + in_clean[w]) > 0.8 + 0.2 * share}


def fit_machine(insults: list[bytes], clean: list[bytes], landmarks: int, random) -> ToxicityModel:
    """Support vector machine on Nyström features, folded into one weight per triple."""
    marks = [insults[i] for i in random.permutation(len(insults))[:landmarks // 2]]
    marks += [clean[i] for i in random.permutation(len(clean))[:landmarks - len(marks)]]
    table = landmark_table(marks)
    values, axes = np.linalg.eigh(kernel_sums(marks, table).astype(np.float64))
    white = (axes / np.sqrt(np.maximum(values, 1e-2))) @ axes.T
    x = kernel_sums(insults + clean, table) @ white
    y = np.where(np.arange(len(x)) < len(insults), 1.0, -1.0)
    w = fit_squared_hinge(x, y, np.where(y > 0, len(clean) / max(1, len(insults)) / 4, 1.0))
    return ToxicityModel((table @ (white @ w[:-1])).astype(np.float32)[:, None], float(w[-1]), np.zeros(4))


def fit(texts: list[bytes], toxic: np.ndarray, landmarks: int = 200, clean_words: int = 3000,
        rounds: int = 4, seed: int = 7) -> ToxicityModel:
    """Train on labelled texts; every third text is held back for the calibration."""
    random = np.random.default_rng(seed)
    fitted = np.arange(len(texts)) % 3 != 0
    own = [{w for w in set(t.lower().split()) if len(letters_of(w)) > 3} for t in texts]
    bad = [own[i] for i in np.flatnonzero(fitted & toxic)]
    good = [own[i] for i in np.flatnonzero(fitted & ~toxic)]
    in_good = Counter(w for s in good for w in s)
    insults = telling_words(unlike(bad), in_good, len(good))
    everyday = sorted(in_good)
    clean = {everyday[i] for i in random.permutation(len(everyday))[:clean_words]}
    for _ in range(rounds):
        model = fit_machine(sorted(insults), sorted(clean), landmarks, random)
        # Clean words taken for insults join the training.
        margins = model.margins(everyday)
        clean |= {everyday[i] for i in np.argsort(-margins)[:500] if margins[i] > -0.5}
        # A toxic text without a known insult offers its most toxic word.
        for words in (sorted(s) for s in bad if not s & insults):
            margins = model.margins(words)
            if len(words) and margins.max() > 0 and words[margins.argmax()] not in in_good:
                insults.add(words[margins.argmax()])
    held = np.flatnonzero(~fitted)
    model.calibration = fit_logistic(model.features([texts[i] for i in held]), toxic[held].astype(float), 0.1)
    return model


def train(docs: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE,
          clean_sample: int = CLEAN_SAMPLE, longest: int = LONGEST_SAMPLED) -> ToxicityModel:
    """Fit the model on a bounded sample of labelled documents outside the held-out third.

    Texts of more than ``longest`` characters are scored but not learned from.
    Without labelled documents of both kinds nothing counts as toxic.
    """
    texts, toxic = labelled_sample(docs, labels, "toxic", {1: toxic_sample, 0: clean_sample}, FOLDS, HELD_OUT,
                                   longest)
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros((LETTERS ** 3, 1), np.float32), -1.0, np.array([0.0, 0.0, 0.0, -5.0]))
    return fit(texts, toxic == 1)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every whole text: doc_id, held_out, score and predicted.

    ``score`` is the probability that the text is toxic and ``predicted`` is 1 from
    ``THRESHOLD`` on.  ``held_out`` marks documents whose labels training never sees.  Null
    and empty texts are scored as texts without words.  One row per input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[bytes]):
        scores = shared.value.scores(texts)
        return scores, scores >= THRESHOLD

    scored = map_texts(docs, {"score": "double", "toxic": "boolean"}, compute)
    return scored.select("doc_id", in_fold("doc_id", FOLDS, HELD_OUT).alias("held_out"), "score",
                         F.col("toxic").cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that are not predicted toxic, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    verdict = free_name(docs, "toxic")
    judged = map_texts(docs, {verdict: "boolean"}, lambda texts: [shared.value.scores(texts) >= THRESHOLD],
                       keep=docs.columns)
    return judged.where(~F.col(verdict)).drop(verdict)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of the documents table, learned from the labels table."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_documents(docs, train(docs, read_corpus_table(spark, data_dir, "labels")))
