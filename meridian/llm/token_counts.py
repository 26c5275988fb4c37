"""Exact token counts of a unigram tokenizer, without producing the tokens.

An Aho-Corasick automaton over the vocabulary reports every piece that ends at each
character.  Dynamic programming keeps the best score up to there and how many tokens it
takes.  Scores tie as in public unigram tokenizers: the piece that starts first wins, so a
candidate must be strictly better to replace an earlier one.

Spaces become a mark that stands only at the start of pieces (or in pieces made of marks),
so a text falls apart in front of each run of spaces, and each distinct part is counted
once per worker.  That needs whole-numbered scores: sums of others are rounded differently
from another starting point, which can decide a tie, so such texts are counted in one go.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from meridian.llm.texts import KnownValues, map_texts, read_corpus_table

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
VOCABULARY_FILE = "piece_bpe_32k.model"
PART = re.compile(rb" *[^ ]+| +")


class UnigramCounter:
    """Counts tokens for a list of (piece, score); keeps the counts of known text parts.

    A character that is no piece costs as many tokens as it has bytes.
    """

    def __init__(self, pieces: list[tuple[str, float]], lowest: float, known_parts: int = 400_000):
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece, _ in pieces):
            raise ValueError("a piece has a space mark behind other characters")
        self.pieces, self.lowest, self.known_parts = pieces, lowest, known_parts
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.whole_scores = all(float(score).is_integer() for score in (lowest, *(score for _, score in pieces)))
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.parts = KnownValues(self.count_part, known_parts)

    def __reduce__(self):
        return UnigramCounter, (self.pieces, self.lowest, self.known_parts)

    @classmethod
    def from_file(cls, path: str) -> UnigramCounter:
        """The normal pieces and scores of a sentencepiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        return cls([(model.id_to_piece(i), model.get_score(i)) for i in normal],
                   min(model.get_score(i) for i in ids))

    def count_part(self, part: bytes) -> int:
        text = part.decode("utf-8", "replace").replace(" ", SPACE_MARK)
        unknown = self.lowest - UNKNOWN_PENALTY
        scores: list[float | None] = [0.0] + [None] * len(text)
        counts = [0] * (len(text) + 1)
        done = 0

        def settle(end: int) -> None:
            """Characters that are no piece themselves may always stand alone."""
            nonlocal done
            while done < end:
                if text[done] not in self.single:
                    score = scores[done] + unknown
                    if scores[done + 1] is None or score > scores[done + 1]:
                        scores[done + 1], counts[done + 1] = score, counts[done] + len(text[done].encode())
                done += 1

        for last, (length, own) in self.automaton.iter(text):
            settle(last)
            start = last + 1 - length
            score = scores[start] + own
            if scores[last + 1] is None or score > scores[last + 1]:
                scores[last + 1], counts[last + 1] = score, counts[start] + 1
        settle(len(text))
        return counts[-1]

    def count(self, text: bytes) -> int:
        """Number of tokens of a whole UTF-8 text; 0 for the empty text."""
        if not text:
            return 0
        if not self.whole_scores:
            return self.count_part(b" " + text)
        self.parts.age()
        return sum(map(self.parts.__getitem__, PART.findall(b" " + text)))


def count_tokens(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """(doc_id, n_tokens) for every whole text.

    Null and empty texts have no tokens.  One row per input row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counter)
    return map_texts(docs, {"n_tokens": "bigint"}, lambda texts: [list(map(shared.value.count, texts))])


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the documents table, with the vocabulary in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), UnigramCounter.from_file(path))
