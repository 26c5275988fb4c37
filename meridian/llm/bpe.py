"""Byte-pair encoding and decoding with an automaton compiled from the merge list.

The automaton reads tokens.  It starts with one arc per base symbol out of every
state.  Each merge ``(a, b) -> ab``, taken in rank order, is one gadget: a state with
an ``a`` arc followed by a ``b`` arc gains an arc ``ab`` to where the path led, and
``b`` is then removed behind ``a``.  After the last gadget every string has exactly one
path, its encoding.  A state is determined by the token that leads to it, so whether an
arc survives all gadgets depends on two tokens only.  The 49 thousand squared arcs of a
real vocabulary are therefore compiled when first met and kept in a table.

Encoding works on pre-split words.  Texts are cut at white space first, which no token
crosses, and each distinct word is encoded once per worker.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from meridian.llm.texts import KnownValues, map_texts, read_corpus_table

WORD_END = "</w>"
START = -1  # the state before the first token
VOCABULARY_FILE = "word_bpe_49k.json"


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeAutomaton:
    """Encodes single words given as bytes; ``base`` and merged tokens by id."""

    def __init__(self, inner: dict[bytes, int], final: dict[bytes, int], merges: list[tuple[int, int, int]],
                 table_limit: int = 1_000_000):
        self.final, self.table_limit = final, table_limit
        self.parts = {made: (rank, left, right) for rank, (left, right, made) in enumerate(merges)}
        self.rank_of = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
        # Tokens inside a word by their bytes; -1 marks a mere beginning of a longer token.
        self.inner = dict.fromkeys((t[:n] for t in inner for n in range(1, len(t))), -1) | inner
        self.longest_final = max(map(len, final), default=0)
        # The compiled part of the table: for each state, which tokens may follow.
        self.rows: dict[int, dict[int, bool]] = {}
        self.compiled = 0

    def survives(self, before: int, token: int) -> bool:
        """Whether the arc ``token`` still leaves the state behind ``before`` after every gadget."""
        applied = len(self.rank_of)
        while True:
            if self.rank_of.get((before, token), applied) < applied:
                return False
            made_before, made_token = self.parts.get(before), self.parts.get(token)
            if made_before is None and made_token is None:
                return True
            if made_token is None or (made_before is not None and made_before[0] > made_token[0]):
                # The state behind a merged token was copied from the one behind its right part.
                applied, _, before = made_before
            else:
                # The arc was added beside the arc of its left part, in the same gadget.
                applied, token, _ = made_token
                applied += 1

    def encode(self, word: bytes) -> list[int]:
        """The token ids of one pre-split word."""
        size, inner, final = len(word), self.inner, self.final
        if not size:
            return []
        if self.compiled > self.table_limit:
            self.rows.clear()
            self.compiled = 0
        # Walk along the longest arcs first.  A position is always reached in the same
        # state, so one from which no walk got through is never entered again.
        i, before, trail, stuck = 0, START, [], set()
        while True:
            if (row := self.rows.get(before)) is None:
                row = self.rows[before] = {}
            if size - i <= self.longest_final and (token := final.get(word[i:])) is not None:
                if (alive := row.get(token)) is None:
                    alive = self._compile(row, before, token)
                if alive:
                    return [step[1] for step in trail[1:]] + ([before, token] if i else [token])
            ahead = []
            for j in range(i + 1, size):
                if (token := inner.get(word[i:j])) is None:
                    break
                if token >= 0:
                    ahead.append((j, token))
            while True:
                if not ahead:
                    stuck.add(i)
                    if not trail:
                        raise ValueError(f"no token sequence spells {word!r}")
                    i, before, ahead, row = trail.pop()
                    continue
                j, token = ahead.pop()
                if j in stuck:
                    continue
                if (alive := row.get(token)) is None:
                    alive = self._compile(row, before, token)
                if alive:
                    break
            trail.append((i, before, ahead, row))
            i, before = j, token

    def _compile(self, row: dict[int, bool], before: int, token: int) -> bool:
        row[token] = alive = before == START or self.survives(before, token)
        self.compiled += 1
        return alive


def ids_to_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class BpeTokenizer:
    """A word-end BPE tokenizer read from a vocabulary file; keeps each worker's known words.

    Accepts what the file of this kind declares: NFC, lower case, white space dropped,
    a split pattern, byte-level symbols with a word-end mark, and special tokens that
    are matched in the raw text.
    """

    def __init__(self, definition: dict, known_words: int = 400_000):
        model = definition["model"]
        vocabulary, letters = model["vocab"], byte_letters()
        inner: dict[bytes, int] = {}
        final: dict[bytes, int] = {}
        for token, number in vocabulary.items():
            stem = token.removesuffix(WORD_END)
            (inner if stem == token else final)[bytes(letters[c] for c in stem)] = number
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.automaton = MergeAutomaton(inner, final, merges)
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.labels = {number: token.encode() for token, number in {**vocabulary, **self.special}.items()}
        steps = definition["pre_tokenizer"]["pretokenizers"]
        # The file's \s means Unicode white space.
        self.pattern = steps[0]["pattern"]["Regex"].replace("\\s", "\\p{White_Space}")
        self.known_words = known_words
        self._start()

    @classmethod
    def from_file(cls, path: str) -> BpeTokenizer:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def _start(self) -> None:
        self.splitter = regex.compile(self.pattern)
        self.special_splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = KnownValues(self._encode_word, self.known_words)
        self.pieces = KnownValues(self._encode_piece, self.known_words)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items()
                if k not in ("splitter", "special_splitter", "words", "pieces")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._start()

    def _encode_piece(self, piece: str) -> bytes:
        return ids_to_bytes(self.automaton.encode(piece.encode()))

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        parts = [text]
        if self.special_splitter and "<" in text:
            parts = self.special_splitter.split(text)
        out = b""
        for part in parts:
            if part in self.special:
                out += ids_to_bytes([self.special[part]])
                continue
            if not part.isascii():
                # Lower-casing goes letter by letter, without the word-final sigma.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            out += b"".join(map(self.pieces.__getitem__, self.splitter.findall(part.lower())))
        return out

    def encode(self, text: bytes) -> bytes:
        """Token ids of a whole UTF-8 text, as little-endian unsigned 32-bit integers."""
        self.words.age()
        self.pieces.age()
        return b"".join(map(self.words.__getitem__, text.split()))

    def decode(self, ids: bytes) -> bytes:
        """The arc labels of the ids, joined by spaces, as UTF-8."""
        return b" ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in a tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_documents(docs: DataFrame, tokenizer: BpeTokenizer, with_ids: bool = True) -> DataFrame:
    """Encode every whole text, and decode its ids again.

    Returns one row per input row: doc_id, n_tokens, ids_sha256, decoded_sha256 (of the
    decoded text in UTF-8) and, unless switched off, the ids themselves as little-endian
    unsigned 32-bit integers.  A null text counts as empty: no tokens and the digests of
    nothing.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def digests(texts: list[bytes]):
        own = shared.value
        counts, ids_digests, text_digests, every = [], [], [], []
        for text in texts:
            ids = own.encode(text)
            counts.append(len(ids) // 4)
            ids_digests.append(hashlib.sha256(ids).hexdigest())
            text_digests.append(hashlib.sha256(own.decode(ids)).hexdigest())
            if with_ids:
                every.append(ids)
        return counts, ids_digests, text_digests, every

    columns = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    return map_texts(docs, {**columns, "ids": "binary"} if with_ids else columns, digests)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of the documents table."""
    return encode_documents(read_corpus_table(spark, data_dir, "documents"),
                            BpeTokenizer.from_file(vocabulary_path()), with_ids=False)
