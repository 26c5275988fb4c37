"""Token ids and counts against the public tokenizer libraries."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from meridian.llm import bpe, token_counts
from tests.llm.conftest import prose

PIECES = "abehilnorst'! .é1<|>ßσΣİ́ \t\x1f🎉"


def made_up_texts():
    own = random.Random(1)
    texts = ["", " ", "don't <|endoftext|>x<|startoftext|>", "'sail 'S", "aaaaaaaaaaaaaaaaaa !!!!!!!!!!!", prose(4, 400)]
    return texts + ["".join(own.choice(PIECES) for _ in range(own.randint(1, 60))) for _ in range(2000)]


def test_bpe_equals_the_library():
    path = bpe.vocabulary_path()
    own, library = bpe.BpeTokenizer.from_file(path), Tokenizer.from_file(path)
    for text in made_up_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == ids, text
        assert own.decode(own.encode(text.encode())).decode() == library.decode(ids, skip_special_tokens=False)


def test_small_tables_give_the_same_ids():
    tokenizer = bpe.BpeTokenizer.from_file(bpe.vocabulary_path())
    texts = [prose(i).encode() for i in range(20)]
    expected = [tokenizer.encode(t) for t in texts]
    tokenizer.words.limit = tokenizer.pieces.limit = 5
    tokenizer.automaton.table_limit = 3
    assert [tokenizer.encode(t) for t in texts + texts] == expected + expected


def test_documents_are_encoded_whole(odd_docs, no_docs):
    tokenizer = bpe.BpeTokenizer.from_file(bpe.vocabulary_path())
    rows = bpe.encode_documents(odd_docs, tokenizer).collect()
    assert len(rows) == odd_docs.count()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert all(bytes(r.ids) == tokenizer.encode(texts[r.doc_id].encode()) and r.n_tokens == len(r.ids) // 4 for r in rows)
    assert bpe.encode_documents(no_docs, tokenizer).count() == 0


@pytest.fixture(scope="module")
def counter():
    return token_counts.UnigramCounter.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE))


def test_unigram_counts_equal_the_library(counter):
    model = token_counts.sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE))
    # Control pieces never match text; the library would match them by name.
    pieces = [(f"\0{i}" if model.is_control(i) else model.id_to_piece(i), model.get_score(i))
              for i in range(model.get_piece_size())]
    library = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    for text in made_up_texts() + ["  a   b ", "\n\n x"]:
        marked = token_counts.SPACE_MARK + text.replace(" ", token_counts.SPACE_MARK)
        expected = len(library.encode(marked, add_special_tokens=False).ids) if text else 0
        assert counter.count(text.encode()) == expected, text


def test_the_piece_that_starts_first_wins_ties():
    tied = token_counts.UnigramCounter([("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁", 0.0)], -2.0)
    assert tied.count(b"ab") == 2  # the mark and "ab"


def test_ties_between_fractional_scores_equal_the_library():
    own = random.Random(5)
    parts = {"".join(own.choice("ab") for _ in range(own.randint(2, 4))) for _ in range(20)} | {"a", "b", "▁", "▁a", "▁b"}
    pieces = [("<unk>", 0.0)] + [(part, -own.randint(1, 9) * len(part) / 10) for part in sorted(parts)]
    library = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=False))
    counter = token_counts.UnigramCounter(pieces[1:], min(score for _, score in pieces))
    for _ in range(300):
        text = "".join(own.choice("ab ab") for _ in range(80))
        marked = token_counts.SPACE_MARK + text.replace(" ", token_counts.SPACE_MARK)
        assert counter.count(text.encode()) == len(library.encode(marked, add_special_tokens=False).ids), text


def test_counts_of_odd_texts(odd_docs, no_docs, counter):
    rows = token_counts.count_tokens(odd_docs, counter).collect()
    assert {r.n_tokens for r in rows if r.doc_id in (0, 1)} == {0} and len(rows) == odd_docs.count()
    assert token_counts.count_tokens(no_docs, counter).count() == 0
