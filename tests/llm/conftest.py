import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string"


def prose(seed: int, words: int = 60) -> str:
    """Invented words, different for each seed."""
    own = random.Random(seed)
    return " ".join("".join(own.choice("aeiou") + own.choice("bdlmnrst") for _ in range(own.randint(1, 4)))
                    for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, blank, repeated, very long and exotic ones."""
    return [None, "", " \t\n", prose(1), prose(1), prose(1) + " ", prose(2, 30_000), "x" * 200_000,
            "É 🎉 Σ ½     nul\x00", "a\na\n\nb\na", "###$$$ | <| \\ |>"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with a null and a repeated id, a null source, and a column named like a result."""
    rows = [(i, t, "en", "ab"[i % 2], 0, "own") for i, t in enumerate(odd_texts)]
    rows += [(None, prose(3), None, None, None, None), (4, prose(1), "en", "a", 0, "own")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
