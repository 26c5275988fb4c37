"""Memory of the workers' tables of known words."""

import numpy as np

from meridian.llm.texts import LONGEST_KEPT, KnownValues, WordTable


def test_long_words_are_evaluated_but_not_kept():
    table = WordTable(lambda words: np.array([len(w) for w in words], np.int64).reshape(-1), limit=50)
    known = KnownValues(len, 50)
    for number in range(300):
        words = [b"a", b"x" * (LONGEST_KEPT + number), str(number).encode(), b"x" * (LONGEST_KEPT + number), b"bb"]
        assert table.look_up(words).tolist() == list(map(len, words))
        known.age()
        assert [known[w] for w in words] == list(map(len, words))
        assert sum(map(len, [*table, *table.old, *known, *known.old])) < 2000 + 4 * LONGEST_KEPT + 4 * number
