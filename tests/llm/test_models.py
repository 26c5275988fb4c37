"""Classifiers on made-up labelled texts: held-out accuracy, odd texts, missing labels."""

import random

import numpy as np
import pytest

from meridian.llm import quality_rules, quality_trees, toxicity
from meridian.llm.learning import BoostedTrees
from tests.llm.conftest import prose

INSULTS = ["zorgwug", "blixfart", "krumpsnot"]  # invented


def labelled(number=700):
    """Every fourth text is shouted (poor); every third has an insult (toxic)."""
    own, rows = random.Random(9), []
    for i in range(number):
        words = prose(i, 70).split()
        if i % 3 == 0:
            for _ in range(2):
                words[own.randrange(70)] = own.choice(INSULTS)
        text = " ".join(w.upper() + "!!" if i % 4 == 0 else w for w in words)
        rows.append((i, text, int(i % 4 != 0), int(i % 3 == 0)))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rows = labelled()
    return (spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string"),
            spark.createDataFrame([(r[0], *r[2:]) for r in rows], "doc_id bigint, quality int, toxic int"))


@pytest.mark.parametrize("module, label", [(quality_trees, "quality"), (toxicity, "toxic")])
def test_held_out_accuracy_and_odd_texts(tables, odd_docs, no_docs, module, label):
    docs, labels = tables
    model = module.train(docs, labels)
    found = module.score_documents(docs, model).join(labels, "doc_id").where("held_out").toPandas()
    assert (found.predicted == found[label]).mean() > 0.95
    odd = module.score_documents(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert len({r.score for r in odd if r.doc_id in (0, 1)}) == 1
    assert module.score_documents(no_docs, model).count() == 0
    assert module.score_documents(docs, module.train(docs, labels.limit(0))).count() == docs.count()


def test_disguised_insults(tables):
    model = toxicity.train(*tables)
    plain = prose(5000, 40)
    for insult in ("zorgwug", "ZORGWUG!", "zor-g.wug", "z o r g w u g", "z ó r g w ú g", "zorgxwug"):
        assert model.scores([f"{plain} {insult} {plain}".encode()])[0] > 0.7, insult
    assert model.scores([plain.encode()])[0] < 0.3


def test_spaced_out_insults_count_for_their_own_text(tables):
    model = toxicity.train(*tables)
    plain = prose(5000, 40)
    texts = [f"{plain} z o r".encode(), b"", f"z o r g w u g {plain}".encode(), f"g {plain}".encode()]
    assert toxicity.spaced_out(*toxicity.split_words(texts)) == [(0, b"zor"), (2, b"zorgwug")]
    together = model.scores(texts)
    assert together.tolist() == [model.scores([text])[0] for text in texts]
    assert together[2] > 0.7 and max(together[[0, 1, 3]]) < 0.3


def test_kernel_equals_plain_comparison_of_triples():
    def triples(word):
        letters, found = toxicity.letters_of(word), {}
        for i in range(len(letters)):
            for j in range(i + 1, len(letters)):
                for k in range(j + 1, min(i + toxicity.SPAN, len(letters) - 1) + 1):
                    triple = letters[i], letters[j], letters[k]
                    found[triple] = found.get(triple, 0) + toxicity.GAP_WEIGHT ** (k - i - 2)
        size = sum(toxicity.GAP_WEIGHT ** (2 * (k - 2)) * max(len(letters) - k, 0) for _, k, _ in toxicity.TRIPLES)
        return found, max(size, 1) ** 0.5

    words = [b"zorgwug", b"zorxgwug", b"blixfart", "krümpsnot".encode(), b"ab", b"a"]
    marks = words[:3] + [prose(3, 40).replace(" ", "").encode()]  # the last one is longer than a piece
    found = toxicity.kernel_sums(words, toxicity.landmark_table(marks))
    for i, (own, size) in enumerate(map(triples, words)):
        for j, (other, other_size) in enumerate(map(triples, marks)):
            plain = sum(weight * other.get(triple, 0) for triple, weight in own.items()) / size / other_size
            assert np.isclose(found[i, j], plain, rtol=1e-4), (words[i], marks[j])


def test_drop_toxic_keeps_columns_and_clean_texts(tables, odd_docs):
    model = toxicity.train(*tables)
    kept = toxicity.drop_toxic(odd_docs, model)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()


def test_rule_counts_equal_plain_counting(tables, odd_docs, no_docs):
    docs, labels = tables
    model = quality_rules.train(docs, labels)
    repeated = "a b c d a b c e e e e e\n\nx\nx\n $#"
    more = docs.sparkSession.createDataFrame([(-1, repeated)], "doc_id bigint, text string")
    every = odd_docs.select("doc_id", "text").where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(more)
    found = {r.doc_id: r for r in quality_rules.apply_rules(every, model).collect()}
    for row in every.collect():
        text, r = row.text or "", found[row.doc_id]
        words = text.encode().split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = {}
        for w in windows:
            times[w] = times.get(w, 0) + 1
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(len(w.decode()) for w in words), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and not (r.base_failed and r.kept)
    judged = quality_rules.apply_rules(docs, model).join(labels, "doc_id").toPandas()
    assert (judged.kept == (judged.quality == 1)).mean() > 0.95
    assert quality_rules.apply_rules(no_docs, model).count() == 0


def test_statistics_read_the_longest_word_anywhere():
    text = prose(4, 1500).encode()
    assert quality_trees.statistics(text + b" " + b"x" * 900)[-2] == 900


def test_letters_of_very_long_words_count():
    word = prose(6, 60_000).replace(" ", "").encode()
    assert len(word) > 2 * quality_rules.PIECE
    letters, _ = quality_rules.letter_buckets(np.frombuffer(word, np.uint8)[None, :])
    weights = np.random.default_rng(2).random(3 * quality_rules.BUCKETS + 1)
    model = quality_rules.NgramModel(weights, np.array([1.0, 0.0]))
    bucket, value = model.word_values([b"short", word])[1]
    assert np.isclose(value, weights[int(bucket)] + weights[letters].mean())
    row = quality_rules.ngram_shares([word])[0]
    assert np.isclose(row[quality_rules.BUCKETS:2 * quality_rules.BUCKETS].sum(), 1, atol=1e-4)


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    trees = BoostedTrees.fit(x[:1500], y[:1500])
    assert ((trees.predict(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
