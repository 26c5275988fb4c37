"""Source targets against step-by-step sharing, and exact budgets."""

import pytest

from meridian.llm import mixing
from tests.llm.conftest import prose


def shared_out(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, cap, and share the excess again until nobody is above."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes))}
    rest, open_sources, targets = sum(sizes.values()), set(sizes), {}
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if rest * weight[s] / total > most * sizes[s]}
        if not over:
            return targets | {s: rest * weight[s] / total for s in open_sources}
        targets |= {s: most * sizes[s] for s in over}
        rest -= sum(most * sizes[s] for s in over)
        open_sources -= over
    return targets


@pytest.mark.parametrize("sizes", [{"a": 900, "b": 10, "c": 10}, {"a": 5, "b": 5, "c": 5, "d": 5}, {"a": 7},
                                   {"a": 0, "b": 100, "c": 1, "d": 50, "e": 3}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(shared_out(sizes))


def test_every_budget_is_met(spark):
    rows = [(i, prose(i, 5 + i % 50), "hot" if i % 3 else f"s{i % 7}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    report = mixing.mix_report(docs)
    found = report.join(docs.drop("text"), "doc_id").toPandas()
    by_source = found.groupby("source").agg({"taken": "sum", "target": "first", "size": "sum", "source_size": "first"})
    assert (by_source["size"] == by_source.source_size).all()
    assert (by_source.taken - by_source.target).abs().max() <= 1
    assert (found.taken <= 3 * found["size"]).all()
    assert sorted(report.collect()) == sorted(mixing.mix_report(docs).collect())
    words = sum(len(r.text.split()) for r in mixing.mix_documents(docs).collect())
    assert words == found.taken.sum()


def test_odd_texts(odd_docs, no_docs):
    rows = mixing.mix_report(odd_docs).collect()
    assert len(rows) == odd_docs.count() and {r["size"] for r in rows if r.doc_id in (0, 1, 2)} == {0}
    mixed = mixing.mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert sum(len((r.text or "").encode().split()) for r in mixed.collect()) == pytest.approx(
        sum(r.taken for r in rows), abs=3)
    assert mixing.mix_report(no_docs).count() == mixing.mix_documents(no_docs).count() == 0


def test_documents_without_words_come_like_those_beside_them(spark):
    rows = [(i, "a", "one two three" if i % 2 else " ") for i in range(400)] + [(1000 + i, "b", "w " * 60) for i in range(40)]
    rows += [(2000, "c", ""), (2001, "c", None)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id bigint, source string, text string"), weights=(1, 9, 1))
    found = [r.doc_id for r in mixed.collect()]
    words, blanks = (len([i for i in found if i < 400 and i % 2 == odd]) for odd in (1, 0))
    assert 50 < words < 150  # the source is taken less than once
    assert abs(words - blanks) < 50
    assert sorted(i for i in found if i >= 2000) == [2000, 2001]
