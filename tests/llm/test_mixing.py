"""Source mixes: targets against repeated sharing, words taken against targets, odd rows."""

import pytest

from paylens.llm import mixing
from tests.llm.rows import odd_documents


def shared(sizes, weights=(5, 2, 1), most=3):
    """Shares the total by weight, stops full sources and shares the excess again."""
    names = sorted(sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and open_:
        total, spare = sum(weight[s] for s in open_), 0.0
        for s in list(open_):
            target[s] += left * weight[s] / total
            if target[s] >= most * sizes[s]:
                spare += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
        left = spare
    return target


def test_targets_and_words_taken(spark):
    sizes = {"a": 40, "b": 900, "c": 500, "d": 30, "e": 2000, "f": 10}
    docs = spark.createDataFrame([(i * 10_000 + j, "w " * 10, s) for i, (s, n) in enumerate(sizes.items()) for j in range(n // 10)], "doc_id long, text string, source string")
    rows = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    want = shared(sizes)
    for s in sizes:
        own = [r for r in rows if r.source == s]
        assert own[0].target == pytest.approx(want[s])
        assert abs(sum(r.copies * r["size"] for r in own) - want[s]) <= 10
    assert all(r.copies <= 3 for r in rows)


def test_odd_documents(spark):
    docs = odd_documents(spark)
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and all(r.copies >= 0 for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs).collect()))
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mix(docs.where("doc_id > 99")).count() == 0
