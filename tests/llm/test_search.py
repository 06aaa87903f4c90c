"""Search results against a plain computation over all documents."""

import math
import re
from collections import Counter

import pytest

from paylens.llm import search
from tests.llm.rows import odd_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def plain_search(docs, queries, k):
    counts = {i: c for i, t in docs if i is not None and (c := terms_of(t))}
    df, total = Counter(t for c in counts.values() for t in c), sum(c.total() for c in counts.values())
    out = []
    for item, text in queries:
        scores = {}
        for term, repeats in terms_of(text).items():
            weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[term] + 1)))
            for i, c in counts.items():
                m = 25 + 75 * c.total() * len(counts) // total
                scores[i] = scores.get(i, 0) + repeats * weight * (10**9 * c[term] // (1000 * c[term] + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


def found(index, queries, **options):
    return sorted(map(tuple, search.search(index, queries, **options).collect()))


@pytest.mark.parametrize("block,at_once", [(1 << 18, 1000), (40, 2)])
def test_finds_what_a_plain_computation_finds(spark, block, at_once):
    rows = [(i, prose(i % 60, 5 + i % 17 * 9)) for i in range(150)]
    asked = [(1, "river STONES walk-under"), (2, "lamp lamp seven"), (3, None), (4, "?"), (5, "nowhere"), (6, prose(7, 30))]
    index = search.build(spark.createDataFrame(rows, "doc_id long, text string"), block=block)
    queries = spark.createDataFrame(asked, "item_id long, text string")
    assert found(index, queries, k=7, at_once=at_once) == plain_search(rows, asked, 7)


def test_odd_documents(spark):
    docs = odd_documents(spark).where("doc_id is null or doc_id > 0")
    asked = [("a", prose(1, 80)), ("b", "Éà 12"), ("b", "ÉÀ")]
    want = plain_search([(r.doc_id, r.text) for r in docs.collect()], asked, 10)
    assert want and found(search.build(docs), spark.createDataFrame(asked, "item_id string, text string")) == want


def test_without_documents_or_queries(spark):
    docs, queries = odd_documents(spark), spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert found(search.build(docs.where("doc_id > 99")), queries) == []
    assert found(search.build(docs), queries.where("item_id > 1")) == []
