"""Near-duplicates against all pairs, with and without the path for large blocks."""

import random

import numpy as np
import pytest
import xxhash

from paylens.llm import graphs, simhash
from tests.llm.rows import odd_documents, prose


def expected_groups(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if ((x ^ y) & (1 << 64) - 1).bit_count() <= 3 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize("pairwise", [64, 1])
def test_links_join_what_all_pairs_join(spark, pairwise):
    rng, prints = random.Random(4), {}
    for i in range(120):
        base = rng.choice(list(prints.values())) if i % 3 else rng.getrandbits(64) - (1 << 63)
        flips = sum(1 << b for b in rng.sample(range(63), rng.randint(1, 4)))
        prints[i] = base ^ flips if i % 3 else base
    classes = spark.createDataFrame(list(prints.items()), "node long, fingerprint long")
    links = simhash.close_links(classes, pairwise=pairwise, cell=8)
    found = {r.node: r.component for r in graphs.components(links).collect()}
    assert {i: found.get(i, i) for i in prints} == expected_groups(prints)


def test_bits_are_those_of_most_shingles():
    text = "one two three four five six " * 60
    hashes = [xxhash.xxh64_intdigest(" ".join(w), 42) for w in zip(*(text.split()[i:] for i in range(3)), strict=False)]
    want = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    found = np.array(simhash.shingle_hashes(text.replace("one", "ONE").encode(), 3), np.uint64)
    assert simhash.majority_bits(found, np.array([0]))[0] == want


def test_odd_documents(spark):
    docs = odd_documents(spark)
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert rows[4].component_id == rows[0].component_id == 0 and rows[2].fingerprint == rows[1].fingerprint == 0
    assert rows[2].component_id == rows[3].component_id == 1
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == [-1, 0, 0, 1, 5, 6, 7, 8]
    assert simhash.near_duplicates(docs.where("doc_id > 99")).count() == 0


def test_near_copies_share_a_group(spark):
    text = prose(5, 900)
    docs = spark.createDataFrame([(1, text), (2, text + " More."), (3, prose(6, 900))], "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs, max_bits=6).collect()}
    assert groups[1] == groups[2] == 1 and groups[3] == 3
