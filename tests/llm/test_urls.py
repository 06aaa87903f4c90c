"""URL parts, rules and the trees' verdicts on hosts that they haven't seen."""

import random

import pytest

from paylens.llm import urls

RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up addresses: labelled plain and unwanted sites, and unwanted ones of other hosts without a label."""
    rng = random.Random(5)
    plain = [f"https://{rng.choice(['', 'www.', 'm.'])}{''.join(rng.choices('aeinorst', k=6))}.com/news/{i}" for i in range(600)]
    bad = [f"http://{rng.choice(['casino', 'pills'])}-{rng.randint(100, 999)}-best.com/{i}?a={i}&b=2" for i in range(200)]
    alike = [f"http://winner-{rng.randint(100, 999)}-best.com/{i}?a={i}&b=2" for i in range(50)]
    odd = [None, "", "no-scheme.net/en/", "HTTP://A.Example.NET/en/x?q", "http://example.net", "http://b.net/en/", "x://C.org/fr/#a://d.net/", "http://notexample.net/en/", "a" * 5000, "http://É.ORG/fr/\n"]
    labels = [None] * len(odd) + [False] * len(plain) + [True] * len(bad) + [None] * len(alike)
    rows = [(i, u, label, "mine") for i, (u, label) in enumerate(zip(odd + plain + bad + alike, labels, strict=True))] + [(3, odd[3], None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host boolean, score string")
    return {"odd": len(odd), "plain": len(plain), "bad": len(bad)}, [r for r in urls.judge(pages, RULES, label_col="host").orderBy("page_id").collect()]


def test_parts_and_rules(judged):
    rows = {r.page_id: (r.host, r.path, r.rule) for r in judged[1]}
    assert [rows[i] for i in range(10)] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.net", "/en/x", "example.net/en/"), ("example.net", "", None), ("b.net", "/en/", "net/"),
        ("c.org", "/fr/", "org/fr/"), ("notexample.net", "/en/", "net/"), ("", "", None), ("É.org", "/fr/\n", "org/fr/")]
    assert all(r.verdict == RULES[r.rule] for r in judged[1] if r.rule) and sum(r.page_id == 3 for r in judged[1]) == 2


def test_trees_tell_unseen_hosts_apart(judged):
    sizes, rows = judged
    verdicts = [r.verdict for r in sorted({r.page_id: r for r in rows}.values(), key=lambda r: r.page_id)][sizes["odd"] :]
    plain, rest = verdicts[: sizes["plain"]], verdicts[sizes["plain"] :]
    assert plain.count("allow") > 0.97 * len(plain)
    assert rest[: sizes["bad"]].count("block") > 0.97 * sizes["bad"] and rest[sizes["bad"] :].count("block") >= 45


def test_listed_words_are_whole_words(spark):
    hosts = spark.createDataFrame([("best-pills.com", True), ("ads2.org", True), ("loads.com", False), ("", False)], "host string, want boolean")
    assert hosts.where(urls.listed("host") != hosts["want"]).count() == 0


def test_without_labels_or_rows(spark):
    pages = spark.createDataFrame([(1, "http://river.com/a", None), (2, "http://b.net/", None)], "page_id long, url string, bad boolean")
    assert [r.verdict for r in urls.judge(pages, RULES, label_col="bad").orderBy("page_id").collect()] == ["allow", "block"]
    assert urls.judge(pages.where("page_id > 2")).count() == 0
