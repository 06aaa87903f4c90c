"""Line-first cleaning: counts against plain Python, rules by example, odd rows."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from paylens.llm import quality
from tests.llm.rows import odd_documents, prose


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs, covered = defaultdict(list), set()
    for i in range(len(words) - 7):
        runs[tuple(words[i : i + 8])].append(i)
    for starts in runs.values():
        if len(starts) > 1:
            covered.update(j for i in starts for j in range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts(spark):
    extra = spark.createDataFrame([(20, "a " * 9), (21, "a b c d e f g h i a b c d e f g h | #\nx\nx\n\n"), (22, prose(1, 40) * 3)], "doc_id long, text string")
    docs = odd_documents(spark).select("doc_id", "text").union(extra)
    for r in quality.measures(docs).select("text", "measures").collect():
        assert tuple(r.measures) == plain_counts(r.text)


def test_lines(spark):
    lines = {"It was late, and she left.": True, "Home | News | About | Contact | Help.": False, "All rights reserved.": False,
             "BUY!! NOW!! AND!! SAVE.": False, "no sentence here": False, "": True, "One sentence. And one that breaks": True,
             "यह एक छोटा वाक्य है।": True, "یہ ایک چھوٹا جملہ ہے۔": True}
    rows = spark.createDataFrame([(x, ok) for x, ok in lines.items()], "line string, ok boolean")
    assert rows.where(quality.good_line(F.col("line")) != F.col("ok")).count() == 0


def test_good_documents(spark):
    menu = "Home | News | About | Contact | Help |\n" * 5
    docs = odd_documents(spark).union(spark.createDataFrame([(30, prose(7, 90) + "\nAll rights reserved.", "en", "a", 1, "x"), (31, menu, "en", "a", 1, "x")], odd_documents(spark).schema))
    rows = quality.good_documents(docs)
    assert rows.columns == docs.columns
    found = {r.doc_id: r for r in rows.collect()}
    assert found[30].text == prose(7, 90) and found[0].kept == "mine"
    assert set(found) == {0, 4, 6, 8, 30, None}
    assert quality.good_documents(docs.where("doc_id = 99")).count() == 0
