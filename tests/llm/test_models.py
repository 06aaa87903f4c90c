"""Fingerprints, passages, language identification and the Markov model against brute force and held-out texts."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import fingerprints, jobs, language, markov, passages
from paylens.llm.sequences import Lockstep
from paylens.llm.texts import WordTable
from tests.llm.rows import odd_documents, prose


def test_fingerprints_tell_edits_from_other_texts(spark):
    text = prose(1, 400)
    a, b, c, short = fingerprints.digests([x.encode() for x in (text, text[:-200] + prose(2, 200), prose(3, 400), "a")])
    near, far, same = fingerprints.likenesses([a, a, a], [b, c, a])
    assert same == 1 and near > far and len(short) == len(a)
    rows = odd_documents(spark).withColumn("f", fingerprints.fingerprint("text")).withColumn("near", fingerprints.likeness("f", "f")).collect()
    assert rows[0].f == rows[4].f and rows[1].f == rows[2].f and all(r.near == 1 for r in rows)


def test_repeated_passages(spark):
    shared = prose(9, 60)
    docs = spark.createDataFrame([(5, prose(1, 50) + " So " + shared), (7, "Began. " + shared.upper() + "\n" + prose(2, 50)), (8, prose(4, 50))], "doc_id long, text string")
    (row,) = passages.repeated_passages(docs).collect()
    text = docs.where("doc_id = 7").first().text
    assert (row.doc_id, row.first_id) == (7, 5) and shared.upper().endswith(text[row.start : row.end]) and row.words > 40
    left = {r.doc_id: r for r in passages.without_repeats(docs).collect()}
    assert left[7].text == text[: row.start] + text[row.end :] and left[5].removed == [] and left[8].text == prose(4, 50)
    odd = odd_documents(spark)
    assert {r.doc_id for r in passages.repeated_passages(odd).collect()} == {4}
    assert passages.repeated_passages(odd.where("doc_id > 99")).count() == 0


def test_job_removes_repeated_passages(spark, tmp_path):
    """Made-up documents: the last has two passages of earlier ones, between text of its own."""
    one, two, own = prose(11, 60), prose(12, 60), ["Öwn start.\n", "\nOwn middle 👍.\n", "\nOwn end."]
    texts = [one, two, own[0] + one + own[1] + two + own[2], None]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in jobs.without_passage_repeats(spark, str(tmp_path)).collect()}
    assert [rows[i].text for i in range(4)] == [one, two, "".join(own), None]
    assert [texts[2][r.start : r.end] for r in rows[2].removed] == [one, two] and [r.first_id for r in rows[2].removed] == [0, 1]


def test_languages(spark):
    en, fr, ru = "the old man went to the sea and the boat", "le vieil homme est allé vers la mer et le bateau", "старый человек пошел к морю и лодке"
    docs = spark.createDataFrame([(1, en, "en"), (2, fr, "fr"), (3, ru, "ru"), (4, None, "en"), (5, en, None)] * 5, "doc_id long, text string, lang string")
    model = language.learn(docs)
    mixed = f"{en} {en}. {fr} {fr}"
    asked = spark.createDataFrame([(1, "the boat went"), (2, "la mer"), (3, "человек"), (4, None), (5, "12 … !"), (6, mixed), (7, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify(asked, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5, 7)] == ["en", "fr", "ru", "und", "und", "und"]
    assert [s.lang for s in found[6].spans] == ["en", "fr"] and found[6].spans[1].end == len(mixed)
    assert abs(found[6].spans[1].start - mixed.index("le vieil")) < 12
    nothing = language.learn(docs.where("doc_id > 99"))
    assert {r.lang_pred for r in language.identify(odd_documents(spark), nothing).collect()} == {"und"}


def test_passages_leave_clashing_columns_alone(spark):
    text = prose(3, 60)
    docs = spark.createDataFrame([(1, text, "a", "b"), (2, f"New. {text}", "c", None)], "doc_id long, text string, removed string, _id string")
    rows = passages.without_repeats(docs).orderBy("doc_id").select("_id", "text", F.size("removed").alias("n")).collect()
    assert [tuple(r) for r in rows] == [("b", text, 0), (None, "New. ", 1)]


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(1)
    model = markov.Model.start(rng.integers(0, 50, markov.END + 1))
    lengths, classes = np.array([3, 1, 2]), rng.integers(0, markov.END, 6)
    steps = Lockstep(lengths)
    scale = steps.by_sequence(model.forward(steps.by_step(classes), steps))
    for a, n in ((0, 3), (3, 1), (4, 2)):
        total = 0
        for path in itertools.product(range(markov.STATES), repeat=n):
            p = model.first[path[0]]
            for i, s in enumerate(path):
                p *= model.emit[classes[a + i], s] * (model.follow[path[i - 1], s] if i else 1)
            total += p
        assert np.prod(scale[a : a + n]) == pytest.approx(total)
    expected = model.expected(classes, lengths)
    assert expected.emit.sum() == pytest.approx(6) and expected.follow.sum() == pytest.approx(3) and expected.first.sum() == pytest.approx(3)


def test_cut_texts_are_learned_from_like_whole_ones():
    rng = np.random.default_rng(2)
    model = markov.Model.start(rng.integers(0, 50, 30))
    lengths = np.array([1, 40, 7, 8, 9, 3, 23])
    classes = rng.integers(0, 30, lengths.sum())
    whole = model.expected(classes, lengths, 100).table()
    assert whole[0].sum() == pytest.approx(len(lengths))
    for piece in (1, 4, 8, 39):
        np.testing.assert_allclose(model.expected(classes, lengths, piece).table(), whole, rtol=1e-9, atol=1e-12)


def test_frequent_words_of_one_class_are_told_apart(spark):
    """Made-up words of two vocabularies, in pairs that share a hash class; a text keeps to one vocabulary."""
    first, second = ({int(h) & (markov.END - 1): f"{c}{i}" for i, h in enumerate(WordTable([f"{c}{i}".encode() for i in range(2000)]).hashes())} for c in "ab")
    pairs = [(first[k], second[k]) for k in sorted(first.keys() & second.keys())[:40]]
    rng = np.random.default_rng(5)
    texts = [" ".join(pairs[k][i % 2] for k in rng.integers(0, 40, 60)) for i in range(400)]
    pure, mixed = (" ".join(pair[side(k)] for k, pair in enumerate(pairs)) for side in (lambda k: 0, lambda k: k % 2))
    docs = spark.createDataFrame([*enumerate(texts), (1000, pure), (1001, mixed)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in markov.score(docs, F.col("doc_id") < 1000).where("doc_id >= 1000").collect()}
    assert found[1000] > found[1001] + 5


def test_likelihood_of_texts(spark):
    docs = odd_documents(spark).where("doc_id is not null").distinct()
    rows = {r.doc_id: r for r in markov.score(docs, F.col("doc_id") % 2 == 0).collect()}
    tokens = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", r.text.lower() if r.text and r.doc_id != 7 else r.text or ""), "\n"] for r in docs.collect()}
    counts = Counter(t for i, ts in tokens.items() if i % 2 == 0 for t in ts)
    n, v = sum(counts.values()), len(counts)
    for i, ts in tokens.items():
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ts), sum(t in counts for t in ts), n)
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in ts))
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows.values())
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in markov.score(docs, F.lit(False)).collect())
