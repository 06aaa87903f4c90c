"""Piece encoding against a brute-force best path, the chunk scan against the plain one, and round trips."""

import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from paylens.llm import pieces
from tests.llm.rows import prose

TEXTS = ["", " ", "the cat", "  two  spaces ", "naïve ▁ mark 😀\n\ttab", "x" * 40, "aab " * 30, None]


@pytest.fixture(scope="module")
def toy():
    """A made-up vocabulary in which the longest piece is not always best."""
    words = {" ": -3.0, "a": -2.0, "b": -2.5, " a": -2.2, "aa": -3.5, "ab": -3.0, "aab": -6.5, "ba": -3.1, " ab": -5.5, "bb": -6.0}
    normal = {w: (256 + i, s) for i, (w, s) in enumerate(words.items())}
    return pieces.Vocabulary(normal, list(range(256)), [bytes([b]) for b in range(256)] + [w.encode() for w in words])


def best_score(vocabulary, text):
    @lru_cache(None)
    def best(i):
        if i == len(text):
            return 0.0
        ways = [s + best(i + len(p)) for p, (_, s) in vocabulary.pieces.items() if text.startswith(p, i)]
        return max(ways, default=vocabulary.unknown + best(i + 1))
    return best(0)


def score(vocabulary, ids):
    by_id = dict(vocabulary.pieces.values())
    return sum(by_id[i] for i in ids)


def decoded(vocabulary, ids):
    return b"".join(vocabulary.as_bytes[i] for i in ids)[1:].decode()


def encoded(spark, vocabulary, texts, **settings):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pieces.encode(docs, vocabulary, **settings).withColumn("back", pieces.decode(vocabulary)).collect()
    return {r.doc_id: r for r in rows}


def test_best_paths(toy):
    rng = random.Random(1)
    for _ in range(200):
        text = " " + "".join(rng.choice("aab b") for _ in range(rng.randint(0, 12)))
        ids = list(memoryview(toy.encode(text, {})).cast("i"))
        assert score(toy, ids) == pytest.approx(best_score(toy, text))
        assert "".join(decoded(toy, ids)) == text[1:]


@pytest.mark.parametrize("chunk", [7, 16, 50])
def test_chunks_change_nothing(spark, toy, chunk):
    rng = random.Random(2)
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 200))) for letters in ["ab", "aab ", "ab  "] * 5]
    whole, parts = encoded(spark, toy, texts), encoded(spark, toy, texts, chunk=chunk)
    for i, text in enumerate(texts):
        assert parts[i].back == whole[i].back == text
        assert score(toy, parts[i].pieces) == pytest.approx(score(toy, whole[i].pieces))


def test_round_trip_with_a_public_vocabulary(spark):
    vocabulary = pieces.Vocabulary.load(pieces.default_model())
    for chunk in (pieces.CHUNK, 20):
        rows = encoded(spark, vocabulary, TEXTS, chunk=chunk)
        assert [rows[i].back for i in range(len(TEXTS))] == [t or "" for t in TEXTS]


def test_ids_do_not_depend_on_the_chunks(spark):
    """Scores of this vocabulary are whole numbers, so many segmentations are equally good."""
    vocabulary = pieces.Vocabulary.load(pieces.default_model())
    texts = [prose(i, 120).replace("river", "rivière  ") for i in range(30)]
    whole, parts = (encoded(spark, vocabulary, texts, chunk=chunk) for chunk in (pieces.CHUNK, 97))
    assert all(whole[i].pieces == parts[i].pieces for i in range(len(texts)))


def test_never_scores_below_the_library():
    """The same pieces and scores as a unigram model: the library then looks for the best path too."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(open(pieces.default_model(), "rb").read())
    model.trainer_spec.model_type = 1
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    vocabulary = pieces.Vocabulary.load(pieces.default_model())
    for text in ("The quick brown fox", "jumps over, the lazy dog.", "Être ou ne pas"):
        ids = list(memoryview(vocabulary.encode(" " + text, {})).cast("i"))
        assert score(vocabulary, ids) >= score(vocabulary, library.encode(text))


def test_odd_tables(spark, toy):
    docs = spark.createDataFrame([(1, "ab " * 20, 5), (1, "ab " * 20, 5), (None, "b", None)], "doc_id long, text string, row long").withColumn("pieces", F.lit("mine"))
    assert pieces.encode(docs.where("row = 0"), toy).count() == 0
    rows = pieces.encode(docs, toy, chunk=16).withColumn("back", pieces.decode(toy)).collect()
    assert sorted((r.doc_id or 0, r.row or 0, r.back) for r in rows) == [(0, 0, "b"), (1, 5, "ab " * 20), (1, 5, "ab " * 20)]
