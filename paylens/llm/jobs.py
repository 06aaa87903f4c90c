"""Ready-to-run corpus jobs: each takes a session and the folder of the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import language, markov, mixing, passages, pieces, privacy, quality, search, simhash, urls


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "documents.parquet"))


def _held_out(folds: int, fold: int):
    """Whether a document is kept from training: a fixed share by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(_documents(spark, root), shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's word and line counts and whether line-first cleaning keeps it."""
    judged = quality.clean(quality.measures(_documents(spark, root)))
    failed = quality.base_failed()
    return judged.select(
        "doc_id", "measures.*", failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"),
        F.length("clean_text").cast("long").alias("clean_chars"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in each document: counts by kind and the places of all spans."""
    found = privacy.personal_data(_documents(spark, root))
    base = ("email", "ip", "card", "phone")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, base),
        F.sha2(places(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 5, 2 and 1 takes."""
    taken = mixing.mix(_documents(spark, root), weights=(5, 2, 1), max_repeats=3)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each document by a hidden Markov model and by word counts; a seventh is held out of training."""
    held_out = _held_out(7, 2)
    scored = markov.score(_documents(spark, root), train=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document and of spans within it; a third is held out of training."""
    docs, held_out = _documents(spark, root), _held_out(3, 1)
    found = language.identify(docs, language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def without_passage_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the passages that an earlier one has, and where these stood in its original text."""
    return passages.without_repeats(_documents(spark, root), min_words=20).select("doc_id", "text", "removed")


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its very text."""
    vocabulary = pieces.Vocabulary.load(model or pieces.default_model())
    encoded = pieces.encode(_documents(spark, root).select("doc_id", F.coalesce("text", F.lit("")).alias("text")), vocabulary)
    back = encoded.withColumn("decoded", pieces.decode(vocabulary))
    return back.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", (F.col("decoded") == F.col("text")).alias("exact"))


#: Sites that are always blocked or allowed; the longest rule that fits a URL decides.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block each page, by site rules and by what its URL looks like."""
    return urls.judge(spark.read.parquet(os.path.join(root, "pages.parquet")), SITE_RULES)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find where a corpus holds test material."""
    items = spark.read.parquet(os.path.join(root, "benchmark.parquet"))
    found = search.search(search.build(_documents(spark, root)), items, k=10)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
