"""Line-first cleaning of documents: bad lines go first, then documents that lose too much."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.texts import WORD

#: Running text has one of these, in whatever script; a line may still break off inside a sentence.
SENTENCE_ENDS = "[.!?…:;。！？।॥۔؟።։]"
#: Marks that stand between the entries of a menu.
SEPARATORS = r"[ \t](\||>|»|•|·|/)([ \t]|$)"
#: Phrases of notices that pages and files repeat.
BOILERPLATE = (
    r"(?i)all rights reserved|licensed under|under the \w+ licen[cs]e|terms of (use|service)|privacy policy|"
    r"cookie|enable javascript|click here|sign up|subscribe to|lorem ipsum"
)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _run_hashes(words: Column, span: int) -> Column:
    """A hash of each run of ``span`` words. Hashes of runs of 1, 2, 4... words are joined in pairs."""

    def joined(hashes: Column, step: int) -> Column:
        return _bound(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    hashes, length = F.transform(words, lambda w: F.xxhash64(w)), 1
    while length < span:
        step = min(length, span - length)
        hashes, length = joined(hashes, step), length + step
    return F.slice(hashes, 1, F.greatest(F.size(words) - (span - 1), F.lit(0)))


def _repeated_words(hashes: Column, span: int) -> Column:
    """Words in runs of ``span`` words found twice or more, from the runs' hashes in order.

    Sorting (hash, start) brings equal runs together. Taken by start, each adds the words that the
    one before it did not cover.
    """
    runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(row: Column) -> Column:
        same = F.filter(row, lambda x, i: (F.get(row, i - 1)["h"] == x["h"]) | (F.get(row, i + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    covered = F.aggregate(
        _bound(runs, starts), F.struct(F.lit(0).alias("n"), F.lit(-span).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(span), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"])
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered)


def measures(docs: DataFrame, text_col: str = "text", span: int = 8) -> DataFrame:
    """Adds a struct ``measures`` of counts: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    worded = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    first = docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).withColumn("_lines", worded)
    runs = first.withColumn("_runs", _run_hashes(F.col("_words"), span))
    return runs.withColumn("measures", F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_runs"), span).cast("long").alias("n_repeat_words"),
    )).drop("_words", "_lines", "_runs")


def good_line(line: Column) -> Column:
    """Whether a line reads as text: it has sentence punctuation and few marks, is no menu and no notice.

    Lines without a word pass, so that paragraphs stay apart.
    """
    bare = F.rtrim(line)
    marks = F.regexp_count(bare, F.lit(r"[#*$%&|<>{}]|!!"))
    ends = bare.rlike(SENTENCE_ENDS)
    menu = F.regexp_count(bare, F.lit(SEPARATORS)) >= 3
    notice = (F.length(bare) <= 200) & bare.rlike(BOILERPLATE)
    return (bare == "") | (ends & (20 * marks <= F.length(bare)) & ~menu & ~notice)


def clean(docs: DataFrame, text_col: str = "text", max_lost: float = 0.5) -> DataFrame:
    """Adds ``clean_text``, the lines that pass, and ``kept``, whether enough of the text did.

    A document goes if it has no text or its bad lines hold more than ``max_lost`` of its
    characters. Null and empty texts give an empty ``clean_text`` and are not kept. Rows are judged
    one by one, so repeated rows fare alike and no data is shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    cleaned = docs.withColumn("clean_text", F.array_join(F.filter(F.split(text, "\n"), good_line), "\n"))
    enough = F.length("clean_text") >= (1 - max_lost) * F.length(text)
    return cleaned.withColumn("kept", enough & (F.trim("clean_text") != ""))


def base_failed(min_words: int = 20, max_repeated: float = 0.3) -> Column:
    """Documents too short or too repetitive to judge by line, from the struct of ``measures``."""
    words, repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    return (words < min_words) | (100 * repeated > round(100 * max_repeated) * words)


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with the columns of ``docs`` and their text cleaned."""
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text_col).alias("text"))
    judged = clean(measures(packed)).where(F.col("kept") & ~base_failed())
    return judged.select(F.col("doc").withField(text_col, F.col("clean_text")).alias("doc")).select("doc.*")
