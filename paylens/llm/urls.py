"""URL filters: site rules decide first, then gradient-boosted trees on how an address looks."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.texts import write_once

#: Words in the host name of gambling, pharmacy, advertising and other unwanted sites.
UNWANTED = ("ads", "adult", "bet", "bets", "casino", "pills", "poker", "porn", "slots", "spam", "viagra", "xxx")
#: Host suffixes whose record counts: of one, two and three labels, as in net, example.net and news.example.net.
SUFFIXES = (1, 2, 3)
#: Labelled URLs without a record of their own count as so many, blocked as often as all are.
PRIOR = 4
LOOKS = ("url_length", "host_length", "host_labels", "host_hyphens", "depth", "digit_ratio", "host_entropy", "parameters")


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path; both are empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.regexp_extract(F.coalesce(F.col(url), F.lit("")), parts, i) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _entropy(text: Column) -> Column:
    """Bits a character of ``text``, by how often each occurs in it."""
    def share(c: Column) -> Column:
        return (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text)

    characters = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.aggregate(characters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def features(url: str, host: str = "host", path: str = "path") -> dict[str, Column]:
    """What an address looks like, by name: lengths, depth, digits, entropy and parameters."""
    text, name = F.coalesce(F.col(url), F.lit("")), F.col(host)
    query = F.regexp_extract(text, r"(?s)^[^?#]*\?([^#]*)", 1)
    looks = (F.length(text), F.length(name), F.size(F.split(name, r"\.")), F.regexp_count(name, F.lit("-")),
             F.regexp_count(F.col(path), F.lit("[^/]+")), F.try_divide(F.regexp_count(text, F.lit("[0-9]")), F.length(text)),
             _entropy(name), F.regexp_count(query, F.lit("[^&]+")))
    return {name: F.coalesce(c.cast("double"), F.lit(0.0)) for name, c in zip(LOOKS, looks, strict=True)}


def listed(host: str, words: Sequence[str] = UNWANTED) -> Column:
    """Whether a part of the host name between dots, hyphens or digits is one of these words."""
    return F.arrays_overlap(F.split(F.col(host), "[^a-z]+"), F.array(*map(F.lit, words)))


def rule_for(rules: Sequence[str], host: str = "host", path: str = "path") -> Column:
    """The longest of these rules, written as host and start of the path, that fits; null if none does.

    A rule fits its host and all subdomains.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        same = (F.col(host) == name) | F.col(host).endswith(f".{name}")
        found = F.when(same & F.col(path).startswith(slash + start), F.lit(rule)).otherwise(found)
    return found


def _records(labelled: DataFrame, labels: int) -> DataFrame:
    """For each host suffix of so many labels how many URLs are labelled and blocked, in all and in each half."""
    counts = [F.count_if(c).alias(f"{name}_{labels}") for name, c in (
        ("all", F.lit(True)), ("bad", F.col("blocked")), ("all_0", F.col("half") == 0), ("bad_0", (F.col("half") == 0) & F.col("blocked")))]
    return labelled.groupBy(F.substring_index("host", ".", -labels).alias(f"suffix_{labels}")).agg(*counts)


def _with_records(urls: DataFrame, records: list[DataFrame], share: float, own_half: bool) -> DataFrame:
    """Adds ``record_1`` and so on: how often URLs under the host's suffix are blocked.

    Unless ``own_half``, only URLs of the other half than a row's own count, so no row sees its own label.
    """
    for labels, record in zip(SUFFIXES, records, strict=True):
        key = f"suffix_{labels}"
        urls = urls.withColumn(key, F.substring_index("host", ".", -labels)).join(record, key, "left")

        def count(name: str, n: int = labels) -> Column:
            every, first = (F.coalesce(F.col(c), F.lit(0)) for c in (f"{name}_{n}", f"{name}_0_{n}"))
            return every if own_half else F.when(F.col("half") == 0, every - first).otherwise(first)

        urls = urls.withColumn(f"record_{labels}", (count("bad") + PRIOR * share) / (count("all") + PRIOR)).drop(*record.columns)
    return urls


def _scored(urls: DataFrame, examples: int, trees: int) -> DataFrame:
    """Adds ``score``, the trees' probability that a URL is to be blocked; 0 without both kinds of labelled rows."""
    labelled = urls.where("blocked is not null")
    count, bad = labelled.agg(F.count("*"), F.count_if("blocked")).first()
    if not 0 < bad < count:
        return urls.withColumn("score", F.lit(0.0))
    records = [write_once(_records(labelled, n), "suffixes") for n in SUFFIXES]
    rate = F.when(F.col("blocked"), examples / 2 / bad).otherwise(examples / 2 / (count - bad))
    drawn = labelled.where(F.pmod("draw", F.lit(1 << 30)) < rate * (1 << 30)).dropDuplicates(["draw"])
    assembler = VectorAssembler(inputCols=[*LOOKS, *(f"record_{n}" for n in SUFFIXES)], outputCol="features")
    sample = assembler.transform(_with_records(drawn, records, bad / count, own_half=False))
    sample = write_once(sample.select("features", F.col("blocked").cast("double").alias("label")).coalesce(4), "examples")
    model = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, seed=1).fit(sample)
    judged = model.transform(assembler.transform(_with_records(urls, records, bad / count, own_half=True)))
    return judged.withColumn("score", vector_to_array("probability")[1])


def judge(pages: DataFrame, rules: dict[str, str] | None = None, label_col: str | None = None, url_col: str = "url", id_col: str = "page_id",
          examples: int = 20_000, trees: int = 20) -> DataFrame:
    """``(id, host, path, rule, verdict, score)``: whether to ``allow`` or ``block`` each URL, and how likely it is unwanted.

    The verdict is that of the longest of the ``rules`` that fits, or else of the trees. They learn from
    the rows whose ``label_col`` is true (blocked) or false and judge those where it is null, too. Without
    such a column, the URLs whose hosts have a word of ``UNWANTED`` count as blocked and all others as
    allowed. Records of host suffixes count all labelled rows; the trees are fitted to about
    ``examples`` different URLs at most, half of them blocked.

    Null URLs and those without ``://`` have an empty host and path and are judged like others; rows
    that repeat give repeated results. Without both kinds of labelled rows, what no rule blocks is allowed.
    """
    rules = rules or {}
    label = F.col(label_col).cast("boolean") if label_col else F.lit(None).cast("boolean")
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), label.alias("blocked"))
    urls = urls.withColumns(dict(zip(("host", "path"), host_and_path("url"), strict=True)))
    urls = urls.withColumns({
        "blocked": F.col("blocked") if label_col else listed("host"), "rule": rule_for(list(rules)), **features("url"),
        "half": (F.xxhash64("url") % 2 != 0).cast("int"), "draw": F.xxhash64(F.lit(1), "url")})
    scored = _scored(write_once(urls.drop("url"), "urls"), examples, trees)
    verdict = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    for rule, ruled in rules.items():
        verdict = F.when(F.col("rule") == rule, ruled).otherwise(verdict)
    return scored.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "score")
