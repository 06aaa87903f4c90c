"""Which factors go with payment success, each weighed with all others held equal.

A weak PSP looks bad partly because weak merchants use it. One logistic regression over all factors
keeps such effects apart. It is fitted on counts of attempts that are alike in every factor, so a
busy merchant adds weight rather than rows.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.exprs import amount_bucket, is_real_attempt, status, weekday_sunday_zero
from paylens.operators.sessions import attempt_key_summary

FACTORS = ("merchant_key", "psp_code", "amount_bucket", "hour", "weekday", "retry")
KEPT_COLUMNS = ("merchant_key", "amount", "try_status", "psp_code", "try_created_at")


def factor_cells(attempts: DataFrame) -> DataFrame:
    """``attempts`` and ``successes`` of each combination of factor levels, over deduplicated real attempts.

    Levels are text with a leading ``=``, so that NULL, a level of its own, can be the text ``~``, which sorts last.
    """
    real = attempt_key_summary(attempts, KEPT_COLUMNS).filter(is_real_attempt())
    levels = {"merchant_key": F.col("merchant_key"), "psp_code": F.col("psp_code"), "amount_bucket": amount_bucket(),
              "hour": F.hour("try_created_at"), "weekday": weekday_sunday_zero("try_created_at"), "retry": F.col("try_seq") > 1}
    texts = [F.coalesce(F.concat(F.lit("="), levels[f].cast("string")), F.lit("~")).alias(f) for f in FACTORS]
    return real.groupBy(*texts).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(status("try_status") == "verified").alias("successes"))


def _by_level(cells: DataFrame, *sums: Column) -> DataFrame:
    pairs = F.array(*(F.struct(F.lit(f).alias("factor"), F.col(f).alias("text")) for f in FACTORS))
    return cells.select("*", F.inline(pairs)).groupBy("factor", "text").agg(*sums)


def success_factors(cells: DataFrame) -> DataFrame:
    """One row per factor and level: its attempts, successes, the successes expected, and its odds ratio.

    ``cells`` are ``factor_cells``, stored, since the fit reads them many times. Each factor's most frequent level is
    its reference, with an odds ratio of 1. Coefficients are drawn towards 0 by half their squares, so that rare
    levels don't get extreme ones. Without both successes and failures there are no rows. The model has a
    coefficient for each level, so the levels (mostly merchants) must fit on the Spark driver; attempts never go there.
    """
    spark = cells.sparkSession
    schema = "factor string, text string, attempts long, successes long, odds_ratio double, is_reference boolean"
    counts = _by_level(cells, F.sum("attempts").alias("attempts"), F.sum("successes").alias("successes")).collect()
    levels = {f: sorted((r for r in counts if r["factor"] == f), key=lambda r: (-r["attempts"], r["text"])) for f in FACTORS}
    total, successes = (sum(r[c] for r in levels[FACTORS[0]]) for c in ("attempts", "successes"))
    rows, expected = [], F.col("successes").cast("double")
    if 0 < successes < total:
        varied = [f for f in FACTORS if len(levels[f]) > 1]
        odds = {}
        if varied:
            # The encoder leaves out the last level, so the reference goes there.
            order = {f: [r["text"] for r in levels[f][1:] + levels[f][:1]] for f in varied}
            features = _encoded(cells, order)
            model = _fitted(features, total)
            names = [(f, text) for f in varied for text in order[f][:-1]]
            odds = {name: math.exp(c) for name, c in zip(names, model.coefficients.toArray().tolist(), strict=True)}
            cells, expected = model.transform(features), F.col("attempts") * vector_to_array("probability")[1]
        rows = [(f, r["text"], r["attempts"], r["successes"], odds.get((f, r["text"]), 1.0), i == 0)
                for f in FACTORS for i, r in enumerate(levels[f])]
    modelled = _by_level(cells, F.sum(expected).alias("expected"))
    level = F.when(F.col("text") != "~", F.substring("text", 2, 2**31 - 1))
    return spark.createDataFrame(rows, schema).join(modelled, ["factor", "text"]).select(
        "factor", level.alias("level"), "attempts", "successes", "expected", "odds_ratio", "is_reference")


def _encoded(cells: DataFrame, order: dict[str, list[str]]) -> DataFrame:
    """``cells`` with ``features``: for each factor, a 1 in the place of its level, or none for the last of ``order``."""
    places, flags = [f"{f}_place" for f in order], [f"{f}_flags" for f in order]
    for f, texts in order.items():
        cells = StringIndexerModel.from_labels(texts, f, f"{f}_place").transform(cells)
    flagged = OneHotEncoder(inputCols=places, outputCols=flags).fit(cells).transform(cells)
    return VectorAssembler(inputCols=flags, outputCol="features").transform(flagged).drop(*places, *flags)


def _fitted(features: DataFrame, total: int):
    outcomes = F.array(F.struct(F.lit(1.0).alias("label"), F.col("successes").cast("double").alias("weight")),
                       F.struct(F.lit(0.0).alias("label"), (F.col("attempts") - F.col("successes")).cast("double").alias("weight")))
    rows = features.select("features", F.inline(outcomes)).filter(F.col("weight") > 0)
    # Spark minimises the mean loss, so the weight of the penalty is divided by the number of attempts, too.
    return LogisticRegression(weightCol="weight", regParam=1 / total, standardization=False, maxIter=1000, tol=1e-12).fit(rows)
