"""Small made-up documents with the odd cases every text operator has to bear."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def prose(seed: int, words: int) -> str:
    """Invented sentences; the same seed gives the same text."""
    rng = random.Random(seed)
    out = []
    while sum(map(len, out)) < words:
        out.append([rng.choice("river stone lamp green walk under table seven quiet north paper".split()) + rng.choice(["", "s", "ed", "ing", "er"])
                    for _ in range(rng.randint(4, 12))])
    return " ".join(" ".join(s).capitalize() + "." for s in out)


def odd_documents(spark):
    """Null and empty columns, a repeated row, equal texts, a very long text and a column named as a result."""
    long = "\n".join(prose(1000 + i, 60) for i in range(300))
    texts = [prose(1, 80), None, "", " \n\t ", prose(1, 80), "x" * 50_000, long, "ÉÀ… 12", prose(2, 30)]
    rows = [(i, t, "en" if i % 3 else None, "ab"[i % 2] if i != 4 else None, None, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, prose(3, 40), None, None, None, None)], SCHEMA)
