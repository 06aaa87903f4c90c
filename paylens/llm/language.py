"""Language of texts: scripts narrow the candidates, then the best path over word scores labels spans."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.sequences import Lockstep
from paylens.llm.texts import bounded, utf8

UNKNOWN = "und"
#: Words are compared by runs of three bytes, hashed into so many buckets.
BUCKETS = 1 << 15
#: What it costs a path to change the language between two words, in natural logarithms.
SWITCH = 8.0
#: A language is a candidate for a word if at least this share of its words has the word's script.
SCRIPT_SHARE = 0.01

#: First code points of scripts; a script reaches up to the next one.
SCRIPTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "devanagari", 0x0980: "indic", 0x0E00: "thai", 0x0E80: "asian", 0x10A0: "georgian", 0x1100: "hangul",
    0x1200: "african", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "han", 0xAC00: "hangul",
    0xD7B0: "other", 0xF900: "han", 0xFB00: "other", 0x20000: "han",
}
_FIRSTS = np.array(list(SCRIPTS))
_NAMES = sorted(set(SCRIPTS.values()))
_SCRIPT = np.array([_NAMES.index(s) for s in SCRIPTS.values()])

#: Letters in lower case; other ASCII characters part words. Bytes of other characters count as letters.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SPAN_TYPE = "array<struct<lang:string,start:long,end:long>>"


class Words:
    """The words of some texts: runs of letters, as places in one buffer."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer((b" " + b" ".join(texts) + b"  ").translate(_LETTERS), np.uint8)
        self.letter = self.data > 32
        edges = np.flatnonzero(self.letter[1:] != self.letter[:-1]) + 1
        self.start, self.end = edges[::2], edges[1::2]
        sizes = np.array([len(t) for t in texts], np.int64)
        self.text_start = np.cumsum(sizes + 1) - sizes
        self.owner = np.searchsorted(self.text_start, self.start, side="right") - 1
        self.per_text = np.bincount(self.owner, minlength=len(texts))

    def trigrams(self) -> np.ndarray:
        """For each letter the bucket of the three bytes around it, borders included."""
        wide = self.data.astype(np.uint32)
        hashed = (wide[:-2] * np.uint32(65537) + wide[1:-1] * np.uint32(257) + wide[2:]) * np.uint32(2654435761)
        return (hashed >> np.uint32(32 - 15))[self.letter[1:-1]]

    def scripts(self) -> np.ndarray:
        """The script of each word's first character."""
        a, b, c, d = (self.data[np.minimum(self.start + i, len(self.data) - 1)].astype(np.int64) for i in range(4))
        two, three = (a & 31) << 6 | b & 63, (a & 15) << 12 | (b & 63) << 6 | c & 63
        four = (a & 7) << 18 | (b & 63) << 12 | (c & 63) << 6 | d & 63
        point = np.select([a < 128, a < 224, a < 240], [a, two, three], four)
        return _SCRIPT[np.searchsorted(_FIRSTS, point, side="right") - 1]


@dataclass
class Model:
    """``weights``: log probability of each bucket, a row for each language; ``candidates``: by script (rows)."""

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """A row for each word, 0 for its best language; all 0 if no language has its script."""
        buckets, sizes = words.trigrams(), words.end - words.start
        first = np.cumsum(sizes) - sizes
        out = np.empty((len(sizes), len(self.languages)), np.float32)
        for k, row in enumerate(self.weights):
            out[:, k] = np.add.reduceat(row[buckets], first)
        allowed = self.candidates[words.scripts()]
        out[~allowed & allowed.any(axis=1, keepdims=True)] = -1e6
        out -= out.max(axis=1, keepdims=True)
        out[~allowed.any(axis=1)] = 0
        return out

    def label(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The language of each word on the path with the best sum of scores less the cost of changes (Viterbi)."""
        steps = Lockstep(lengths)
        rows, came = steps.by_step(scores), np.empty(scores.shape, np.int16)
        total, own = np.zeros((len(lengths), len(self.languages)), np.float32), np.arange(len(self.languages))
        for a, b in steps.steps():
            now = total[: b - a]
            best = now.argmax(axis=1)
            change = now[np.arange(b - a), best][:, None] - SWITCH
            came[a:b] = np.where(now < change, best[:, None], own)
            np.maximum(now, change, out=now)
            now += rows[a:b]
            now -= now.max(axis=1, keepdims=True)
        labels, now = np.empty(len(scores), np.int64), total.argmax(axis=1)
        for a, b in reversed(steps.steps()):
            labels[a:b] = now[: b - a]
            now[: b - a] = came[np.arange(a, b), now[: b - a]]
        return steps.by_sequence(labels)


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Counts the byte triplets and scripts of all labelled texts by language.

    Rows without a text or language don't count. What reaches the driver is bounded by the number
    of languages times ``BUCKETS``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in bounded(batches, "text", 8 << 20):
            words = Words(batch.column("text").to_pylist())
            names, lang = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            of_word = lang[words.owner]
            found = np.bincount(np.repeat(of_word, words.end - words.start) * BUCKETS + words.trigrams(), minlength=BUCKETS * len(names))
            scripts = np.bincount(of_word * len(_NAMES) + words.scripts(), minlength=len(_NAMES) * len(names))
            for name, row in zip(names, np.hstack([found.reshape(-1, BUCKETS), scripts.reshape(-1, len(_NAMES))]), strict=True):
                counts[name] = counts.get(name, 0) + row
        for name, row in counts.items():
            used = np.flatnonzero(row)
            yield pa.record_batch({"lang": pa.array([name] * len(used), pa.string()), "slot": pa.array(used), "n": pa.array(row[used])})

    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sums = (rows.select(F.col(lang_col).alias("lang"), utf8(text_col).alias("text"))
            .mapInArrow(run, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sums["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS + len(_NAMES)))
    counts[np.searchsorted(languages, sums["lang"]) if languages else [], sums["slot"].astype(int)] = sums["n"]
    weights, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    enough = (scripts > 0) & (scripts >= SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True))
    return Model(languages, np.log(weights / weights.sum(axis=1, keepdims=True)).astype(np.float32), enough.T)


def _has_letter(text: bytes) -> bool:
    return re.search(rb"[A-Za-z]", text) is not None or any(map(str.isalpha, text.decode()))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score, spans)`` for each row.

    ``spans`` cuts a text into runs of words in one language: ``(lang, start, end)`` in code points.
    ``lang_pred`` has most of its words, and ``score`` is their share. A text that is null or
    has no letter, or any text if nothing was learned, gives ``und``, 0 and no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kind = np.array([*model.languages, UNKNOWN]), pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in bounded(batches, "text", 8 << 20):
            texts = batch.column("text").to_pylist()
            words, usable = Words(texts), np.array([bool(model.languages) and _has_letter(t) for t in texts])
            spans: list[list[dict]] = [[] for _ in texts]
            votes = np.zeros((len(texts), len(names)), np.int64)
            if usable.any():
                labels = model.label(model.word_scores(words), words.per_text)
                votes = np.bincount(words.owner * len(names) + labels, minlength=votes.size).reshape(votes.shape) * usable[:, None]
                characters = np.cumsum((words.data & 0xC0) != 0x80)
                new = np.flatnonzero(np.append(True, (labels[1:] != labels[:-1]) | (words.owner[1:] != words.owner[:-1])))
                last = np.append(new[1:], len(labels)) - 1
                owner = words.owner[new]
                offset = characters[words.text_start[owner]]
                starts, ends = characters[words.start[new]] - offset, characters[words.end[last]] - offset
                for text, lang, a, b in zip(owner.tolist(), names[labels[new]].tolist(), starts.tolist(), ends.tolist(), strict=True):
                    if usable[text]:
                        spans[text].append({"lang": lang, "start": a, "end": b})
            best = np.where(usable, votes.argmax(axis=1), len(names) - 1)
            yield pa.record_batch({
                "id": batch.column("id"), "lang_pred": pa.array(names[best].tolist(), pa.string()),
                "score": pa.array(votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1)), "spans": pa.array(spans, kind)})

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, lang_pred string, score double, spans {SPAN_TYPE}").withColumnRenamed("id", id_col)
