"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh in."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.texts import bounded, utf8


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) hold data of ``kind``; ``score`` is the certainty from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


#: Kinds in the order in which equal starts are listed. Those with a format of their own always count.
KINDS = ("email", "ip", "card", "phone", "iban", "secret", "id_number")

# Possessive quantifiers and look-behinds keep every search linear in the text: a run that fails is not tried again.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# The look-ahead takes in words after the number, too; the country's length tells where it ends.
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?=((?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)\b)")
_KEY = re.compile(r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b|\b(?:gh[pousr]_|sk-)[A-Za-z0-9_-]{20,}")
_NAMED = re.compile(r"(?i)\b(?:password|passwd|secret|token|api_?key)\s?[=:]\s?[\"']?([A-Za-z0-9_+/-]{8,})")
_ID_NUMBER = re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b")

#: Characters of an international bank account number, by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

#: Words that make a nearby candidate more likely, by kind.
CONTEXT = {
    "iban": ("iban", "account", "konto", "compte", "cuenta", "bank"),
    "secret": ("key", "aws", "login", "credential"),
    "id_number": ("ssn", "social", "security", "insurance", "id"),
}
#: Certainty of a confirmed pattern without such a word, what a nearby word adds, and how far it may stand.
SCORE = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.8, "iban": 0.9, "secret": 0.8, "id_number": 0.3}
NEARBY_WORD, NEARBY_CHARS = 0.3, 40


def luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(iban: str) -> bool:
    """The check digits of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each domain with the longest local part before it."""
    free = 0
    for m in _DOMAIN.finditer(text):
        before = text[max(free, text.rfind("@", free, m.start()) + 1) : m.start()]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local:
            yield m.start() - local, m.end()
        free = m.end() if local else m.start() + 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, each as long as its country's are."""
    free = 0
    for m in _IBAN.finditer(text):
        groups = (m[0] + m[1]).split(" ") if m.start() >= free else []
        for n in range(1, len(groups) + 1):
            iban = "".join(groups[:n])
            if len(iban) == IBAN_LENGTHS.get(iban[:2]) and mod97(iban):
                free = m.start() + len(iban) + n - 1
                yield m.start(), free
                break


def _candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans of every kind."""
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    for m in _IP.finditer(text):
        if all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split("."))):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            yield "phone", *m.span()
    yield from (("iban", *span) for span in _ibans(text))
    yield from (("secret", *m.span()) for m in _KEY.finditer(text))
    yield from (("secret", *m.span(1)) for m in _NAMED.finditer(text))
    yield from (("id_number", *m.span()) for m in _ID_NUMBER.finditer(text))


def find_spans(text: str, min_score: float = 0.5) -> list[Span]:
    """Spans of personal data by start, then kind. Spans of different kinds may overlap."""
    out = []
    for kind, start, end in _candidates(text):
        score = SCORE[kind]
        if words := CONTEXT.get(kind):
            around = re.findall(r"[a-z]+", (text[max(0, start - NEARBY_CHARS) : start] + " " + text[end : end + NEARBY_CHARS]).lower())
            score = min(1.0, score + NEARBY_WORD * any(w in around for w in words))
        if score >= min_score:
            out.append(Span(kind, start, end, score))
    return sorted(out, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first names all."""
    out, done = [], 0
    for s in spans:
        if s.start >= done:
            out += [text[done : s.start], f"<{s.kind}>"]
        done = max(done, s.end)
    return "".join([*out, text[done:]])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)``: for each row the spans found in its whole text, with kind, offsets in code points and score.

    Null and empty texts have no spans; repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in bounded(batches, "text"):
            spans = [[s._asdict() for s in find_spans(t.decode())] for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("id"), pa.array(spans, kind)], names=["id", "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    found = rows.mapInArrow(run, f"id {id_type}, spans array<struct<kind:string,start:long,end:long,score:double>>")
    return found.withColumnRenamed("id", id_col)


def redacted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with the personal data of their texts replaced; null texts stay null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col):
            at = batch.schema.get_field_index(text_col)
            texts = [t if t is None else redact(t, find_spans(t)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
