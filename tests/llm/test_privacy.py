"""Personal data: patterns against plain regular expressions, checksums, context words and redaction. All data is made up."""

import re
import time

import pytest

from paylens.llm import privacy
from tests.llm.rows import odd_documents

TEXTS = [
    "mail a.b+c@x-y.example.com, a@b@c.de or @no.way or x@y", "ips 1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 12.34.5", "cards 4539 1488 0343 6467 and 4539-1488-0343-6468",
    "call +1 (555) 010-9999 or +49 30 1234567 ", "ö👍 4111111111111111@x.org", "",
]


def plain_spans(text):
    digits = lambda s: re.sub(r"\D", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and privacy.luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return sorted((k, *m.span()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0]))


@pytest.mark.parametrize("text", TEXTS)
def test_patterns(text):
    assert sorted(s[:3] for s in privacy.find_spans(text) if s.kind in privacy.KINDS[:4]) == plain_spans(text)


def test_checksums():
    assert privacy.luhn("4539148803436467") and not privacy.luhn("4539148803436468")
    assert privacy.mod97("GB82WEST12345698765432") and not privacy.mod97("GB82WEST12345698765431")


@pytest.mark.parametrize(("text", "found"), [
    ("BE68 5390 0754 7034 EUR", ["BE68 5390 0754 7034"]), ("ES91 2100 0418 4502 0005 1332 BIC CAIX", ["ES91 2100 0418 4502 0005 1332"]),
    ("AT61 1904 3002 3457 3201 EUR 500", ["AT61 1904 3002 3457 3201"]), ("to BE68539007547034 TRANSFERRED", ["BE68539007547034"]),
    ("REF AB12 BE68 5390 0754 7034 GB82 WEST 1234 5698 7654 32.", ["BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32"]),
    ("BE68 5390 0754 7035 EUR", []), ("BE68 5390 0754 7034X", []),
])
def test_account_numbers_end_where_their_country_says(text, found):
    assert [text[s.start : s.end] for s in privacy.find_spans(text) if s.kind == "iban"] == found


def test_addresses_with_thousands_of_zeros():
    text = "0" * 5000 + "10.0.0.1 " + "0" * 5000 + "300.0.0.1"
    assert [(s.kind, s.start, s.end) for s in privacy.find_spans(text)] == [("ip", 0, 5008)]


def test_context_words():
    assert [s.kind for s in privacy.find_spans("My ssn is 123-45-6789.")] == ["id_number"]
    assert privacy.find_spans("part 123-45-6789 fits") == []


def test_redaction(spark):
    text = "To a@b.de: 1.2.3.4!"
    assert privacy.redact(text, privacy.find_spans(text)) == "To <email>: <ip>!"
    docs = odd_documents(spark)
    assert privacy.redacted(docs).columns == docs.columns and privacy.redacted(docs).where("text is null").count() == 1
    assert all(r.spans == [] for r in privacy.personal_data(docs).collect())


def test_long_runs_take_linear_time():
    began = time.perf_counter()
    for run in ("1" * 300_000, "a" * 300_000, "a@" * 100_000, "1." * 100_000, "+1" * 100_000, "AB12 " * 60_000):
        privacy.find_spans(run)
    assert time.perf_counter() - began < 30
