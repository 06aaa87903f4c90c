import csv
import datetime as dt
import io
import re

import pytest

from paylens.config import ATTEMPT_COLUMNS
from paylens.sources import csv_upload

HEADER = ",".join(ATTEMPT_COLUMNS)


def _line(**values):
    return ",".join(values.get(c, "") for c in ATTEMPT_COLUMNS)


def _upload_rows():
    # A made-up upload: quoted commas and quotes, a field with a line break, bad numbers and
    # dates, a short row, a blank line, a byte-order mark and carriage returns.
    good = _line(session_key="S1", try_seq="1", merchant_key="M1", amount="1000", created_at="2026-01-01 10:00:00",
                 category_title='"Books, ""new"""')
    lines = [
        "\ufeff" + HEADER + "\r",
        good + "\r",
        _line(session_key="S2", try_seq="1.5", amount="1e3", created_at="2026-02-30 10:00:00", adjusted_fee=" 7 "),
        *_line(session_key="S3", try_seq="+2", amount="1_000", created_at="2026-01-01",
               category_title='"two\nlines"').split("\n"),
        "S4,1",
        "",
        _line(session_key="S5", amount="-5", init_time_ms="99999999999999999999", verified_at="2026-01-01 10:00:60"),
    ]
    return [("up.csv", i + 1, line) for i, line in enumerate(lines)]


def _brute_force(rows):
    by_upload = {}
    for name, no, line in rows:
        by_upload.setdefault(name, []).append((no, line))
    out = []
    for name, items in by_upload.items():
        items.sort()
        text_lines = [(n, l[:-1] if l.endswith("\r") else l) for n, l in items]
        if text_lines[0][1].startswith("\ufeff"):
            text_lines[0] = (text_lines[0][0], text_lines[0][1][1:])
        records, quotes = [], 0
        for n, l in text_lines:
            if quotes % 2 == 0:
                records.append([n, l])
            else:
                records[-1][1] += "\n" + l
            quotes += l.count('"')
        header = next(csv.reader([records[0][1]]))
        if set(ATTEMPT_COLUMNS) - set(header):
            continue
        for n, rec in records[1:]:
            if not rec.strip():
                continue
            fields = next(csv.reader([rec]))
            if len(fields) != len(header):
                continue
            row = dict(zip(header, fields))
            vals = []
            for c in ATTEMPT_COLUMNS:
                v = row.get(c) or None
                if v is not None and c in ("try_seq", "amount", "adjusted_fee", "init_time_ms", "verify_time_ms"):
                    ok = re.fullmatch(r"\s*[+-]?[0-9]+\s*", v)
                    v = int(v.strip()) if ok else None
                    limit = 2**31 if c == "try_seq" else 2**63
                    v = v if v is not None and -limit <= v < limit else None
                elif v is not None and c in ("created_at", "try_created_at", "verified_at", "settled_at", "expire_in"):
                    try:
                        v = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S") if re.fullmatch(
                            r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v) else None
                    except ValueError:
                        v = None
                vals.append(v)
            out.append((name, n, *vals))
    return sorted(out, key=str)


def test_csv_records_match_a_csv_parser(spark):
    rows = _upload_rows()
    lines = spark.createDataFrame(rows, "upload_name string, line_no bigint, line string")
    got = sorted((tuple(r) for r in csv_upload.load_attempt_csv(lines).collect()), key=str)
    assert got == _brute_force(rows)
    keys = {r[2] for r in got}
    assert keys == {"S1", "S2", "S3", "S5"}
    s1 = [r for r in got if r[2] == "S1"][0]
    assert s1[ATTEMPT_COLUMNS.index("category_title") + 2] == 'Books, "new"'
    quarantined = csv_upload.quarantined_records(lines).collect()
    assert [(r["line_no"], r["found_fields"]) for r in quarantined] == [(6, 2)]
    report = csv_upload.csv_upload_report(lines).collect()[0]
    assert report["status"] == "accepted" and report["rows_read"] == 4 and report["quarantined"] == 1
    assert report["values_nulled"] > 0


def test_upload_missing_columns_is_rejected(spark):
    header = ",".join(c for c in ATTEMPT_COLUMNS if c not in ("amount", "try_seq"))
    rows = [("bad.csv", 1, header), ("bad.csv", 2, "x," * 19 + "x")]
    lines = spark.createDataFrame(rows, "upload_name string, line_no bigint, line string")
    assert csv_upload.load_attempt_csv(lines).count() == 0
    report = csv_upload.csv_upload_report(lines).collect()[0]
    assert report["status"] == "rejected" and report["missing_columns"] == ["amount", "try_seq"]


def test_stored_uploads_match_a_csv_parser(spark, data_root):
    from paylens.sources import tables

    lines = tables.attempt_csv_lines(spark, data_root)
    rows = [tuple(r) for r in lines.collect()]
    got = sorted((tuple(r) for r in csv_upload.load_attempt_csv(lines).collect()), key=str)
    assert got == _brute_force(rows)


def test_files_read_as_numbered_lines(spark, tmp_path):
    # A made-up two-record upload written as a plain file.
    path = tmp_path / "upload.csv"
    good = _line(session_key="S1", try_seq="1", merchant_key="M1", amount="1000", created_at="2026-01-01 10:00:00")
    path.write_text(HEADER + "\n" + good + "\n" + good.replace("S1", "S2") + "\n", encoding="utf-8")
    lines = csv_upload.read_attempt_files(spark, str(path))
    got = csv_upload.load_attempt_csv(lines).select("line_no", "session_key").orderBy("line_no").collect()
    assert [(r[0], r[1]) for r in got] == [(2, "S1"), (3, "S2")]


def test_csv_files_are_read_by_header_name_and_cast_leniently(spark, tmp_path):
    # A made-up file with columns in reverse order, an extra column and bad values.
    cols = list(reversed(ATTEMPT_COLUMNS)) + ["note"]
    values = {"session_key": "S1", "try_seq": "x", "amount": "1000", "created_at": "2026-01-01 10:00:00",
              "category_title": "Books, \"new\"", "note": "n"}
    def cell(c):
        v = values.get(c, "")
        return '"' + v.replace('"', '""') + '"' if ("," in v or '"' in v) else v
    path = tmp_path / "a.csv"
    path.write_text(",".join(cols) + "\n" + ",".join(cell(c) for c in cols) + "\n", encoding="utf-8")
    raw = csv_upload.read_attempts_csv(spark, str(path))
    row = csv_upload.attempt_fact(raw, "v1").collect()[0]
    assert row["session_key"] == "S1" and row["try_seq"] is None and row["amount"] == 1000
    assert row["category_title"] == 'Books, "new"' and row["dataset_version"] == "v1"
    assert row["created_at"] == dt.datetime(2026, 1, 1, 10, 0)
    bad = tmp_path / "b.csv"
    bad.write_text("session_key,amount\nS1,5\n", encoding="utf-8")
    import pytest

    with pytest.raises(ValueError, match="adjusted_fee, category_id"):
        csv_upload.read_attempts_csv(spark, str(bad))
    with pytest.raises(FileNotFoundError):
        csv_upload.read_attempts_csv(spark, str(tmp_path / "missing.csv"))


def _made_up_upload(name, first_fields):
    """Records of a made-up upload whose first field is given as written in the file; it may span lines."""
    text = "\n".join([HEADER, *(f + "," * (len(ATTEMPT_COLUMNS) - 1) for f in first_fields)])
    return [(name, i + 1, line) for i, line in enumerate(text.split("\n"))]


@pytest.mark.parametrize("slice_lines", [1, 2, 50_000])
def test_quotes_and_line_breaks(spark, monkeypatch, slice_lines):
    monkeypatch.setattr(csv_upload, "SLICE_LINES", slice_lines)
    fields = ['5" pipe', '"a\nb ""c""\n\nd"', "plain", '"x" y" z', '"', 'never closed', "e"]
    rows = _made_up_upload("a.csv", fields) + _made_up_upload("b.csv", ['"' + '""' * 50_000 + '"', 'b"'])
    lines = spark.createDataFrame(rows, "upload_name string, line_no bigint, line string")
    found = sorted((r.upload_name, r.line_no, r.record) for r in csv_upload.csv_records(lines).collect())
    for name in ("a.csv", "b.csv"):
        text = "\n".join(line for n, _, line in rows if n == name)
        csv.field_size_limit(10**9)
        want = list(csv.reader(io.StringIO(text, newline="")))
        assert [next(csv.reader(io.StringIO(r, newline=""))) for n, _, r in found if n == name] == want


def test_carriage_returns_inside_a_record_stay(spark):
    # Made-up fields with carriage returns where Python's parser would end the record.
    rows = _made_up_upload("a.csv", ["one\rtwo", '"three\r"" four"', '"five"\r six'])
    lines = spark.createDataFrame([(n, i, line + "\r") for n, i, line in rows], "upload_name string, line_no bigint, line string")
    found = csv_upload.load_attempt_csv(lines).orderBy("line_no").select("session_key").collect()
    assert [r.session_key for r in found] == ["one\rtwo", 'three\r" four', "five\r six"]


def test_records_of_very_many_fields(spark):
    rows = [("a.csv", 1, HEADER), ("a.csv", 2, "," * 200_000 + '"x'), ("a.csv", 3, 'y"')]
    found = csv_upload.quarantined_records(spark.createDataFrame(rows, "upload_name string, line_no bigint, line string")).first()
    assert (found.line_no, found.found_fields) == (2, 200_001)


def test_uploads_with_only_a_header_are_reported(spark):
    lines = spark.createDataFrame([("ok.csv", 1, HEADER), ("bad.csv", 1, "session_key,try_seq")], "upload_name string, line_no bigint, line string")
    report = {r.upload_name: (r.status, r.rows_read, r.quarantined) for r in csv_upload.csv_upload_report(lines).collect()}
    assert report == {"ok.csv": ("accepted", 0, 0), "bad.csv": ("rejected", 0, 0)}
