"""Attempt CSV uploads: records from raw lines, header check and lenient typing.

Uploads arrive as one row per physical line (``upload_name``, ``line_no``, ``line``). A CSV
record can span lines when a quoted field holds a line break. Whether a line starts inside a
quoted field depends on all lines before it, so each line is reduced to what it does to that
state: keep it, flip it or set it. These steps are combined within slices of an upload, then over the
slices, so a large upload is spread over many tasks.

Every value is read as text, bound to a column by the header name and cast leniently: a
value that does not fit its type becomes NULL and no record is dropped for it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.config import ATTEMPT_COLUMNS, BIGINT_COLUMNS, INTEGER_COLUMNS, TIMESTAMP_COLUMNS

#: Lines of an upload that one task takes at a time.
SLICE_LINES = 50_000
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
#: A quoted field up to its closing quote.
QUOTED = '"[^"]*+(?:""[^"]*+)*+'
BYTE_ORDER_MARK = "\ufeff"


def _fields_as_written(text: Column) -> Column:
    """The fields of a record, each with its quotes.

    A quote opens a field only as its first character. Text behind the closing quote belongs to the
    field, too; without a closing quote the field goes on to the end. Possessive quantifiers keep
    the search linear, however many quotes there are.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f',({QUOTED}(?:"[^,]*+|\\z)|[^,]*+)'), 1)


def _leaves_open(text: Column) -> Column:
    """Whether the last field of ``text`` lacks its closing quote."""
    return F.element_at(_fields_as_written(text), -1).rlike(rf"^{QUOTED}\z")


def _line_step(line: str) -> Column:
    """What a line does to the state: 0 keeps it, 1 flips it, 2 leaves no field open, 3 leaves one open."""
    from_outside, from_inside = _leaves_open(F.col(line)), _leaves_open(F.concat(F.lit('"'), F.col(line)))
    return F.when(from_outside == from_inside, F.when(from_outside, 3).otherwise(2)).otherwise(F.when(from_outside, 1).otherwise(0))


def split_fields(record: str) -> Column:
    """The values of a record's fields: without the quotes around them, doubled quotes as one."""
    def value(field: Column) -> Column:
        inner, behind = (F.regexp_extract(field, rf'(?s)^({QUOTED})(?:"(.*+))?\z', i) for i in (1, 2))
        return F.when(field.startswith('"'), F.concat(F.replace(F.substr(inner, F.lit(2)), F.lit('""'), F.lit('"')), behind)).otherwise(field)

    return F.transform(_fields_as_written(F.col(record)), value)


def _with_state(steps: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Adds what the rows before each one do to the state: ``fixed``, the state they set or null, and ``flips`` since the start."""
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    flips = F.sum((F.col("step") == 1).cast("int"))
    sets = F.when(F.col("step") >= 2, (F.col("step") - 2 + F.col("_upto")) % 2)
    return (steps.withColumn("_upto", flips.over(upto)).withColumn("_sets", sets)
            .withColumn("fixed", F.last("_sets", ignorenulls=True).over(before))
            .withColumn("flips", F.coalesce(flips.over(before), F.lit(0))))


def csv_records(lines: DataFrame) -> DataFrame:
    """Rebuild records: ``upload_name``, ``line_no`` (first line of the record), ``record``."""
    clean = F.regexp_replace(F.col("line"), "\r$", "")
    clean = F.when(F.col("line_no") == 1, F.regexp_replace(clean, f"^{BYTE_ORDER_MARK}", "")).otherwise(clean)
    rows = lines.select("upload_name", "line_no", clean.alias("text"), F.floor(F.col("line_no") / SLICE_LINES).alias("slice"))
    rows = _with_state(rows.withColumn("step", _line_step("text")), ["upload_name", "slice"], "line_no")
    total = F.sum((F.col("step") == 1).cast("int")) % 2
    last_set = F.max_by("_sets", F.when(F.col("_sets").isNotNull(), F.col("line_no")))
    slices = rows.groupBy("upload_name", "slice").agg(F.coalesce(2 + (last_set + total) % 2, total).alias("step"))
    entry = (F.coalesce("fixed", F.lit(0)) + F.col("flips")) % 2
    slices = _with_state(slices, ["upload_name"], "slice").select("upload_name", "slice", entry.alias("entry"))
    inside = (F.coalesce("fixed", "entry") + F.col("flips")) % 2
    marked = rows.join(slices, ["upload_name", "slice"]).select(
        "upload_name", "slice", "line_no", "text", F.when(inside == 0, F.col("line_no")).alias("begins"))
    known = marked.groupBy("upload_name", "slice").agg(F.max("begins").alias("begins"))
    earlier = Window.partitionBy("upload_name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = known.select("upload_name", "slice", F.max("begins").over(earlier).alias("carried"))
    upto = Window.partitionBy("upload_name", "slice").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    placed = marked.join(carried, ["upload_name", "slice"]).withColumn("record", F.coalesce(F.max("begins").over(upto), "carried"))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    return placed.groupBy("upload_name", F.col("record").alias("first")).agg(
        F.array_join(F.transform(parts, lambda s: s["text"]), "\n").alias("record")).select(
        "upload_name", F.col("first").alias("line_no"), "record")


def _parsed(lines: DataFrame) -> DataFrame:
    records = csv_records(lines).withColumn("fields", split_fields("record"))
    headers = records.filter(F.col("line_no") == 1).select(
        "upload_name", F.col("fields").alias("header")
    )
    required = F.array(*[F.lit(c) for c in ATTEMPT_COLUMNS])
    headers = headers.withColumn("missing", F.array_sort(F.array_except(required, F.col("header"))))
    body = records.filter((F.col("line_no") > 1) & (F.length(F.trim(F.col("record"))) > 0))
    return headers.join(body, "upload_name", "left")


def _text(fields: Column, header: Column, name: str) -> Column:
    v = F.element_at(fields, F.array_position(header, F.lit(name)).cast("int"))
    return F.when(v != "", v)


def _typed(raw: Column, name: str) -> Column:
    if name in INTEGER_COLUMNS or name in BIGINT_COLUMNS:
        t = "int" if name in INTEGER_COLUMNS else "bigint"
        return F.when(raw.rlike(INTEGER_PATTERN), F.trim(raw).try_cast(t))
    if name in TIMESTAMP_COLUMNS:
        parts = [F.regexp_extract(raw, TIMESTAMP_PATTERN, i).cast("int") for i in range(1, 7)]
        ts = F.try_make_timestamp_ntz(*parts)
        return F.when(raw.rlike(TIMESTAMP_PATTERN) & (parts[5] < 60), ts)
    return raw


def load_attempt_csv(lines: DataFrame) -> DataFrame:
    """Typed attempt rows of every upload that carries all 22 columns.

    One row per non-blank record whose field count matches the header, keyed by upload and
    the record's first line number; extra columns are dropped.
    """
    p = _parsed(lines).filter((F.size("missing") == 0) & (F.size("fields") == F.size("header")))
    cols = [_typed(_text(F.col("fields"), F.col("header"), c), c).alias(c) for c in ATTEMPT_COLUMNS]
    return p.select("upload_name", F.col("line_no").cast("long").alias("line_no"), *cols)


def quarantined_records(lines: DataFrame) -> DataFrame:
    """Records of accepted uploads whose field count differs from the header's."""
    p = _parsed(lines).filter((F.size("missing") == 0) & (F.size("fields") != F.size("header")))
    return p.select("upload_name", "line_no", F.size("header").alias("expected_fields"),
                    F.size("fields").alias("found_fields"), "record")


def csv_upload_report(lines: DataFrame) -> DataFrame:
    """Per upload: accepted or rejected (naming the missing columns, sorted), records read,
    records quarantined and values nulled by casting."""
    p = _parsed(lines)
    ok = (F.size("missing") == 0) & (F.size("fields") == F.size("header"))
    misfit = (F.size("missing") == 0) & (F.size("fields") != F.size("header"))
    nulled = F.lit(0)
    for c in ATTEMPT_COLUMNS:
        if c in INTEGER_COLUMNS or c in BIGINT_COLUMNS or c in TIMESTAMP_COLUMNS:
            raw = _text(F.col("fields"), F.col("header"), c)
            nulled = nulled + F.when(raw.isNotNull() & _typed(raw, c).isNull(), 1).otherwise(0)
    per = p.groupBy("upload_name").agg(
        F.first("missing").alias("missing_columns"),
        F.count_if(ok).alias("rows_read"),
        F.count_if(misfit).alias("quarantined"),
        F.sum(F.when(ok, nulled).otherwise(0)).cast("long").alias("values_nulled"),
    )
    return per.select(
        "upload_name",
        F.when(F.size("missing_columns") > 0, F.lit("rejected")).otherwise(F.lit("accepted")).alias("status"),
        "missing_columns", "rows_read", "quarantined", "values_nulled",
    )


def read_attempt_files(spark: SparkSession, path: str) -> DataFrame:
    """Attempt CSV files (plain or gzip) as lines with upload name and line number.

    Each file is one upload. Lines are numbered in file order: by the byte offset of the split
    a line was read from, then by its position inside that split, so a large plain file that
    Spark reads in several splits is still numbered correctly.
    """
    text = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.input_file_name().alias("upload_name"),
        F.input_file_block_start().alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    w = Window.partitionBy("upload_name").orderBy("_split", "_pos")
    return text.select("upload_name", F.row_number().over(w).cast("long").alias("line_no"), "line")


def read_attempts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Attempt CSV or CSV.GZ files read with Spark's CSV reader, every value as text.

    Quoted fields may hold commas, doubled quotes and line breaks; empty values are NULL.
    Raises ``FileNotFoundError`` for a missing path and ``ValueError`` naming the missing
    required columns, sorted. Columns are selected by name, so order and extra columns do not
    matter.
    """
    try:
        raw = (
            spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
            .option("escape", '"').option("nullValue", "").option("mode", "PERMISSIVE").csv(path)
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            raise FileNotFoundError(f"Input file does not exist: {path}") from exc
        raise
    missing = sorted(set(ATTEMPT_COLUMNS) - set(raw.columns))
    if missing:
        raise ValueError(f"Required columns are missing: {', '.join(missing)}")
    return raw.select(*ATTEMPT_COLUMNS)


def attempt_fact(raw: DataFrame, dataset_version: str) -> DataFrame:
    """Typed attempts from text columns: lenient casts (a bad value becomes NULL, no row is
    dropped) and the dataset version stamped on every row."""
    return raw.select(
        *[_typed(F.when(F.col(c) != "", F.col(c)), c).alias(c) for c in ATTEMPT_COLUMNS],
        F.lit(dataset_version).alias("dataset_version"),
    )
