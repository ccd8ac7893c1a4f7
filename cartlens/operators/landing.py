"""Reading delivered CSV files that arrive as rows of text lines.

A file is its lines ordered by line number. Every rule is a built-in Spark
SQL expression over one line (split on commas outside double quotes, strip
enclosing quotes, map missing-value tokens to NULL, check the syntax of each
value), and a file's verdict is an aggregate of its lines' flags. The
aggregate is combined map-side, so a very large file never has to sit in one
task, and the verdict table (one row per file) is joined back to the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.expressions import days_between
from cartlens.schema import EXPECTED_HEADER, MISSING_TOKENS, PURCHASE_COLUMNS
from cartlens.storage import freeze, keep

# A comma outside double quotes has an even number of them before it: an even
# number after it in a line whose quotes are paired, an odd one where the last is left open.
_COMMA_PAIRED = ',(?=(?:[^"]*"[^"]*")*[^"]*\\z)'
_COMMA_OPEN = ',(?=[^"]*"(?:[^"]*"[^"]*")*[^"]*\\z)'
# yyyy-MM-dd, a space or T, HH:mm:ss, an optional fraction of 1 to 6 digits.
_TIMESTAMP_SYNTAX = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
_INTEGER_SYNTAX = r"^[+-]?\d+\z"
_DECIMAL_SYNTAX = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Reasons a file is rejected, in the order they are checked.
REJECT_REASONS = ["header", "fields", "timestamp", "quantity", "price"]
# Columns whose present values must parse.
CHECKED_COLUMNS = REJECT_REASONS[2:]


def line_text(text="text") -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(F.col(text) if isinstance(text, str) else text, r"\r\z", "")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def missing_token(raw: Column) -> Column:
    """True when a field's text is one of the missing-value tokens."""
    return F.array_contains(F.array(*[F.lit(t) for t in MISSING_TOKENS]), raw)


def typed_value(name: str, raw: Column) -> Column:
    """A field's text as a value of its column's type: NULL for a missing
    token, and also NULL when a present value does not parse."""
    missing = missing_token(raw)
    if name == "timestamp":
        value = F.when(raw.rlike(_TIMESTAMP_SYNTAX), F.replace(raw, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz"))
    elif name == "quantity":
        value = F.when(raw.rlike(_INTEGER_SYNTAX), raw.try_cast("bigint"))
    elif name == "price":
        # The syntax leaves no way to write NaN; a number too large for a double becomes infinite.
        p = raw.try_cast("double")
        value = F.when(raw.rlike(_DECIMAL_SYNTAX) & (F.abs(p) < F.lit(float("inf"))), p)
    else:
        value = raw
    return F.when(~missing, value)


def split_fields(line: Column) -> Column:
    """A line's fields: split at commas outside double quotes, enclosing quotes removed."""
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    quoted = F.when(quotes % 2 == 0, F.split(line, _COMMA_PAIRED, -1)).otherwise(F.split(line, _COMMA_OPEN, -1))
    # Most lines hold no quote at all; only those that do need the costlier patterns.
    return F.when(quotes == 0, F.split(line, ",", -1)).otherwise(F.transform(quoted, _unquote))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its five typed values and flags: ``is_data`` for a
    non-empty line after the header, missing values (``na_*``), a wrong field
    count and unparseable values (``bad_*``)."""
    line = F.col("line")
    out = lines.select("file_name", "line_no", "text", line_text().alias("line")).withColumns(
        {"fields": split_fields(line), "is_data": (F.col("line_no") > 1) & (line != "")})
    five = F.size("fields") == 5
    raw = {name: F.get(F.col("fields"), i) for i, name in enumerate(PURCHASE_COLUMNS)}
    out = out.withColumns({
        **{name: F.when(five, typed_value(name, raw[name])) for name in PURCHASE_COLUMNS},
        **{f"na_{name}": F.col("is_data") & five & missing_token(raw[name]) for name in PURCHASE_COLUMNS},
    })
    bad = {f"bad_{name}": F.col("is_data") & five & ~F.col(f"na_{name}") & F.col(name).isNull() for name in CHECKED_COLUMNS}
    return out.withColumns({**bad, "bad_fields": F.col("is_data") & ~five}).drop("fields")


def is_kept() -> Column:
    """Whether a parsed line is a row of the clean log, if its file is accepted."""
    complete = F.col("is_data") & (F.col("price") > 0)
    for name in PURCHASE_COLUMNS:
        complete = complete & F.col(name).isNotNull()
    return complete


def file_verdicts(files: DataFrame, parsed: DataFrame, *more: Column) -> DataFrame:
    """One row per delivered file: header, counts and the first reason it is
    rejected (NULL when accepted). ``more`` aggregates are taken in the same pass."""
    bad = {reason: F.col(f"bad_{reason}") for reason in REJECT_REASONS[1:]}
    any_bad = F.greatest(*bad.values())
    per_file = parsed.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("actual"),
        F.count("*").alias("lines"),
        F.count_if("is_data").alias("data_lines"),
        F.count_if(any_bad).alias("bad_lines"),
        F.count_if(is_kept()).alias("complete_rows"),
        *[F.max(flag).alias(f"has_{reason}") for reason, flag in bad.items()],
        *more,
    )
    header_ok = F.coalesce(F.col("actual") == F.lit(EXPECTED_HEADER), F.lit(False))
    first = F.coalesce(F.when(~header_ok, F.lit("header")), *[F.when(F.col(f"has_{reason}"), F.lit(reason)) for reason in bad])
    counts = ["lines", "data_lines", "bad_lines", "complete_rows"]
    return (files.select("file_name", "received_at").join(per_file, "file_name", "left")
            .withColumns({**{c: F.coalesce(c, F.lit(0)).cast("long") for c in counts}, "header_ok": header_ok, "reason": first})
            .drop(*[f"has_{reason}" for reason in bad]))


KEPT_COLUMNS = ["file_name", "line_no", *PURCHASE_COLUMNS]


def kept_rows(parsed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Data lines of accepted files with no NULL field and price > 0."""
    accepted = verdicts.filter(F.col("reason").isNull()).select("file_name")
    return parsed.filter(is_kept()).join(accepted, "file_name", "left_semi").select(*KEPT_COLUMNS)


def quarantined_lines(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The raw lines of rejected files, with the reason."""
    rejected = verdicts.filter(F.col("reason").isNotNull()).select("file_name", "reason")
    return lines.join(rejected, "file_name", "inner")


def lines_of(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of some files. The range of their names reaches the scan, which
    skips row groups outside it."""
    first, last = files.agg(F.min("file_name"), F.max("file_name")).first()
    return lines.filter(F.col("file_name").between(first, last)).join(files.select("file_name"), "file_name", "left_semi")


def clean_files(files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, verdicts) of a set of delivered files, whose lines are parsed once."""
    parsed = keep(parse_lines(lines).drop("text"), "parsed-lines")
    verdicts = freeze(file_verdicts(files, parsed))
    return kept_rows(parsed, verdicts), verdicts


def arrived_bytes() -> Column:
    """The size of a file's lines: UTF-8 bytes, and one more for each line's end."""
    return F.sum(F.octet_length("text") + F.lit(1).cast("bigint"))


def completeness(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file in either table, how much of it has arrived: announced and arrived bytes, lines, gaps in the line
    numbers, and a status. A ``waiting`` file lacks bytes, a ``complete`` one has exactly those announced and no gap, an
    ``unannounced`` one has lines only, and any other is ``damaged``."""
    arrived = lines.groupBy("file_name").agg(
        F.count("*").alias("arrived_lines"), arrived_bytes().alias("arrived_bytes"),
        (F.greatest(F.max("line_no"), F.lit(0)) - F.count_distinct(F.when(F.col("line_no") > 0, F.col("line_no")))).alias("missing_lines"))
    announced = files.groupBy("file_name").agg(F.max("size_bytes").alias("size_bytes"))
    counts = ["arrived_lines", "arrived_bytes", "missing_lines"]
    both = announced.join(arrived, "file_name", "full").withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in counts})
    status = (F.when(F.col("size_bytes").isNull(), "unannounced").when(F.col("arrived_bytes") < F.col("size_bytes"), "waiting")
              .when((F.col("arrived_bytes") == F.col("size_bytes")) & (F.col("missing_lines") == 0), "complete").otherwise("damaged"))
    return both.select("file_name", "size_bytes", *counts, status.alias("status"))


def validate_header(files: DataFrame, lines: DataFrame) -> DataFrame:
    header = lines.filter(F.col("line_no") == 1).select("file_name", line_text().alias("actual"))
    out = files.select("file_name").join(header, "file_name", "left")
    return out.select(
        "file_name",
        F.lit(EXPECTED_HEADER).alias("expected"),
        "actual",
        F.coalesce(F.size(F.split("actual", ",", -1)), F.lit(0)).cast("int").alias("column_count"),
        F.coalesce(F.col("actual") == F.lit(EXPECTED_HEADER), F.lit(False)).alias("header_ok"),
    )


def validate_values(lines: DataFrame) -> DataFrame:
    """Bad and missing values per file and column, and wrong field counts."""
    none = F.lit(False)
    flags = {name: (F.col(f"bad_{name}") if name in CHECKED_COLUMNS else none, F.col(f"na_{name}")) for name in PURCHASE_COLUMNS}
    flags["_fields"] = F.col("bad_fields"), none
    per_file = parse_lines(lines).groupBy("file_name").agg(
        *[F.count_if(flag).alias(f"{kind}_{name}") for name, pair in flags.items() for kind, flag in zip(("b", "m"), pair)])
    stack = ", ".join(f"'{name}', b_{name}, m_{name}" for name in flags)
    return per_file.selectExpr("file_name", f"stack({len(flags)}, {stack}) AS (column_name, bad_values, missing_values)")


def _content_sums() -> list[Column]:
    """Two independent order-aware sums of line hashes (line number and text
    together), equal for files with identical lines."""
    return [F.sum(F.xxhash64(*key).cast("decimal(38,0)")).alias(name)
            for name, key in (("sum_a", ("line_no", "text")), ("sum_b", ("text", "line_no", F.lit("second"))))]


def repeats(summed: DataFrame, lines: DataFrame) -> DataFrame:
    """(file_name, repeat_of) of files whose lines equal those of an earlier one
    (by received_at, then file_name), from one row per file with ``lines`` and
    the content sums. Equal sums are confirmed line by line against the first file."""
    key = ["lines", "sum_a", "sum_b"]
    summed = summed.select("file_name", "received_at", "lines", *[F.coalesce(c, F.lit(0)).alias(c) for c in key[1:]])
    first = summed.groupBy(*key).agg(F.min(F.struct("received_at", "file_name"))["file_name"].alias("repeat_of"))
    candidates = summed.join(first, key).filter(F.col("repeat_of") != F.col("file_name")).select("file_name", "repeat_of", "lines")
    earlier = lines.select(F.col("file_name").alias("repeat_of"), "line_no", F.col("text").alias("earlier_text"))
    same = (lines.join(candidates, "file_name").join(earlier, ["repeat_of", "line_no"])
            .filter(F.col("text").eqNullSafe(F.col("earlier_text"))).groupBy("file_name").agg(F.count("*").alias("same")))
    return candidates.join(same, "file_name", "left").filter(F.coalesce("same", F.lit(0)) == F.col("lines")).select("file_name", "repeat_of")


def delivery_summary(files: DataFrame, lines: DataFrame) -> DataFrame:
    verdicts = freeze(file_verdicts(files, parse_lines(lines), *_content_sums()))
    accepted = F.col("reason").isNull()
    return verdicts.join(repeats(verdicts, lines), "file_name", "left").select(
        "file_name", "received_at", "lines", "data_lines", accepted.alias("accepted"),
        F.when(accepted, F.col("complete_rows")).otherwise(0).alias("kept_rows"), "repeat_of")


def period_start(file_name="file_name") -> Column:
    """Midnight of the yyyy/mm/dd date in a delivered file's path."""
    day = F.regexp_extract(F.col(file_name), r"/(\d{4}/\d{2}/\d{2})/", 1)
    return F.to_timestamp_ntz(F.concat(F.replace(day, F.lit("/"), F.lit("-")), F.lit(" 00:00:00")))


def late_rows_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per accepted file, the kept rows from before its period and its delay."""
    late = is_kept() & (F.col("timestamp") < period_start())
    verdicts = file_verdicts(files, parse_lines(lines), F.count_if(late).alias("late_rows"),
                             F.max(F.when(late, days_between(F.col("timestamp"), period_start()))).alias("max_late_days"))
    return verdicts.filter(F.col("reason").isNull()).select(
        "file_name", period_start().alias("period_start"), F.col("complete_rows").alias("kept_rows"),
        F.coalesce("late_rows", F.lit(0)).alias("late_rows"), "max_late_days",
        days_between(period_start(), F.col("received_at")).alias("lag_days"))
