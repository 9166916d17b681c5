"""Raw user dump lines -> typed user records.

A dump line is one user record of 35 tab-separated fields with no quoting.  Parsing is
plain column expressions (split, regex checks, ``try_*`` casts), so Catalyst can prune
columns and push filters through it and no row leaves the JVM.

A line is valid when, after dropping one trailing carriage return, it has exactly 35
fields, field 1 is an integer that fits a long, field 5 is a real date-time written
exactly as ``yyyy-MM-dd HH:mm:ss.SSS``, and every other typed field is empty or parses as
its type.  An invalid line becomes a *default row*: all 35 fields NULL, with the reason in
``parse_error``.  Rows out always equal lines in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_SEPARATOR = "\t"
EXPECTED_FIELDS = 35
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"

# The 35 positional fields of a user record and their types, in order.
USER_FIELDS: list[tuple[str, str]] = [
    ("user_id", "bigint"),
    ("name", "string"),
    ("job", "string"),
    ("status", "string"),
    ("updated_at", "timestamp_ntz"),
    ("level", "int"),
    ("xp", "bigint"),
    ("gold", "double"),
    ("guild", "string"),
    ("region", "string"),
    ("lang", "string"),
    ("client_version", "string"),
    ("device", "string"),
    ("signup_date", "date"),
    ("last_login", "timestamp_ntz"),
    ("sessions_total", "int"),
    ("friends", "int"),
    ("is_premium", "boolean"),
    ("email", "string"),
    ("bio", "string"),
] + [(f"attr_{i}", "bigint") for i in range(21, 36)]

USER_COLUMNS = [name for name, _ in USER_FIELDS]

# Fields that must be present (non-empty) on a valid line, besides being parsable.
REQUIRED_FIELDS = ("user_id", "updated_at")

INTEGER_RE = r"^[+-]?[0-9]+$"
# Exact yyyy-MM-dd HH:mm:ss.SSS with in-range clock fields; the calendar date is checked apart.
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_timestamp(text: Column) -> Column:
    """Exact ``yyyy-MM-dd HH:mm:ss.SSS`` text -> TIMESTAMP_NTZ; anything else NULL.

    The shape is checked by a regex and the calendar date (no Feb 30) by ``try_to_date``;
    only then is the text converted, straight to TIMESTAMP_NTZ, so the result does not
    depend on the session time zone.
    """
    real_date = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()
    return F.when(text.rlike(TIMESTAMP_RE) & real_date, F.to_timestamp_ntz(text, F.lit(TIMESTAMP_PATTERN)))


def parse_typed(text: Column, dtype: str, strict_integer: bool = False) -> Column:
    """Typed value of a field text, NULL when it is NULL or does not parse.

    Integers use Spark's exact cast (no fractions, overflow gives NULL); with
    ``strict_integer`` the text must also be nothing but an optionally signed digit run.
    """
    if dtype == "string":
        return text
    if dtype in ("bigint", "int"):
        value = text.try_cast(dtype)
        return F.when(text.rlike(INTEGER_RE), value) if strict_integer else value
    if dtype == "double":
        return text.try_cast("double")
    if dtype == "boolean":
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    if dtype == "date":
        return F.when(text.rlike(DATE_RE), F.try_to_date(text, "yyyy-MM-dd"))
    if dtype == "timestamp_ntz":
        return parse_timestamp(text)
    raise ValueError(f"unsupported field type {dtype}")


def _split_fields(line: Column) -> Column:
    """Fields of a line after dropping one trailing carriage return (empty fields kept)."""
    body = F.regexp_replace(line, "\r\\z", "")
    return F.split(body, FIELD_SEPARATOR, -1)


def parse_records(
    lines: DataFrame,
    line_col: str = "line",
    keep: tuple[str, ...] = ("line_id", "snapshot_date"),
    error_col: str = "parse_error",
    keep_line: bool = False,
) -> DataFrame:
    """One typed record per line; bad lines become all-NULL default rows with a reason.

    ``keep`` columns pass through unchanged.  ``error_col`` is NULL for a valid line and a
    short reason otherwise.  With ``keep_line`` the original text is kept as ``line``.

    The work is staged as narrow projections (split, raw fields, typed fields, verdict) so
    each generated expression stays small enough for whole-stage code generation.
    """
    passthrough = [*keep, "_line"]
    # The split array is produced by a one-element ``inline`` (a Generate node).  Filters
    # on parsed fields, which Catalyst pushes down through the projections below, stop at
    # the Generate and read the array column instead of re-splitting the line per field;
    # without it the pushed-down predicate outgrows the 64 KB code-generation limit.
    staged = lines.select(
        *keep,
        F.inline(F.array(F.struct(F.col(line_col).alias("_line"), _split_fields(F.col(line_col)).alias("_fields")))),
    )
    raw = staged.select(
        *passthrough,
        F.size("_fields").alias("_n"),
        *[F.nullif(F.get(F.col("_fields"), i), F.lit("")).alias(f"_raw_{name}") for i, (name, _) in enumerate(USER_FIELDS)],
    )
    typed = raw.select(
        *passthrough,
        "_n",
        *[F.col(f"_raw_{name}") for name, dtype in USER_FIELDS if dtype != "string"],
        *[parse_typed(F.col(f"_raw_{name}"), dtype, name in REQUIRED_FIELDS).alias(name) for name, dtype in USER_FIELDS],
    )

    # The first failing check names the reason; NULL means the line is valid.
    checks: list[Column] = [
        F.when(
            F.col("_n") != EXPECTED_FIELDS,
            F.format_string("expected %d fields, found %d", F.lit(EXPECTED_FIELDS), F.col("_n")),
        )
    ]
    for name in REQUIRED_FIELDS:
        checks.append(F.when(F.col(name).isNull() & F.col(f"_raw_{name}").isNull(), F.lit(f"{name} is empty")))
    for name, dtype in USER_FIELDS:
        if dtype != "string":
            bad = F.col(f"_raw_{name}").isNotNull() & F.col(name).isNull()
            checks.append(F.when(bad, F.lit(f"{name} is not a valid {dtype}")))
    judged = typed.select(*passthrough, *USER_COLUMNS, F.coalesce(*checks).alias(error_col))

    ok = F.col(error_col).isNull()
    out = [*keep]
    if keep_line:
        out.append(F.col("_line").alias("line"))
    out += [F.when(ok, F.col(name)).alias(name) for name in USER_COLUMNS]
    out.append(F.col(error_col))
    return judged.select(*out)


def valid_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the lines that parse, without the error column."""
    parsed = parse_records(lines, line_col=line_col)
    return parsed.where(F.col("parse_error").isNull()).drop("parse_error")


def rejected_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id", "snapshot_date")) -> DataFrame:
    """Quarantine: the original text and reason of every line that fails validation."""
    parsed = parse_records(lines, line_col=line_col, keep=keep, keep_line=True, error_col="reason")
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")
