"""Name cleaning and its registration as a SQL function."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The characters a JVM String.trim() removes: every code point from U+0000 to U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

SQL_FUNCTION_NAME = "cleanName"


def clean_name(name: Column | str) -> Column:
    """Strip leading and trailing characters at or below U+0020, then upper-case.

    U+00A0 and other non-ASCII spaces are kept.  Upper-casing uses full Unicode case
    mapping (``ß`` becomes ``SS``).  NULL stays NULL.
    """
    c = F.col(name) if isinstance(name, str) else name
    return F.upper(F.btrim(c, F.lit(TRIM_CHARS)))


def register_functions(spark: SparkSession, name: str = SQL_FUNCTION_NAME) -> str:
    """Register the name cleaner as a temporary SQL function usable in queries.

    It is a SQL function (not a Python UDF), so it stays inside whole-stage codegen.
    DataFrame code can call it with ``F.call_function(name, col)``.
    """
    chars = "".join(f"\\u{ord(ch):04x}" for ch in TRIM_CHARS)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
        f"RETURN upper(btrim(s, '{chars}'))"
    )
    return name
