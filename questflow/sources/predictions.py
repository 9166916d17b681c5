"""Daily prediction files: headerless tab-separated ``user_id, predicted_class, prediction_probability``.

Two entry points share one declared schema:

* ``parse_prediction_lines`` parses a table of raw lines (one line per row), field by field
  with column expressions: a field that is empty or does not parse is NULL on its own,
  missing fields are NULL, fields after the third are ignored, blank lines are skipped.
* ``read_prediction_files`` / ``write_prediction_files`` read and write the files
  themselves with Spark's CSV codec, one folder per ``snapshot_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from questflow.sources.user_records import INTEGER_RE

PREDICTION_SCHEMA = StructType(
    [
        StructField("user_id", LongType(), True),
        StructField("predicted_class", StringType(), True),
        StructField("prediction_probability", DoubleType(), True),
    ]
)
PREDICTION_COLUMNS = [f.name for f in PREDICTION_SCHEMA.fields]

_BLANK_RE = r"^\s*$"


def parse_prediction_lines(
    lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id", "snapshot_date")
) -> DataFrame:
    """One typed prediction per non-blank line; ``keep`` columns pass through."""
    fields = F.split(F.col(line_col), "\t", -1)
    uid = F.get(fields, 0)
    cls = F.nullif(F.get(fields, 1), F.lit(""))
    prob = F.nullif(F.get(fields, 2), F.lit(""))
    return lines.where(~F.col(line_col).rlike(_BLANK_RE)).select(
        *keep,
        F.when(uid.rlike(INTEGER_RE), uid.try_cast("bigint")).alias("user_id"),
        cls.alias("predicted_class"),
        prob.try_cast("double").alias("prediction_probability"),
    )


def read_prediction_files(spark: SparkSession, root: str, date: str | None = None) -> DataFrame:
    """Read prediction files written one folder per day (``snapshot_date=YYYY-MM-DD``).

    The schema is declared, never inferred.  With ``date`` only that day's folder is read
    (partition pruning keeps the other folders unopened).
    """
    df = (
        spark.read.option("sep", "\t")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("basePath", root)
        .schema(PREDICTION_SCHEMA)
        .csv(root)
    )
    if date is not None:
        df = df.where(F.col("snapshot_date") == F.lit(date).cast("date"))
    return df


def write_prediction_files(scores: DataFrame, root: str, date_col: str = "snapshot_date") -> None:
    """Write scores as headerless TSV prediction files, one folder per day.

    Only the days present in ``scores`` are replaced (dynamic partition overwrite), so
    rerunning one date leaves every other date's files untouched.  Rows with a NULL
    predicted class are not written; white space inside values is written as it is.
    """
    out = scores.where(F.col("predicted_class").isNotNull()).select(date_col, *PREDICTION_COLUMNS)
    # No shuffle by day: each task writes its own rows of every day it holds, so a large
    # day is spread over all tasks instead of landing in one.
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("sep", "\t")
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .partitionBy(date_col)
        .csv(root)
    )
