"""Feature matrices at rest: Parquet, whole or partitioned by delivery day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTITION_COLUMN = "snapshot_date"


def write_feature_matrix(df: DataFrame, path: str, files: int = 20) -> None:
    """Replace ``path`` with the matrix written as ``files`` Parquet files.

    ``files`` is the write parallelism too: raise it for large matrices so that each file
    (and task) stays a few hundred megabytes.
    """
    df.repartition(files).write.mode("overwrite").parquet(path)


def read_feature_matrix(spark: SparkSession, root: str, date: str | None = None, schema: StructType | None = None) -> DataFrame:
    """Read a matrix with its stored schema; with ``date`` only that day's partition.

    ``basePath`` keeps the partition column when a day is read, and the filter on it is
    resolved by partition pruning, so other days' files are never opened.  Pass ``schema``
    to read a matrix that may hold no rows yet (nothing to infer the schema from).
    """
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(root)
    if date is not None:
        df = df.where(F.col(PARTITION_COLUMN) == F.lit(date).cast("date"))
    return df
