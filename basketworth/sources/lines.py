"""Line-item input: fixed schema, validity rule and de-duplication.

The line table arrives dirty: exact duplicate rows, re-sent copies that differ
only in ``loaded_at``, NULL keys and times, and NaN amounts.  Two rules apply
everywhere downstream:

* a *valid* line has a household, a time and a real (non-NULL, non-NaN)
  amount;
* rows equal in every column except ``loaded_at`` are one line.

De-duplication is a shuffle over the identity columns.  ``valid_lines`` can
cluster that shuffle on a prefix of the identity (for example household and
basket): a hash partitioning on a subset of the grouping keys satisfies the
de-duplication and every later aggregation keyed by a superset of that
prefix, so the whole chain runs on one exchange.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketworth.session import dealt, start_shuffles_finely

LINE_SCHEMA = T.StructType([
    T.StructField("household_key", T.LongType()),
    T.StructField("basket_id", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("sales_value", T.DoubleType()),
    T.StructField("commodity_desc", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]
IDENTITY_COLUMNS = [c for c in LINE_COLUMNS if c != "loaded_at"]
# Equal lines are brought together by these; amounts are left out, since 0.0 equals -0.0.
LINE_KEYS = [c for c in IDENTITY_COLUMNS if c != "sales_value"]
CORE_COLUMNS = ["household_key", "basket_id", "timestamp", "sales_value", "commodity_desc"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) in ``data_dir``."""
    if "://" in data_dir:
        return data_dir.rstrip("/") + f"/{name}.parquet"
    return os.path.join(data_dir, f"{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read line items with the fixed schema (no inference, no schema drift)."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``basket_lines`` table of a data folder."""
    start_shuffles_finely(spark)
    return read_lines(spark, table_path(data_dir, "basket_lines"))


def is_valid_line(df: DataFrame | None = None) -> Column:
    """Predicate: household, time and a real amount are present."""
    sv = F.col("sales_value")
    return (F.col("household_key").isNotNull() & F.col("timestamp").isNotNull()
            & sv.isNotNull() & ~F.isnan(sv))


def valid_rows(lines: DataFrame) -> DataFrame:
    """Valid rows, duplicates kept: enough for min, max and distinct counts."""
    return lines.where(is_valid_line())


def valid_lines(lines: DataFrame, cluster_by: tuple[str, ...] | None = None) -> DataFrame:
    """Valid lines with re-sent and duplicate rows collapsed to one.

    Returns the identity columns (no ``loaded_at``).  ``cluster_by`` names a
    subset of the identity columns to hash-partition on before the
    de-duplication, so that later aggregations keyed by a superset of it
    reuse the same exchange.
    """
    return dealt(valid_rows(lines).select(*IDENTITY_COLUMNS), *(cluster_by or LINE_KEYS)).distinct()


def line_dedup(lines: DataFrame) -> DataFrame:
    """Collapse rows equal in every column but ``loaded_at``, keeping the first arrival.

    NULLs group with NULLs and NaN with NaN (Spark's grouping semantics);
    nothing is filtered.  Idempotent.  Lines are dealt out before they are
    grouped: few are repeated, so grouping them where they are read would only
    fill the memory of those tasks.
    """
    return (dealt(lines, *LINE_KEYS).groupBy(*IDENTITY_COLUMNS)
            .agg(F.min("loaded_at").alias("loaded_at"))
            .select(*LINE_COLUMNS))
