"""Table profile: one row per column with type, counts and extreme values.

One aggregate computes every column's non-null count, minimum and maximum
(partial aggregation, one pass); the per-column rows are then an unpivot of
that single row.  Extremes are compared by the column's own type (strings by
code point, NaN above every number) and rendered as text: numbers in plain
decimal form, timestamps as ``yyyy-MM-dd HH:mm:ss`` with a fraction only
when it is not zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        as_decimal = col.try_cast("decimal(38,12)").cast("string")
        trimmed = F.regexp_replace(F.regexp_replace(as_decimal, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
        return (F.when(F.isnan(col), F.lit("NaN"))
                .when(col == F.lit(float("inf")), F.lit("Infinity"))
                .when(col == F.lit(float("-inf")), F.lit("-Infinity"))
                .otherwise(F.coalesce(trimmed, col.cast("string"))))
    if isinstance(dtype, T.DecimalType):
        return F.regexp_replace(F.regexp_replace(col.cast("string"), r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return col.cast("string")


def table_profile(df: DataFrame) -> DataFrame:
    """column_name, data_type, rows, non_null, min_value, max_value per input column."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"_n{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("rows"),
            F.col(f"_n{i}").alias("non_null"),
            _plain_text(F.col(f"_lo{i}"), f.dataType).alias("min_value"),
            _plain_text(F.col(f"_hi{i}"), f.dataType).alias("max_value"),
        ))
    return one.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
