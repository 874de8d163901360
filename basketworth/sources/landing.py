"""Raw store export files: typing, validation, quarantine and idempotent ingest.

Landing rows arrive as text.  Parsing never fails the job: every field that
does not match its strict format becomes NULL, and ``reject_reason`` names
the first required field (household_key, basket_id, timestamp, sales_value)
that is NULL after parsing.

Formats accepted (after trimming surrounding white space):

* ids: an optionally signed digit string (anything else, including empty and
  the word NULL, is NULL);
* timestamp: ``yyyy-MM-dd HH:mm:ss`` with a space or ``T`` separator and 1-6
  optional fractional digits, naming a real calendar time;
* amount: optional minus, digits, optional point with 1-4 digits, typed as
  DECIMAL(18,4); thousands separators, NaN and spreadsheet errors are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketworth.sources.lines import table_path

LANDING_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("household_key", T.StringType()),
    T.StructField("basket_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("sales_value", T.StringType()),
    T.StructField("commodity_desc", T.StringType()),
    T.StructField("product_id", T.StringType()),
])

PARSED_COLUMNS = ["source_file", "line_no", "household_key", "basket_id", "timestamp", "sales_value",
                  "commodity_desc", "product_id"]
REQUIRED = ["household_key", "basket_id", "timestamp", "sales_value"]

_ID_PATTERN = r"^[+-]?[0-9]+\z"
_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
_AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,4})?\z"


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``landing_lines`` table of a data folder, all text, fixed schema."""
    return spark.read.schema(LANDING_SCHEMA).parquet(table_path(data_dir, "landing_lines"))


def _trimmed(text: Column) -> Column:
    """Without blanks, tabs and line ends around it."""
    return F.btrim(text, F.lit(" \t\n\r\f\v"))


def parse_id(text: Column) -> Column:
    t = _trimmed(text)
    return F.when(t.rlike(_ID_PATTERN), t.try_cast("bigint"))


def parse_timestamp(text: Column) -> Column:
    t = _trimmed(text)
    return F.when(t.rlike(_TS_PATTERN), t.try_cast("timestamp_ntz"))


def parse_amount(text: Column) -> Column:
    t = _trimmed(text)
    return F.when(t.rlike(_AMOUNT_PATTERN), t.try_cast("decimal(18,4)"))


def parse_landing(raw: DataFrame) -> DataFrame:
    """Type every landing row (repeats kept) and name the first unusable required field."""
    parsed = raw.select(
        "source_file", "line_no",
        parse_id(F.col("household_key")).alias("household_key"),
        parse_id(F.col("basket_id")).alias("basket_id"),
        parse_timestamp(F.col("timestamp")).alias("timestamp"),
        parse_amount(F.col("sales_value")).alias("sales_value"),
        "commodity_desc",
        parse_id(F.col("product_id")).alias("product_id"),
    )
    reason = F.lit(None).cast("string")
    for name in reversed(REQUIRED):
        reason = F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    return parsed.withColumn("reject_reason", reason)


def delivery_month() -> Column:
    """Year and month in the folder names of a delivered file (``.../2024/03/...``), else ``undated``."""
    found = F.regexp_extract("source_file", r"(?:^|/)([0-9]{4}/[0-9]{2})/", 1)
    return F.coalesce(F.replace(F.nullif(found, F.lit("")), F.lit("/"), F.lit("-")), F.lit("undated"))


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Rejected rows and distinct files per reason (repeated rows each counted)."""
    return (parsed.where(F.col("reject_reason").isNotNull())
            .groupBy("reject_reason")
            .agg(F.count(F.lit(1)).alias("rejected_rows"),
                 F.count_distinct("source_file").alias("files")))


def clean_rows(parsed: DataFrame) -> DataFrame:
    """Usable parsed rows, re-delivered copies counted once."""
    return parsed.where(F.col("reject_reason").isNull()).select(*PARSED_COLUMNS).distinct()


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that cannot be used, raw text kept, with their reason."""
    reason = F.lit(None).cast("string")
    checks = {"household_key": parse_id(F.col("household_key")),
              "basket_id": parse_id(F.col("basket_id")),
              "timestamp": parse_timestamp(F.col("timestamp")),
              "sales_value": parse_amount(F.col("sales_value"))}
    for name in reversed(REQUIRED):
        reason = F.when(checks[name].isNull(), F.lit(name)).otherwise(reason)
    return (raw.select(*LANDING_SCHEMA.fieldNames()).withColumn("reject_reason", reason)
            .where(F.col("reject_reason").isNotNull()).distinct())
