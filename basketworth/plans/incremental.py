"""Streaming queries over a data folder.

The line table of a data folder is treated as the arriving feed: the queries
read its file, or all files of its folder, as a file stream.  State and progress live under the session's output
root, so a rerun over the same file continues from what is already committed; a replaced file starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketworth.models.store import input_fingerprint
from basketworth.plans.outputs import file_system
from basketworth.plans.reference_sql import VALID_LINES_CTE
from basketworth.session import _join, configure, output_root
from basketworth.sources.lines import table_path
from basketworth.streaming import queries as sq


def _feed(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Folder and file names of the stream: those inside the line table, or the table's single file."""
    path = table_path(data_dir, "basket_lines")
    fs, table = file_system(spark, path)
    return (path, "*") if fs.getFileStatus(table).isDirectory() else (data_dir, table.getName())


def _work_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    return _join(_join(output_root(spark), name), input_fingerprint(spark, table_path(data_dir, "basket_lines")))


def streaming_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    source_dir, names = _feed(spark, data_dir)
    return sq.run_customer_summary(spark, source_dir, _work_dir(spark, "streaming_customer_summary", data_dir), names)


def streaming_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    source_dir, names = _feed(spark, data_dir)
    return sq.run_monthly_sales(spark, source_dir, _work_dir(spark, "streaming_monthly_sales", data_dir), names)


def streaming_rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    source_dir, names = _feed(spark, data_dir)
    return sq.run_rfm_summary(spark, source_dir, _work_dir(spark, "streaming_rfm_summary", data_dir), names)


def silent_household_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households silent for longer than ever before, kept current as lines arrive."""
    configure(spark)
    source_dir, names = _feed(spark, data_dir)
    return sq.run_silent_household_alerts(spark, source_dir, _work_dir(spark, "silent_household_alerts", data_dir), names)


STREAMING_MONTHLY_SALES_SQL = f"""WITH {VALID_LINES_CTE}
SELECT last_day(CAST("timestamp" AS DATE)) AS period_end, SUM(sales_value) AS sales_value
FROM valid GROUP BY 1"""

SILENT_HOUSEHOLD_ALERTS_SQL = f"""WITH {VALID_LINES_CTE},
dates AS (SELECT DISTINCT household_key, CAST("timestamp" AS DATE) AS day FROM valid),
gaps AS (SELECT *, day - LAG(day) OVER (PARTITION BY household_key ORDER BY day) AS gap FROM dates),
households AS (SELECT household_key, MAX(day) AS last_purchase_date, MAX(gap) AS longest_gap FROM gaps GROUP BY 1)
SELECT household_key, last_purchase_date, longest_gap, last_purchase_date + CAST(longest_gap + 1 AS INTEGER) AS overdue_since
FROM households WHERE last_purchase_date + CAST(longest_gap + 1 AS INTEGER) <= (SELECT MAX(day) FROM dates)"""
