"""Descriptive queries over a data folder, with their reference SQL.

Every function takes ``(spark, data_dir)``, reads ``basket_lines`` from the
folder with the fixed schema and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketworth.operators import descriptive as d
from basketworth.plans.reference_sql import VALID_LINES_CTE, elapsed_days_sql
from basketworth.session import configure
from basketworth.sources.lines import line_dedup as _line_dedup
from basketworth.sources.lines import read_basket_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_basket_lines(spark, data_dir)


def basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total value and time of each basket."""
    return d.basket_totals(_lines(spark, data_dir)).select(
        "household_key", "basket_id", "total_sales_basket", "timestamp")


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-household span, basket count and basket value."""
    return d.customer_summary(_lines(spark, data_dir))


def population_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population averages feeding the formula CLVs."""
    return d.population_summary(_lines(spark, data_dir))


def overall_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formula CLVs for the whole customer base."""
    return d.overall_clv(_lines(spark, data_dir))


def assign_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines tagged with the household's acquisition month."""
    return d.assign_cohort(_lines(spark, data_dir))


def cohort_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer summary keyed by cohort and household."""
    return d.cohort_customer_summary(_lines(spark, data_dir))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size and averages per acquisition month."""
    return d.cohort_summary(_lines(spark, data_dir))


def cohort_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both formula CLVs per acquisition cohort."""
    return d.cohort_clv(_lines(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per calendar month, gaps filled with zero."""
    return d.monthly_sales(_lines(spark, data_dir))


def total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals of the line table."""
    return d.total_sales(_lines(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line rows with re-sent copies collapsed, first arrival kept."""
    return _line_dedup(_lines(spark, data_dir))


def approx_monthly_active_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buying households per month."""
    return d.approx_monthly_active_households(_lines(spark, data_dir))


def approx_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate households acquired per month."""
    return d.approx_cohort_sizes(_lines(spark, data_dir))



def cohort_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each acquisition cohort buying again N months after joining."""
    return d.cohort_retention_curve(_lines(spark, data_dir))

_BASKETS_CTE = f"""{VALID_LINES_CTE},
baskets AS (
    SELECT household_key, basket_id, SUM(sales_value) AS total_sales_basket,
           MAX("timestamp") AS "timestamp", MIN("timestamp") AS first_line_ts, COUNT(*) AS lines
    FROM valid GROUP BY household_key, basket_id
),
customers AS (
    SELECT household_key,
           {elapsed_days_sql('MIN("timestamp")', 'MAX("timestamp")')} AS time_days,
           COUNT(*) AS frequency, SUM(total_sales_basket) AS total_sales,
           SUM(total_sales_basket) / COUNT(*) AS avg_sales,
           strftime(MIN(first_line_ts), '%Y-%m') AS start_month
    FROM baskets GROUP BY household_key
)"""

BASKET_TOTALS_SQL = f"""WITH {_BASKETS_CTE}
SELECT household_key, basket_id, total_sales_basket, "timestamp" FROM baskets"""

CUSTOMER_SUMMARY_SQL = f"""WITH {_BASKETS_CTE}
SELECT household_key, time_days, frequency, total_sales, avg_sales FROM customers"""

COHORT_CUSTOMER_SUMMARY_SQL = f"""WITH {_BASKETS_CTE}
SELECT start_month, household_key, time_days, frequency, total_sales, avg_sales FROM customers"""

_POPULATION_COLUMNS = """AVG(avg_sales) AS average_sales, AVG(frequency) AS average_purchase_freq,
       1.0 - CAST(SUM(CASE WHEN frequency > 5 THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS churn_rate,
       MAX(time_days) AS max_days"""

POPULATION_SUMMARY_SQL = f"""WITH {_BASKETS_CTE}
SELECT COUNT(*) AS households, {_POPULATION_COLUMNS} FROM customers"""

COHORT_SUMMARY_SQL = f"""WITH {_BASKETS_CTE}
SELECT start_month, COUNT(*) AS cohort_size, {_POPULATION_COLUMNS}
FROM customers GROUP BY start_month"""

_CLV_COLUMNS = """average_sales * average_purchase_freq / (churn_rate + 0.001) * 0.15 AS clv_churn_method,
       CASE WHEN max_days <> 0
            THEN average_sales * average_purchase_freq * 5 / (max_days / 365.0) * 0.15 END
         AS clv_lifetime_method"""

OVERALL_CLV_SQL = f"""WITH {_BASKETS_CTE},
pop AS (SELECT COUNT(*) AS households, {_POPULATION_COLUMNS} FROM customers)
SELECT households, average_sales, average_purchase_freq, churn_rate, max_days, {_CLV_COLUMNS} FROM pop"""

COHORT_CLV_SQL = f"""WITH {_BASKETS_CTE},
pop AS (SELECT start_month, COUNT(*) AS cohort_size, {_POPULATION_COLUMNS}
        FROM customers GROUP BY start_month)
SELECT start_month, cohort_size, average_sales, average_purchase_freq, churn_rate, max_days,
       {_CLV_COLUMNS}
FROM pop"""

ASSIGN_COHORT_SQL = f"""WITH {VALID_LINES_CTE},
firsts AS (SELECT household_key, strftime(MIN("timestamp"), '%Y-%m') AS start_month
           FROM valid GROUP BY household_key)
SELECT v.household_key, v.basket_id, v."timestamp", v.sales_value, v.commodity_desc, f.start_month
FROM valid v JOIN firsts f USING (household_key)"""

MONTHLY_SALES_SQL = f"""WITH {VALID_LINES_CTE},
monthly AS (SELECT last_day(CAST("timestamp" AS DATE)) AS period_end, SUM(sales_value) AS sales_value
            FROM valid GROUP BY 1),
bounds AS (SELECT date_trunc('month', MIN(period_end)) AS lo, date_trunc('month', MAX(period_end)) AS hi
           FROM monthly),
calendar AS (SELECT last_day(CAST(m AS DATE)) AS period_end
             FROM bounds, range(lo, hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m))
SELECT c.period_end, COALESCE(m.sales_value, 0.0) AS sales_value
FROM calendar c LEFT JOIN monthly m USING (period_end)"""

TOTAL_SALES_SQL = f"""WITH {VALID_LINES_CTE}
SELECT COUNT(*) AS lines, COUNT(DISTINCT basket_id) AS baskets,
       COUNT(DISTINCT household_key) AS households, SUM(sales_value) AS total_sales,
       MIN("timestamp") AS first_timestamp, MAX("timestamp") AS last_timestamp
FROM valid"""

LINE_DEDUP_SQL = """SELECT household_key, basket_id, "timestamp", sales_value, commodity_desc,
       product_id, quantity, store_id, MIN(loaded_at) AS loaded_at
FROM basket_lines
GROUP BY household_key, basket_id, "timestamp", sales_value, commodity_desc,
         product_id, quantity, store_id"""

COHORT_RETENTION_CURVE_SQL = f"""WITH {VALID_LINES_CTE},
months AS (SELECT DISTINCT household_key, CAST(date_trunc('month', "timestamp") AS DATE) AS month FROM valid),
firsts AS (SELECT household_key, MIN(month) AS start FROM months GROUP BY household_key),
active AS (SELECT f.start, date_diff('month', f.start, m.month) AS months_since,
                  COUNT(*) AS active_households
           FROM months m JOIN firsts f USING (household_key) GROUP BY 1, 2),
sizes AS (SELECT start, active_households AS cohort_size FROM active WHERE months_since = 0),
curve AS (SELECT s.start, s.cohort_size,
                 UNNEST(generate_series(0, date_diff('month', s.start, l.last_month))) AS months_since
          FROM sizes s, (SELECT MAX(month) AS last_month FROM months) l)
SELECT strftime(c.start, '%Y-%m') AS start_month, CAST(c.months_since AS INTEGER) AS months_since,
       c.cohort_size, COALESCE(a.active_households, 0) AS active_households,
       COALESCE(a.active_households, 0) / c.cohort_size AS retention_rate
FROM curve c LEFT JOIN active a ON a.start = c.start AND a.months_since = c.months_since"""
