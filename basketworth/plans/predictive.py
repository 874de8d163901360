"""Feature, split, metric and business-value queries over a data folder.

The insight queries accept any scored household table; the registered
variants score households by their history spend (``sales_value_sum``), a
fixed, model-free score that makes their results exactly checkable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworth.models import metrics
from basketworth.operators import features as fe
from basketworth.operators import insights
from basketworth.operators import splits
from basketworth.plans.reference_sql import VALID_LINES_CTE, elapsed_days_sql
from basketworth.session import configure
from basketworth.sources.lines import read_basket_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_basket_lines(spark, data_dir)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.feature_table(_lines(spark, data_dir))


def _history_spend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).select("household_key", F.col("sales_value_sum").alias("score"))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.temporal_split(_lines(spark, data_dir))


def holdout_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.holdout_targets(_lines(spark, data_dir))


def recency_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.recency_feature(_lines(spark, data_dir))


def frequency_monetary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.frequency_monetary_features(_lines(spark, data_dir))


def transactions_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.transactions_last_month(_lines(spark, data_dir))


def transactions_last_2weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.transactions_last_2weeks(_lines(spark, data_dir))


def sales_last_2weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.sales_last_2weeks(_lines(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir)


def holdout_only_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.holdout_only_customers(_lines(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.train_test_split(_features(spark, data_dir)).select("household_key", "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.train_test_split(_features(spark, data_dir), stratify="sales_90_flag").select(
        "household_key", "sales_90_flag", "split")


def total_predicted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.total_predicted_revenue(_history_spend_scores(spark, data_dir))


def revenue_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.revenue_uplift(_history_spend_scores(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_customers(_history_spend_scores(spark, data_dir))


def top_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return insights.top_customer_lines(lines, insights.top_customers(
        fe.feature_table(lines).select("household_key", F.col("sales_value_sum").alias("score"))))


def top_commodities_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    top = insights.top_customers(
        fe.feature_table(lines).select("household_key", F.col("sales_value_sum").alias("score")))
    return insights.top_commodities_by_count(lines, top)


def top_commodities_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    top = insights.top_customers(
        fe.feature_table(lines).select("household_key", F.col("sales_value_sum").alias("score")))
    return insights.top_commodities_by_sales(lines, top)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the history-spend score against holdout spend, all feature rows."""
    return metrics.regression_metrics(_features(spark, data_dir), "sales_90_value", "sales_value_sum")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of s = recent transactions / (1 + recent transactions) against the holdout flag."""
    scored = _features(spark, data_dir).withColumn(
        "score", F.col("transactions_last_month") / (F.lit(1.0) + F.col("transactions_last_month")))
    return metrics.classification_metrics(scored, "sales_90_flag", "score")


_FEATURES_CTE = f"""{VALID_LINES_CTE},
cut AS (SELECT MAX("timestamp") - INTERVAL 90 DAY AS cutoff FROM valid),
inl AS (SELECT v.* FROM valid v, cut WHERE v."timestamp" < cut.cutoff),
outl AS (SELECT v.* FROM valid v, cut WHERE v."timestamp" >= cut.cutoff
         AND v.household_key IN (SELECT household_key FROM inl)),
last_in AS (SELECT MAX("timestamp") AS g FROM inl),
rec AS (SELECT household_key, -{elapsed_days_sql('MAX("timestamp")', 'MAX(g)')} AS recency
        FROM inl, last_in GROUP BY household_key),
fm AS (SELECT household_key, COUNT(*) AS frequency, SUM(sales_value) AS sales_value_sum,
              SUM(sales_value) / COUNT(*) AS sales_value_mean FROM inl GROUP BY 1),
t28 AS (SELECT household_key, COUNT(DISTINCT "timestamp") AS transactions_last_month
        FROM inl, cut WHERE "timestamp" >= cut.cutoff - INTERVAL 28 DAY GROUP BY 1),
t14 AS (SELECT household_key, COUNT(DISTINCT "timestamp") AS transactions_last_2weeks
        FROM inl, cut WHERE "timestamp" >= cut.cutoff - INTERVAL 14 DAY GROUP BY 1),
s14 AS (SELECT household_key, SUM(sales_value) AS sales_value_last_2weeks
        FROM (SELECT DISTINCT household_key, "timestamp", sales_value FROM inl, cut
              WHERE "timestamp" >= cut.cutoff - INTERVAL 14 DAY) GROUP BY 1),
tg AS (SELECT household_key, SUM(sales_value) AS sales_90_value, 1 AS sales_90_flag FROM outl GROUP BY 1),
features AS (
    SELECT fm.household_key, rec.recency, fm.frequency, fm.sales_value_sum, fm.sales_value_mean,
           COALESCE(t28.transactions_last_month, 0) AS transactions_last_month,
           COALESCE(t14.transactions_last_2weeks, 0) AS transactions_last_2weeks,
           COALESCE(s14.sales_value_last_2weeks, 0.0) AS sales_value_last_2weeks,
           COALESCE(tg.sales_90_value, 0.0) AS sales_90_value,
           CAST(COALESCE(tg.sales_90_flag, 0) AS INTEGER) AS sales_90_flag
    FROM fm JOIN rec USING (household_key) LEFT JOIN t28 USING (household_key)
         LEFT JOIN t14 USING (household_key) LEFT JOIN s14 USING (household_key)
         LEFT JOIN tg USING (household_key)
),
top AS (SELECT household_key, sales_value_sum AS score FROM features
        ORDER BY score DESC, household_key ASC LIMIT 20)"""

TEMPORAL_SPLIT_SQL = f"""WITH {_FEATURES_CTE}
SELECT household_key, basket_id, "timestamp", sales_value, commodity_desc, 'in' AS period FROM inl
UNION ALL
SELECT household_key, basket_id, "timestamp", sales_value, commodity_desc, 'out' AS period FROM outl"""

HOLDOUT_TARGETS_SQL = f"WITH {_FEATURES_CTE} SELECT household_key, sales_90_value, sales_90_flag FROM tg"
RECENCY_FEATURE_SQL = f"WITH {_FEATURES_CTE} SELECT household_key, recency FROM rec"
FREQUENCY_MONETARY_FEATURES_SQL = f"""WITH {_FEATURES_CTE}
SELECT household_key, frequency, sales_value_sum, sales_value_mean FROM fm"""
TRANSACTIONS_LAST_MONTH_SQL = f"WITH {_FEATURES_CTE} SELECT * FROM t28"
TRANSACTIONS_LAST_2WEEKS_SQL = f"WITH {_FEATURES_CTE} SELECT * FROM t14"
SALES_LAST_2WEEKS_SQL = f"WITH {_FEATURES_CTE} SELECT * FROM s14"
FEATURE_TABLE_SQL = f"WITH {_FEATURES_CTE} SELECT * FROM features"

HOLDOUT_ONLY_CUSTOMERS_SQL = f"""WITH {_FEATURES_CTE}
SELECT household_key, COUNT(*) AS lines, SUM(sales_value) AS sales_value, MIN("timestamp") AS first_timestamp
FROM valid GROUP BY household_key
HAVING MIN("timestamp") >= (SELECT cutoff FROM cut)"""

TOTAL_PREDICTED_REVENUE_SQL = f"""WITH {_FEATURES_CTE}
SELECT COUNT(*) AS households, SUM(sales_value_sum) AS total_predicted_revenue FROM features"""

REVENUE_UPLIFT_SQL = f"""WITH {_FEATURES_CTE}
SELECT SUM(sales_value_sum) AS total_predicted_revenue,
       SUM(sales_value_sum) * 0.10 * 4 AS revenue_uplift FROM features"""

TOP_CUSTOMERS_SQL = f"""WITH {_FEATURES_CTE}
SELECT household_key, score, row_number() OVER (ORDER BY score DESC, household_key) AS rank FROM top"""

TOP_CUSTOMER_LINES_SQL = f"""WITH {_FEATURES_CTE}
SELECT household_key, basket_id, "timestamp", sales_value, commodity_desc
FROM valid WHERE household_key IN (SELECT household_key FROM top)"""

_TOP_CATEGORY_LINES = """(SELECT upper(trim(regexp_replace(nfc_normalize(commodity_desc), '\\s+', ' ', 'g')))
                            AS commodity_desc, sales_value
                      FROM valid WHERE household_key IN (SELECT household_key FROM top)
                        AND commodity_desc IS NOT NULL)"""

TOP_COMMODITIES_BY_COUNT_SQL = f"""WITH {_FEATURES_CTE}
SELECT commodity_desc, COUNT(*) AS line_count,
       row_number() OVER (ORDER BY COUNT(*) DESC, commodity_desc) AS rank
FROM {_TOP_CATEGORY_LINES} GROUP BY commodity_desc"""

TOP_COMMODITIES_BY_SALES_SQL = f"""WITH {_FEATURES_CTE}
SELECT commodity_desc, SUM(sales_value) AS sales_value,
       row_number() OVER (ORDER BY SUM(sales_value) DESC, commodity_desc) AS rank
FROM {_TOP_CATEGORY_LINES} GROUP BY commodity_desc"""

REGRESSION_METRICS_SQL = f"""WITH {_FEATURES_CTE}
SELECT AVG(abs(sales_90_value - sales_value_sum)) AS mae,
       AVG((sales_90_value - sales_value_sum) ^ 2) AS mse,
       sqrt(AVG((sales_90_value - sales_value_sum) ^ 2)) AS rmse,
       CASE WHEN var_pop(sales_90_value) > 0 THEN
         1 - SUM((sales_90_value - sales_value_sum) ^ 2) / (var_pop(sales_90_value) * COUNT(*)) END AS r2,
       sqrt(AVG((ln(1 + greatest(sales_value_sum, 0)) - ln(1 + greatest(sales_90_value, 0))) ^ 2)) AS rmsle,
       AVG(CASE WHEN sales_90_value <> 0 THEN abs(sales_90_value - sales_value_sum) / abs(sales_90_value) END)
         AS mape
FROM features"""

CLASSIFICATION_METRICS_SQL = f"""WITH {_FEATURES_CTE},
scored AS (SELECT sales_90_flag AS y,
                  transactions_last_month / (1.0 + transactions_last_month) AS s FROM features),
cm AS (SELECT CAST(SUM(CASE WHEN y = 1 AND s >= 0.5 THEN 1 ELSE 0 END) AS DOUBLE) AS tp,
              CAST(SUM(CASE WHEN y <> 1 AND s >= 0.5 THEN 1 ELSE 0 END) AS DOUBLE) AS fp,
              CAST(SUM(CASE WHEN y = 1 AND s < 0.5 THEN 1 ELSE 0 END) AS DOUBLE) AS fn,
              CAST(SUM(CASE WHEN y <> 1 AND s < 0.5 THEN 1 ELSE 0 END) AS DOUBLE) AS tn FROM scored),
pairs AS (SELECT AVG(CASE WHEN p.s > q.s THEN 1.0 WHEN p.s = q.s THEN 0.5 ELSE 0.0 END) AS auc
          FROM scored p, scored q WHERE p.y = 1 AND q.y = 0),
m AS (SELECT tp, fp, fn, tn, tp + fp + fn + tn AS n,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS prec FROM cm),
k AS (SELECT *, (tp + tn) / n AS acc, ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)) / (n * n) AS pe FROM m)
SELECT acc AS accuracy, (SELECT auc FROM pairs) AS auc, recall, prec AS precision,
       CASE WHEN prec + recall > 0 THEN 2 * prec * recall / (prec + recall) ELSE 0 END AS f1,
       CASE WHEN pe <> 1 THEN (acc - pe) / (1 - pe) ELSE 0 END AS kappa,
       CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
            THEN (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0 END AS mcc
FROM k"""
