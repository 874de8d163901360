"""Acquisition payback, net customer value and category affinity over a data folder, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketworth.operators import economics
from basketworth.plans import probabilistic
from basketworth.plans.outputs import publish, read_current
from basketworth.plans.reference_sql import VALID_LINES_CTE
from basketworth.session import _join, configure, output_root
from basketworth.sources.acquisition import read_acquisition_costs
from basketworth.sources.catalog import read_products
from basketworth.sources.lines import read_basket_lines


def cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon each acquisition cohort earns back what its households cost to win, per channel."""
    configure(spark)
    return economics.cohort_payback(read_basket_lines(spark, data_dir), read_acquisition_costs(spark, data_dir))


def customer_net_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each household is worth net of its acquisition cost; also writes the totals of each channel."""
    configure(spark)
    out_dir = _join(output_root(spark), "customer_net_value")
    households = economics.customer_net_value(read_basket_lines(spark, data_dir), read_acquisition_costs(spark, data_dir),
                                              probabilistic.predicted_profit(spark, data_dir))
    publish(households, _join(out_dir, "households"))
    written = read_current(spark, _join(out_dir, "households"))
    publish(economics.channel_net_value(written), _join(out_dir, "channels"))
    return written


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories sell together in one basket more than chance."""
    configure(spark)
    return economics.category_affinity(read_basket_lines(spark, data_dir), read_products(spark, data_dir))


_CHANNEL = r"upper(trim(regexp_replace(nfc_normalize(channel), '\s+', ' ', 'g')))"

COHORT_PAYBACK_SQL = f"""WITH {VALID_LINES_CTE},
members AS (SELECT v.household_key, {_CHANNEL} AS channel, acquisition_cost, date_trunc('month', MIN("timestamp")) AS start
            FROM valid v JOIN acquisition_costs c USING (household_key)
            WHERE acquisition_cost IS NOT NULL AND NOT isnan(acquisition_cost) GROUP BY ALL),
cohorts AS (SELECT channel, start, COUNT(*) AS households, SUM(acquisition_cost) AS acquisition_cost FROM members GROUP BY ALL),
calendar AS (SELECT UNNEST(generate_series(date_trunc('month', MIN("timestamp")), date_trunc('month', MAX("timestamp")), INTERVAL 1 MONTH)) AS month
             FROM valid),
sales AS (SELECT channel, start, date_trunc('month', "timestamp") AS month, SUM(sales_value) AS amount
          FROM valid JOIN members USING (household_key) GROUP BY ALL),
profits AS (SELECT c.*, m.month, 0.15 * SUM(COALESCE(amount, 0)) OVER (PARTITION BY c.channel, c.start ORDER BY m.month) AS cumulative_profit
            FROM cohorts c JOIN calendar m ON m.month >= c.start
                 LEFT JOIN sales s ON s.channel IS NOT DISTINCT FROM c.channel AND s.start = c.start AND s.month = m.month)
SELECT channel, strftime(start, '%Y-%m') AS start_month, date_diff('month', start, month) AS month_number, households,
       acquisition_cost, cumulative_profit, acquisition_cost - cumulative_profit < 0.0001 AS paid_back
FROM profits"""

CUSTOMER_NET_VALUE_SQL = f"""WITH {VALID_LINES_CTE},
sales AS (SELECT household_key, SUM(sales_value) AS total_sales FROM valid GROUP BY 1),
predicted AS ({probabilistic.PREDICTED_PROFIT_SQL}),
costs AS (SELECT household_key, {_CHANNEL} AS channel, CASE WHEN NOT isnan(acquisition_cost) THEN acquisition_cost END AS cost
          FROM acquisition_costs),
households AS (SELECT household_key, channel, COALESCE(total_sales, 0) AS total_sales,
                      COALESCE(predicted_profit_3mo, 0) AS predicted_profit_3mo, cost
               FROM sales FULL JOIN costs USING (household_key) LEFT JOIN predicted USING (household_key))
SELECT household_key, channel, total_sales, total_sales * 0.15 AS historic_profit, predicted_profit_3mo,
       cost AS acquisition_cost, total_sales * 0.15 + predicted_profit_3mo - cost AS net_value
FROM households"""

CATEGORY_AFFINITY_SQL = f"""WITH {VALID_LINES_CTE},
held AS (SELECT DISTINCT (household_key, basket_id) AS basket, p.commodity_desc AS category
         FROM valid v JOIN products p USING (product_id) WHERE p.commodity_desc IS NOT NULL),
singles AS (SELECT category, COUNT(*) AS baskets FROM held GROUP BY 1),
pairs AS (SELECT a.category AS category_a, b.category AS category_b, COUNT(*) AS baskets_both
          FROM held a JOIN held b ON a.basket = b.basket AND a.category < b.category GROUP BY ALL)
SELECT category_a, category_b, a.baskets AS baskets_a, b.baskets AS baskets_b, baskets_both,
       baskets_both * (SELECT COUNT(DISTINCT basket) FROM held) / (a.baskets::DOUBLE * b.baskets) AS lift
FROM pairs JOIN singles a ON a.category = category_a JOIN singles b ON b.category = category_b"""
