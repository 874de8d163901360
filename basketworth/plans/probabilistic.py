"""Probabilistic CLV queries over a data folder, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworth.models import bgnbd, gamma_gamma
from basketworth.operators import rfm as rfm_ops
from basketworth.operators import value
from basketworth.plans.reference_sql import VALID_LINES_CTE
from basketworth.session import configure
from basketworth.sources.lines import read_basket_lines

RFM = rfm_ops.RFM_COLUMNS


def _rfm(spark: SparkSession, data_dir: str, keep_first_day: bool = False) -> DataFrame:
    configure(spark)
    return rfm_ops.rfm_summary(read_basket_lines(spark, data_dir), keep_first_day)


def _eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_ops.eligible_customers(_rfm(spark, data_dir))


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat frequency, recency, age and mean repeat spend per household."""
    return _rfm(spark, data_dir)


def eligible_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households with positive mean repeat spend."""
    return _eligible(spark, data_dir)


def nonpositive_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households with zero or negative mean repeat spend."""
    return rfm_ops.nonpositive_monetary(_rfm(spark, data_dir))


def frequency_recency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households per (frequency, recency) cell."""
    return rfm_ops.frequency_recency_counts(_rfm(spark, data_dir))


def probability_alive(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(alive) per household at the fixed purchase-model parameters."""
    return value.with_probability_alive(_rfm(spark, data_dir))


def probability_alive_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(alive) surface over frequency and recency at the oldest age."""
    return value.probability_alive_grid(_rfm(spark, data_dir))


def expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected repeat purchases in the next 90 days per household."""
    return value.with_expected_purchases(_rfm(spark, data_dir), t=90.0)


def expected_average_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected spend per future purchase for eligible households."""
    return value.with_expected_average_spend(_eligible(spark, data_dir))


def discounted_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounted three-month CLV for eligible households at fixed parameters."""
    return value.discounted_clv(_eligible(spark, data_dir))


def predicted_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month profit: discounted CLV times the margin."""
    return value.with_predicted_profit(value.discounted_clv(_eligible(spark, data_dir))).select(
        "household_key", "predicted_clv_3mo", "predicted_profit_3mo")


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible households banded by predicted three-month CLV and probability alive."""
    return value.value_segments(_eligible(spark, data_dir))

def cohort_predicted_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-based three-month value per acquisition cohort."""
    return value.cohort_predicted_clv(_rfm(spark, data_dir, keep_first_day=True))


def bgnbd_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised mean log-likelihood of the purchase model at fixed parameters."""
    return bgnbd.bgnbd_objective(_eligible(spark, data_dir), *value.FIXED_BGNBD, penalizer=0.15)


def gamma_gamma_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised mean log-likelihood of the spend model at fixed parameters."""
    return gamma_gamma.gamma_gamma_objective(_eligible(spark, data_dir), *value.FIXED_GAMMA_GAMMA,
                                             penalizer=0.1)


def bgnbd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted r, alpha (days), a, b with penalizer 0.15 on eligible households."""
    model = bgnbd.fit_bgnbd(_eligible(spark, data_dir).cache(), penalizer=0.15)
    return model.parameters_frame(spark)


def bgnbd_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, standard errors and 95% bounds of the fitted purchase model."""
    model = bgnbd.fit_bgnbd(_eligible(spark, data_dir).cache(), penalizer=0.15)
    return model.summary(spark)


def gamma_gamma_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted p, q, gamma with penalizer 0.1 on eligible households."""
    model = gamma_gamma.fit_gamma_gamma(_eligible(spark, data_dir), penalizer=0.1)
    return model.parameters_frame(spark)


_RFM_CTE = f"""{VALID_LINES_CTE},
daily AS (SELECT household_key, CAST("timestamp" AS DATE) AS day, SUM(sales_value) AS day_total
          FROM valid GROUP BY 1, 2),
last_date AS (SELECT MAX(day) AS last_day FROM daily),
hh AS (SELECT household_key, COUNT(*) AS days, MIN(day) AS first_day, MAX(day) AS latest_day,
              SUM(day_total) AS total, arg_min(day_total, day) AS first_total
       FROM daily GROUP BY 1),
rfm AS (SELECT household_key, CAST(days - 1 AS BIGINT) AS frequency,
               CAST(date_diff('day', first_day, latest_day) AS BIGINT) AS recency,
               CAST(date_diff('day', first_day, last_day) AS BIGINT) AS "T",
               CASE WHEN days > 1 THEN (total - first_total) / (days - 1) ELSE 0.0 END AS monetary_value,
               first_day
        FROM hh, last_date),
eligible AS (SELECT * FROM rfm WHERE monetary_value > 0)"""

_RFM_SELECT = 'household_key, frequency, recency, "T", monetary_value'

RFM_SUMMARY_SQL = f"WITH {_RFM_CTE} SELECT {_RFM_SELECT} FROM rfm"
ELIGIBLE_CUSTOMERS_SQL = f"WITH {_RFM_CTE} SELECT {_RFM_SELECT} FROM eligible"
NONPOSITIVE_MONETARY_SQL = f"WITH {_RFM_CTE} SELECT {_RFM_SELECT} FROM rfm WHERE monetary_value <= 0"
FREQUENCY_RECENCY_COUNTS_SQL = f"""WITH {_RFM_CTE}
SELECT frequency, recency, COUNT(*) AS households FROM rfm GROUP BY 1, 2"""

# P(alive) at r = 1.2, alpha = 290, a = 0.8, b = 2.4 for columns x, t_x, T.
_P_ALIVE = """CASE WHEN {x} = 0 THEN 1.0 ELSE 1.0 / (1.0 + 0.8 / (2.4 + {x} - 1)
              * exp((1.2 + {x}) * (ln(290.0 + {T}) - ln(290.0 + {tx})))) END"""

PROBABILITY_ALIVE_SQL = f"""WITH {_RFM_CTE}
SELECT {_RFM_SELECT}, {_P_ALIVE.format(x='frequency', T='"T"', tx='recency')} AS probability_alive
FROM rfm"""

PROBABILITY_ALIVE_GRID_SQL = f"""WITH {_RFM_CTE},
bounds AS (SELECT MAX(frequency) AS mx, MAX("T") AS mt FROM rfm),
grid AS (SELECT f.frequency, r.recency, mt FROM bounds,
         LATERAL (SELECT CAST(range AS BIGINT) AS frequency FROM range(0, mx + 1)) f,
         LATERAL (SELECT CAST(range AS BIGINT) AS recency FROM range(0, mt + 1)) r)
SELECT frequency, recency, {_P_ALIVE.format(x='frequency', T='mt', tx='recency')} AS probability_alive
FROM grid"""


def _expected_purchases_cte(t: int, name: str) -> str:
    """E[Y(t)] per RFM row by direct summation of 2F1(r+x, b+x; a+b+x-1; z) in log terms."""
    return f"""{name} AS (
    SELECT household_key,
           {_P_ALIVE.format(x='frequency', T='"T"', tx='recency')}
           * (0.8 + 2.4 + frequency - 1) / (0.8 - 1)
           * (1 - SUM(exp(lgamma(1.2 + frequency + j) - lgamma(1.2 + frequency)
                          + lgamma(2.4 + frequency + j) - lgamma(2.4 + frequency)
                          - lgamma(0.8 + 2.4 + frequency - 1 + j) + lgamma(0.8 + 2.4 + frequency - 1)
                          - lgamma(j + 1)
                          + j * ln({t} / (290.0 + "T" + {t}))
                          + (1.2 + frequency) * ln((290.0 + "T") / (290.0 + "T" + {t}))))) AS ey
    FROM rfm, (SELECT range AS j FROM range(0, 3000)) terms
    GROUP BY household_key, frequency, recency, "T"
)"""


EXPECTED_PURCHASES_SQL = f"""WITH {_RFM_CTE}, {_expected_purchases_cte(90, 'ey90')}
SELECT r.household_key, frequency, recency, "T", monetary_value, e.ey AS expected_purchases
FROM rfm r JOIN ey90 e USING (household_key)"""

# E[M] at p = 6.25, q = 3.74, gamma = 15.44.
_SPEND = "6.25 * (15.44 + frequency * monetary_value) / (6.25 * frequency + 3.74 - 1)"

EXPECTED_AVERAGE_SPEND_SQL = f"""WITH {_RFM_CTE}
SELECT {_RFM_SELECT}, {_SPEND} AS predicted_avg_sales FROM eligible"""

_CLV_CTE = f"""{_RFM_CTE}, {_expected_purchases_cte(30, 'ey30')}, {_expected_purchases_cte(60, 'ey60')},
{_expected_purchases_cte(90, 'ey90')},
clv AS (SELECT e.household_key, e.frequency, e.recency, e."T", e.monetary_value,
               {_SPEND} AS predicted_avg_sales,
               {_SPEND} * (a.ey / 1.01 + (b.ey - a.ey) / pow(1.01, 2) + (c.ey - b.ey) / pow(1.01, 3))
                 AS predicted_clv_3mo,
               e.first_day
        FROM eligible e JOIN ey30 a USING (household_key) JOIN ey60 b USING (household_key)
             JOIN ey90 c USING (household_key))"""

DISCOUNTED_CLV_SQL = f"""WITH {_CLV_CTE}
SELECT household_key, frequency, recency, "T", monetary_value, predicted_avg_sales, predicted_clv_3mo
FROM clv"""

PREDICTED_PROFIT_SQL = f"""WITH {_CLV_CTE}
SELECT household_key, predicted_clv_3mo, predicted_clv_3mo * 0.15 AS predicted_profit_3mo FROM clv"""

COHORT_PREDICTED_CLV_SQL = f"""WITH {_CLV_CTE}
SELECT strftime(r.first_day, '%Y-%m') AS start_month, COUNT(*) AS cohort_size,
       COUNT(c.predicted_clv_3mo) AS scored_households,
       COALESCE(SUM(c.predicted_clv_3mo), 0.0) AS total_clv_3mo,
       CASE WHEN COUNT(c.predicted_clv_3mo) > 0
            THEN COALESCE(SUM(c.predicted_clv_3mo), 0.0) / COUNT(c.predicted_clv_3mo) END AS mean_clv_3mo
FROM rfm r LEFT JOIN clv c USING (household_key)
GROUP BY 1"""

BGNBD_OBJECTIVE_SQL = f"""WITH {_RFM_CTE},
parts AS (SELECT frequency, recency, "T",
                 -(1.2 + frequency) * ln(290.0 + "T") AS la,
                 CASE WHEN frequency > 0 THEN ln(0.8) - ln(2.4 + frequency - 1)
                      - (1.2 + frequency) * ln(290.0 + recency) END AS lb
          FROM eligible),
ll AS (SELECT lgamma(1.2 + frequency) - lgamma(1.2) + 1.2 * ln(290.0) + lgamma(0.8 + 2.4)
              + lgamma(2.4 + frequency) - lgamma(2.4) - lgamma(0.8 + 2.4 + frequency)
              + CASE WHEN lb IS NULL THEN la
                     ELSE greatest(la, lb) + ln(1 + exp(least(la, lb) - greatest(la, lb))) END AS v
       FROM parts)
SELECT COUNT(*) AS households, AVG(v) AS mean_log_likelihood,
       -AVG(v) + 0.15 * (1.2 * 1.2 + 290.0 * 290.0 + 0.8 * 0.8 + 2.4 * 2.4) AS objective
FROM ll"""

GAMMA_GAMMA_OBJECTIVE_SQL = f"""WITH {_RFM_CTE},
ll AS (SELECT lgamma(6.25 * frequency + 3.74) - lgamma(6.25 * frequency) - lgamma(3.74)
              + 3.74 * ln(15.44) + (6.25 * frequency - 1) * ln(monetary_value)
              + 6.25 * frequency * ln(frequency)
              - (6.25 * frequency + 3.74) * ln(15.44 + frequency * monetary_value) AS v
       FROM eligible)
SELECT COUNT(*) AS households, AVG(v) AS mean_log_likelihood,
       -AVG(v) + 0.1 * (6.25 * 6.25 + 3.74 * 3.74 + 15.44 * 15.44) AS objective
FROM ll"""


# Parameters the recovery queries simulate from: BG/NBD r, alpha (days), a, b
# and Gamma-Gamma p, q, gamma.
RECOVERY_BGNBD = (0.243, 4.414, 0.793, 2.426)
RECOVERY_GAMMA_GAMMA = (6.25, 3.74, 15.44)


def _recovery_frame(spark: SparkSession, names, truth, estimates) -> DataFrame:
    rows = [(n, float(t), float(e)) for n, t, e in zip(names, truth, estimates)]
    return spark.createDataFrame(rows, "parameter string, true_value double, estimate double")


def bgnbd_parameter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the purchase model (no penalty) to histories simulated at known parameters."""
    from basketworth.models import simulate

    sample = simulate.bgnbd_sample(_eligible(spark, data_dir), RECOVERY_BGNBD)
    model = bgnbd.fit_bgnbd(sample, penalizer=0.0)
    return _recovery_frame(spark, bgnbd.PARAMETERS, RECOVERY_BGNBD, model.params)


def gamma_gamma_parameter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the spend model (no penalty) to mean spends simulated at known parameters."""
    from basketworth.models import simulate

    sample = simulate.gamma_gamma_sample(_eligible(spark, data_dir), RECOVERY_GAMMA_GAMMA)
    model = gamma_gamma.fit_gamma_gamma(sample, penalizer=0.0)
    return _recovery_frame(spark, gamma_gamma.PARAMETERS, RECOVERY_GAMMA_GAMMA, model.params)

CUSTOMER_VALUE_SEGMENTS_SQL = f"""WITH {_CLV_CTE},
scored AS (SELECT c.household_key, {_P_ALIVE.format(x='c.frequency', T='c."T"', tx='c.recency')}
                    AS probability_alive,
                  c.predicted_clv_3mo
           FROM clv c),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY predicted_clv_3mo DESC, household_key) AS value_rank,
                  COUNT(*) OVER () AS households
           FROM scored)
SELECT household_key, probability_alive, predicted_clv_3mo, value_rank,
       CAST(floor((value_rank - 1) * 4 / households) + 1 AS INTEGER) AS value_band,
       CASE WHEN probability_alive >= 0.5 THEN 'active' ELSE 'at_risk' END AS alive_band,
       'v' || CAST(floor((value_rank - 1) * 4 / households) + 1 AS INTEGER) || '_'
         || CASE WHEN probability_alive >= 0.5 THEN 'active' ELSE 'at_risk' END AS segment
FROM ranked"""
