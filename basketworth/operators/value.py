"""Model-based customer value: scoring an RFM table with fitted parameters.

All scores are per-row projections over the RFM table (no shuffle), except
the cohort roll-up and the heat-map grid, whose size is bounded by the
largest frequency times the largest age in days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworth.functions.money import exact
from basketworth.functions.timeparts import month_label
from basketworth.models import bgnbd, gamma_gamma
from basketworth.operators.ranking import global_rank
from basketworth.operators.rfm import RFM_COLUMNS, daily_totals, eligible_customers, rfm_from_daily
from basketworth.session import stored

# Parameter sets used to score at fixed, known values (BG/NBD r, alpha in days,
# a, b; Gamma-Gamma p, q, gamma).
FIXED_BGNBD = (1.2, 290.0, 0.8, 2.4)
FIXED_GAMMA_GAMMA = (6.25, 3.74, 15.44)
MARGIN = 0.15
CLV_MONTHS = 3
DAYS_PER_MONTH = 30
MONTHLY_DISCOUNT = 0.01
ALIVE_THRESHOLD = 0.5
VALUE_BANDS = 4


def _x() -> Column:
    return F.col("frequency").cast("double")


def _rfm_cols():
    return _x(), F.col("recency").cast("double"), F.col("T").cast("double")


def with_probability_alive(rfm: DataFrame, params=FIXED_BGNBD) -> DataFrame:
    x, t_x, T_ = _rfm_cols()
    return rfm.withColumn("probability_alive", bgnbd.probability_alive(x, t_x, T_, *params))


def with_expected_purchases(rfm: DataFrame, t: float = 90.0, params=FIXED_BGNBD,
                            name: str = "expected_purchases") -> DataFrame:
    x, t_x, T_ = _rfm_cols()
    return rfm.withColumn(name, bgnbd.expected_purchases(x, t_x, T_, F.lit(float(t)), *params))


def with_expected_average_spend(rfm: DataFrame, params=FIXED_GAMMA_GAMMA) -> DataFrame:
    return rfm.withColumn("predicted_avg_sales",
                          gamma_gamma.expected_average_spend(_x(), F.col("monetary_value"), *params))


def discounted_clv_column(bg_params=FIXED_BGNBD, gg_params=FIXED_GAMMA_GAMMA,
                          months: int = CLV_MONTHS, discount_rate: float = MONTHLY_DISCOUNT,
                          days_per_month: int = DAYS_PER_MONTH) -> Column:
    """Σ_i E[M] (E[Y(30 i)] − E[Y(30 (i−1))]) / (1 + rate)^i over ``months`` months."""
    x, t_x, T_ = _rfm_cols()
    spend = gamma_gamma.expected_average_spend(x, F.col("monetary_value"), *gg_params)
    ey = [F.lit(0.0)] + [bgnbd.expected_purchases(x, t_x, T_, F.lit(float(days_per_month * i)),
                                                  *bg_params) for i in range(1, months + 1)]
    total = F.lit(0.0)
    for i in range(1, months + 1):
        total = total + spend * (ey[i] - ey[i - 1]) / F.lit((1.0 + discount_rate) ** i)
    return total


def discounted_clv(rfm: DataFrame, bg_params=FIXED_BGNBD, gg_params=FIXED_GAMMA_GAMMA,
                   months: int = CLV_MONTHS, discount_rate: float = MONTHLY_DISCOUNT) -> DataFrame:
    """RFM plus predicted_avg_sales and predicted_clv_3mo."""
    return with_expected_average_spend(rfm, gg_params).withColumn(
        "predicted_clv_3mo", discounted_clv_column(bg_params, gg_params, months, discount_rate))


def value_refresh(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Three-month CLV of each household before and after a delivery of typed lines.

    Every delivered line counts, also one that equals a known line.  A value is
    null where the household is not eligible.  Lines are shuffled once, for
    the totals of each day; all else works on those.
    """
    known = stored(daily_totals(lines), "daily-totals")
    new = stored(delivered.groupBy("household_key", F.to_date("timestamp").alias("day")).agg(
        F.sum(exact("sales_value")).alias("day_total"), F.count("*").alias("new_lines")), "delivered-totals")
    both = known.unionByName(new.drop("new_lines")).groupBy("household_key", "day").agg(F.sum("day_total").alias("day_total"))

    def clv(daily: DataFrame, name: str) -> DataFrame:
        rfm = rfm_from_daily(daily, daily.agg(F.max("day").alias("last_day")))
        return discounted_clv(eligible_customers(rfm)).select("household_key", F.col("predicted_clv_3mo").alias(name))

    households = known.select("household_key", F.lit(0).cast("bigint").alias("new_lines")).unionByName(new.select("household_key", "new_lines"))
    return (households.groupBy("household_key").agg(F.sum("new_lines").alias("delivered_lines"))
            .join(clv(known, "clv_before"), "household_key", "left").join(clv(both, "clv_after"), "household_key", "left"))


def with_predicted_profit(clv: DataFrame, margin: float = MARGIN) -> DataFrame:
    return clv.withColumn("predicted_profit_3mo", F.col("predicted_clv_3mo") * F.lit(margin))


def probability_alive_grid(rfm: DataFrame, params=FIXED_BGNBD, partitions: int | None = None) -> DataFrame:
    """P(alive) for every (frequency, recency) pair up to the largest x and T, at T = max T."""
    bounds = rfm.agg(F.max("frequency").alias("X"), F.max("T").alias("Tm"))
    freqs = bounds.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("X"))).alias("frequency"),
                          "Tm")
    if partitions:
        freqs = freqs.repartition(partitions)
    else:
        freqs = freqs.repartition("frequency")
    grid = freqs.select("frequency", "Tm",
                        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("Tm"))).alias("recency"))
    return grid.select(
        "frequency", "recency",
        bgnbd.probability_alive(F.col("frequency").cast("double"), F.col("recency").cast("double"),
                                F.col("Tm").cast("double"), *params).alias("probability_alive"))


def cohort_predicted_clv(rfm_with_first_day: DataFrame, bg_params=FIXED_BGNBD,
                         gg_params=FIXED_GAMMA_GAMMA) -> DataFrame:
    """Cohort size, scored households and total / mean three-month CLV per acquisition month."""
    scored = rfm_with_first_day.withColumn(
        "clv", F.when(F.col("monetary_value") > 0, discounted_clv_column(bg_params, gg_params)))
    return (scored.groupBy(month_label(F.col("first_day")).alias("start_month"))
            .agg(F.count(F.lit(1)).alias("cohort_size"),
                 F.count("clv").alias("scored_households"),
                 F.coalesce(F.sum("clv"), F.lit(0.0)).alias("total_clv_3mo"))
            .withColumn("mean_clv_3mo", F.when(F.col("scored_households") > 0,
                                               F.col("total_clv_3mo") / F.col("scored_households"))))


def rfm_columns(df: DataFrame) -> list[str]:
    return [c for c in RFM_COLUMNS if c in df.columns]


def value_segments(rfm: DataFrame, bg_params=FIXED_BGNBD, gg_params=FIXED_GAMMA_GAMMA,
                   alive_threshold: float = ALIVE_THRESHOLD, bands: int = VALUE_BANDS) -> DataFrame:
    """Targeting segments from predicted three-month value and probability alive.

    ``value_band`` 1 holds the highest-value ``1/bands`` of households (exact
    equal-count bands of the rank by predicted CLV, ties broken by household
    key); ``alive_band`` is ``active`` at or above ``alive_threshold``,
    otherwise ``at_risk``; ``segment`` names the pair, e.g. ``v1_at_risk`` for
    valuable households that are slipping away.

    Scores are row-wise projections; the rank is a range-partitioned global
    rank (no single-task window) and the household count is a one-row
    broadcast scalar.
    """
    scored = with_probability_alive(discounted_clv(rfm, bg_params, gg_params), bg_params).select(
        "household_key", "probability_alive", "predicted_clv_3mo")
    ranked = global_rank(scored, [F.col("predicted_clv_3mo").desc(), F.col("household_key").asc()],
                         name="value_rank")
    households = scored.agg(F.count(F.lit(1)).alias("_households"))
    band = (F.floor((F.col("value_rank") - F.lit(1)) * F.lit(bands) / F.col("_households"))
            + F.lit(1)).cast("int")
    alive = F.when(F.col("probability_alive") >= F.lit(alive_threshold), F.lit("active")).otherwise(
        F.lit("at_risk"))
    return (ranked.crossJoin(F.broadcast(households))
            .select("household_key", "probability_alive", "predicted_clv_3mo", "value_rank",
                    band.alias("value_band"), alive.alias("alive_band"))
            .withColumn("segment", F.concat(F.lit("v"), F.col("value_band").cast("string"), F.lit("_"),
                                            F.col("alive_band"))))
