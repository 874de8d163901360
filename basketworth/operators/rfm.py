"""Recency-frequency-monetary summary by calendar day.

Per household, sales are first summed per calendar date; then

* ``frequency`` x  = purchase dates - 1 (repeat purchase days)
* ``recency``   t_x = calendar days from first to last date
* ``T``             = calendar days from first date to the latest date of
                      the whole table
* ``monetary_value`` m = mean daily total over dates after the first, 0 when
                      x = 0

Plan: valid lines are hash-partitioned on (household, date) so that the
de-duplication and the daily totals share one exchange and the shared-card
household spreads over its ~1,000 dates; the household roll-up then works on
daily rows with partial aggregation.  The table-wide latest date is a
one-row aggregate joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworth.functions.money import exact
from basketworth.session import dealt
from basketworth.sources.lines import IDENTITY_COLUMNS, valid_rows

RFM_COLUMNS = ["household_key", "frequency", "recency", "T", "monetary_value"]


def daily_totals(lines: DataFrame) -> DataFrame:
    """One row per (household, calendar date) with the exact sum of its valid amounts."""
    rows = valid_rows(lines).select(*IDENTITY_COLUMNS).withColumn("day", F.to_date("timestamp"))
    rows = dealt(rows, "household_key", "day").distinct()
    return rows.groupBy("household_key", "day").agg(F.sum(exact("sales_value")).alias("day_total"))


def rfm_from_daily(daily: DataFrame, last_day: DataFrame, keep_first_day: bool = False) -> DataFrame:
    """RFM per household from daily totals (optionally with the first purchase date).

    ``last_day`` is one row with the latest date of the whole table.
    """
    per_household = daily.groupBy("household_key").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("latest_day"),
        F.sum("day_total").alias("total"),
        F.min_by("day_total", "day").alias("first_total"),
    )
    x = F.col("days") - F.lit(1)
    return per_household.crossJoin(F.broadcast(last_day)).select(
        "household_key",
        x.cast("bigint").alias("frequency"),
        F.datediff("latest_day", "first_day").cast("bigint").alias("recency"),
        F.datediff("last_day", "first_day").cast("bigint").alias("T"),
        F.when(x > 0, (F.col("total") - F.col("first_total")).cast("double") / x).otherwise(F.lit(0.0))
        .alias("monetary_value"),
        *(["first_day"] if keep_first_day else []),
    )


def rfm_summary(lines: DataFrame, keep_first_day: bool = False) -> DataFrame:
    """RFM summary per household from raw line items."""
    last_day = valid_rows(lines).agg(F.to_date(F.max("timestamp")).alias("last_day"))
    return rfm_from_daily(daily_totals(lines), last_day, keep_first_day)


def eligible_customers(rfm: DataFrame) -> DataFrame:
    """Households the spend model can use (positive mean repeat spend)."""
    return rfm.where(F.col("monetary_value") > 0)


def nonpositive_monetary(rfm: DataFrame) -> DataFrame:
    """Households with zero or negative mean repeat spend, one-time buyers included."""
    return rfm.where(F.col("monetary_value") <= 0)


def frequency_recency_counts(rfm: DataFrame) -> DataFrame:
    """Households per (frequency, recency) cell."""
    return rfm.groupBy("frequency", "recency").agg(F.count(F.lit(1)).alias("households"))
