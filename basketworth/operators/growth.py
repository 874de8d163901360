"""Why sales change from month to month, and how far cohort values can be trusted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketworth.functions.money import exact
from basketworth.functions.timeparts import month_end
from basketworth.operators import descriptive
from basketworth.session import stored
from basketworth.sources.lines import valid_lines

PARTS = ("from_new", "from_returned", "from_lost", "from_frequency", "from_basket_size")


def sales_growth_drivers(lines: DataFrame) -> DataFrame:
    """The change of sales in each month, split by what households did.

    They came for the first time, came back, stayed away, bought more or less
    often, or bought larger or smaller baskets.
    """
    months = (valid_lines(lines, cluster_by=("household_key", "basket_id"))
              .groupBy("household_key", "basket_id", month_end(F.col("timestamp")).alias("period_end")).agg(F.sum(exact("sales_value")).alias("sales"))
              .groupBy("household_key", "period_end").agg(F.sum("sales").alias("s1"), F.count("*").alias("n1")))
    # At most one row for each month of a household.
    by_month = Window.partitionBy("household_key").orderBy("period_end")
    last = F.lag(F.struct("period_end", "s1", "n1")).over(by_month)
    months = months.withColumns({"last": last, "next_month": F.lead("period_end").over(by_month)})
    following = F.last_day(F.date_add("period_end", 1))
    kept = F.coalesce(F.last_day(F.date_add("last.period_end", 1)) == F.col("period_end"), F.lit(False))
    sales, none = F.col("s1").cast("double"), F.lit(0.0)
    s0, s1 = F.col("last.s1").cast("double") / F.col("last.n1"), sales / F.col("n1")
    own = [F.when(F.col("last").isNull(), sales).otherwise(none), F.when(F.col("last").isNotNull() & ~kept, sales).otherwise(none), none,
           F.when(kept, (F.col("n1") - F.col("last.n1")) * (s0 + s1) / 2).otherwise(none),
           F.when(kept, (s1 - s0) * (F.col("n1") + F.col("last.n1")) / 2).otherwise(none)]
    lost = [-sales if name == "from_lost" else none for name in PARTS]
    named = lambda month, parts: F.struct(month.alias("period_end"), *[p.alias(n) for p, n in zip(parts, PARTS, strict=True)])
    gone = F.coalesce(F.col("next_month") != following, F.lit(True))
    changes = months.select(F.explode(F.when(gone, F.array(named(F.col("period_end"), own), named(following, lost)))
                                      .otherwise(F.array(named(F.col("period_end"), own)))).alias("c")).select("c.*")
    sums = changes.groupBy("period_end").agg(*[F.sum(F.col(p).cast("decimal(32,12)")).cast("double").alias(p) for p in PARTS])
    span = months.agg(F.min("period_end").alias("first"), F.max("period_end").alias("last"))
    calendar = span.where("first is not null").select(F.explode(F.sequence(F.trunc("first", "MM"), F.trunc("last", "MM"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = calendar.select(F.last_day("month").alias("period_end")).join(sums, "period_end", "left").fillna(0.0, list(PARTS))
    return filled.select("period_end", sum((F.col(p) for p in PARTS[1:]), F.col(PARTS[0])).alias("sales_change"), *PARTS)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Numbers spread evenly over 64 bits, each depending on its input alone."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def _resampled(resamples: int, churn_threshold: int):
    # How often one household is drawn is nearly Poisson distributed with mean 1.
    chances = np.cumsum(np.exp(-1) / np.cumprod(np.concatenate([[1.0], np.arange(1, 12)])))
    columns = ("drawn", "sales", "orders", "loyal")
    numbers = np.arange(resamples, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for frame in frames:
            for month, cohort in frame.groupby("start_month"):
                values = np.stack([np.ones(len(cohort)), cohort["avg_sales"], cohort["frequency"], cohort["frequency"] > churn_threshold]).astype(float)
                own = total.setdefault(month, np.zeros((len(columns), resamples)))
                keys = _mixed(cohort["household_key"].to_numpy().astype(np.uint64))
                for begin in range(0, len(keys), 500):
                    chance = (_mixed(keys[begin:begin + 500, None] + numbers) >> np.uint64(11)) / 2.0**53
                    own += values[:, begin:begin + 500] @ np.searchsorted(chances, chance, side="right")
        for month, own in total.items():
            yield pd.DataFrame({"start_month": month, "resample": np.arange(resamples), **dict(zip(columns, own, strict=True))})

    return sums


def cohort_clv_intervals(lines: DataFrame, resamples: int = 4000) -> DataFrame:
    """Both formula values of each acquisition cohort with 95% bounds.

    Every household counts as often as it would be drawn in each of many
    resamples of its cohort.  Those numbers follow from its key, so one pass
    over the customers fills all resamples at once, and a second run draws the
    same.  Only sums for each cohort and resample are shuffled.
    """
    customers = stored(descriptive.cohort_customer_summary(lines), "cohort-customers")
    values = descriptive.with_formula_clv(descriptive.population_summary_of(customers, by=("start_month",), size_name="cohort_size"))
    drawn = (customers.select("start_month", "household_key", "avg_sales", "frequency").mapInPandas(
        _resampled(resamples, descriptive.CHURN_THRESHOLD), "start_month string, resample int, drawn double, sales double, orders double, loyal double")
        .groupBy("start_month", "resample").agg(*[F.sum(F.col(c).cast("decimal(30,6)")).cast("double").alias(c) for c in ("drawn", "sales", "orders", "loyal")]))
    averages = drawn.where("drawn > 0").join(values.select("start_month", "max_days"), "start_month").select(
        "start_month", "max_days", (F.col("sales") / F.col("drawn")).alias("average_sales"), (F.col("orders") / F.col("drawn")).alias("average_purchase_freq"),
        (1 - F.col("loyal") / F.col("drawn")).alias("churn_rate"))
    # At most one value for each resample of a cohort, so exact percentiles are cheap.
    low_high = lambda c: F.percentile(f"clv_{c}_method", F.array(F.lit(0.025), F.lit(0.975)))
    bounds = descriptive.with_formula_clv(averages).groupBy("start_month").agg(low_high("churn").alias("churn"), low_high("lifetime").alias("lifetime"))
    single = F.col("cohort_size") == 1
    bound = lambda c, k: F.when(single, F.col(f"clv_{c}_method")).otherwise(F.col(c)[k])
    return values.join(bounds, "start_month").select(
        "start_month", "cohort_size", "clv_churn_method", bound("churn", 0).alias("churn_low"), bound("churn", 1).alias("churn_high"),
        "clv_lifetime_method", bound("lifetime", 0).alias("lifetime_low"), bound("lifetime", 1).alias("lifetime_high"))
