"""Descriptive lifetime value: basket, customer and cohort roll-ups.

Shape of the computation (one lazy plan):

    valid lines --(hash on household, basket)--> de-dup + basket totals
                --(hash on household)--> customer summary (baskets only)
                --(tiny)--> population / cohort averages and formula CLVs

The hot shared-card household never reaches a single task at line level: the
line shuffle is keyed by (household, basket), and the customer aggregation
runs over basket rows with map-side partial aggregation.

Formula CLVs follow the classic back-of-envelope definitions:

* churn method:    S * N / (churn_rate + eps) * margin
* lifetime method: S * N / (max_days / 365) * years * margin, NULL when
  ``max_days`` is 0 (a cohort whose customers all bought on one day)

with S the mean of customers' average basket values and N their mean basket
count; "churned" customers are those with at most ``churn_threshold`` baskets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketworth.functions.money import exact_mean, exact_sum
from basketworth.functions.timeparts import elapsed_days, month_end, month_label
from basketworth.sources.lines import valid_lines, valid_rows

MARGIN = 0.15
LIFETIME_YEARS = 5
CHURN_EPS = 0.001
CHURN_THRESHOLD = 5

BASKET_KEYS = ("household_key", "basket_id")


def basket_totals(lines: DataFrame, with_first_line: bool = False) -> DataFrame:
    """One row per (household, basket): summed value and latest line time.

    ``lines`` is the raw line table; validity and de-duplication happen here
    on the same (household, basket) exchange.  ``with_first_line`` adds the
    earliest line time, which the cohort assignment needs.
    """
    aggs = [exact_sum("sales_value").alias("total_sales_basket"),
            F.max("timestamp").alias("timestamp")]
    if with_first_line:
        aggs += [F.min("timestamp").alias("first_line_ts"), F.count(F.lit(1)).alias("lines")]
    return valid_lines(lines, cluster_by=BASKET_KEYS).groupBy(*BASKET_KEYS).agg(*aggs)


def _customer_aggs() -> list[Column]:
    return [
        elapsed_days(F.min("timestamp"), F.max("timestamp")).alias("time_days"),
        F.count(F.lit(1)).alias("frequency"),
        exact_sum("total_sales_basket").alias("total_sales"),
    ]


def customer_summary_from_baskets(baskets: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per household (and ``by`` keys): span in whole days, basket count, total and mean basket value."""
    keys = [*by, "household_key"]
    return (baskets.groupBy(*keys).agg(*_customer_aggs())
            .withColumn("avg_sales", F.col("total_sales") / F.col("frequency")))


def customer_summary(lines: DataFrame) -> DataFrame:
    """Customer summary straight from line items."""
    return customer_summary_from_baskets(basket_totals(lines)).select(
        "household_key", "time_days", "frequency", "total_sales", "avg_sales")


def cohort_customer_summary(lines: DataFrame) -> DataFrame:
    """Customer summary keyed by (start_month, household).

    The cohort is the month of the household's earliest valid line, carried
    as one more aggregate of the same household roll-up: no window over a
    household's lines and no join back.
    """
    baskets = basket_totals(lines, with_first_line=True)
    customers = baskets.groupBy("household_key").agg(
        *_customer_aggs(), month_label(F.min("first_line_ts")).alias("start_month"))
    return customers.select(
        "start_month", "household_key", "time_days", "frequency", "total_sales",
        (F.col("total_sales") / F.col("frequency")).alias("avg_sales"))


def population_summary_of(customers: DataFrame, by: tuple[str, ...] = (),
                          churn_threshold: int = CHURN_THRESHOLD,
                          size_name: str = "households") -> DataFrame:
    """Averages over a customer summary, overall or per ``by`` group."""
    n = F.count(F.lit(1))
    aggs = [
        n.alias(size_name),
        exact_mean("avg_sales").alias("average_sales"),
        F.avg("frequency").alias("average_purchase_freq"),
        (F.lit(1.0) - F.count_if(F.col("frequency") > churn_threshold) / n).alias("churn_rate"),
        F.max("time_days").alias("max_days"),
    ]
    grouped = customers.groupBy(*by) if by else customers
    return grouped.agg(*aggs)


def with_formula_clv(summary: DataFrame, margin: float = MARGIN, years: float = LIFETIME_YEARS,
                     eps: float = CHURN_EPS) -> DataFrame:
    """Add ``clv_churn_method`` and ``clv_lifetime_method`` to a population summary."""
    s_n = F.col("average_sales") * F.col("average_purchase_freq")
    churn = s_n / (F.col("churn_rate") + F.lit(eps)) * F.lit(margin)
    lifetime = F.when(F.col("max_days") != 0,
                      s_n * F.lit(years) / (F.col("max_days") / F.lit(365.0)) * F.lit(margin))
    return summary.withColumn("clv_churn_method", churn).withColumn("clv_lifetime_method", lifetime)


def population_summary(lines: DataFrame, churn_threshold: int = CHURN_THRESHOLD) -> DataFrame:
    """One row of population averages feeding the formula CLVs."""
    return population_summary_of(customer_summary(lines), churn_threshold=churn_threshold)


def overall_clv(lines: DataFrame, margin: float = MARGIN, years: float = LIFETIME_YEARS,
                eps: float = CHURN_EPS, churn_threshold: int = CHURN_THRESHOLD) -> DataFrame:
    """Churn- and lifetime-method CLV over the whole customer base (one row)."""
    return with_formula_clv(population_summary(lines, churn_threshold), margin, years, eps)


def cohort_summary(lines: DataFrame, churn_threshold: int = CHURN_THRESHOLD) -> DataFrame:
    """Size and population averages per acquisition month."""
    customers = cohort_customer_summary(lines)
    return population_summary_of(customers, by=("start_month",), churn_threshold=churn_threshold,
                                 size_name="cohort_size")


def cohort_clv(lines: DataFrame, margin: float = MARGIN, years: float = LIFETIME_YEARS,
               eps: float = CHURN_EPS, churn_threshold: int = CHURN_THRESHOLD) -> DataFrame:
    """Both formula CLVs per acquisition cohort."""
    return with_formula_clv(cohort_summary(lines, churn_threshold), margin, years, eps)


def assign_cohort(lines: DataFrame) -> DataFrame:
    """Every valid line with its household's acquisition month.

    The per-household first month is an aggregate (partial aggregation keeps
    the hot household cheap); the join back to lines is a shuffle join whose
    hot partition adaptive execution splits.
    """
    valid = valid_lines(lines).select("household_key", "basket_id", "timestamp",
                                      "sales_value", "commodity_desc")
    firsts = valid_rows(lines).groupBy("household_key").agg(
        month_label(F.min("timestamp")).alias("start_month"))
    return valid.join(firsts, "household_key").select(
        "household_key", "basket_id", "timestamp", "sales_value", "commodity_desc", "start_month")


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Sales per calendar month labelled by month end, empty months filled with 0.

    The calendar is generated from the span of the data; both it and the
    monthly totals have one row per month, so the final join is tiny.
    """
    monthly = (valid_lines(lines).groupBy(month_end(F.col("timestamp")).alias("period_end"))
               .agg(exact_sum("sales_value").alias("sales_value")))
    calendar = monthly.agg(F.min("period_end").alias("lo"), F.max("period_end").alias("hi")).select(
        F.explode(F.sequence(F.trunc("lo", "MM"), F.trunc("hi", "MM"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    ).select(F.last_day("month_start").alias("period_end"))
    return (calendar.join(F.broadcast(monthly), "period_end", "left")
            .select("period_end", F.coalesce("sales_value", F.lit(0.0)).alias("sales_value")))


def total_sales(lines: DataFrame) -> DataFrame:
    """Headline totals: lines, distinct baskets, households, sales and time range.

    Built from basket rows, not lines: one roll-up per household, a partially
    aggregated exchange of the much smaller basket table.  Baskets are counted
    by id alone, since an id can appear under two households in dirty feeds.
    """
    baskets = basket_totals(lines, with_first_line=True)
    per_household = baskets.groupBy("household_key").agg(
        F.sum("lines").alias("lines"),
        exact_sum("total_sales_basket").alias("total_sales"),
        F.min("first_line_ts").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
    totals = per_household.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("households"),
        exact_sum("total_sales").alias("total_sales"),
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"))
    # Copies of a line do not change which baskets there are, so their ids are collected before any shuffle.
    distinct_baskets = valid_rows(lines).select("basket_id").distinct().agg(F.count(F.lit(1)).alias("baskets"))
    return totals.crossJoin(distinct_baskets).select(
        "lines", "baskets", "households", "total_sales", "first_timestamp", "last_timestamp")


def approx_monthly_active_households(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying households per month (HyperLogLog++).

    Duplicates cannot change a distinct count, so no de-duplication shuffle
    is needed: the only exchange carries one sketch per (partition, month).
    """
    return (valid_rows(lines)
            .groupBy(month_label(F.col("timestamp")).alias("month"))
            .agg(F.approx_count_distinct("household_key", rsd).alias("approx_households")))


def approx_cohort_sizes(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate households acquired per month.

    The first month per household is an exact, partially aggregated min
    (duplicates cannot change a min); the per-cohort count uses HyperLogLog++
    so that the final step ships sketches, not household ids.
    """
    firsts = valid_rows(lines).groupBy("household_key").agg(F.min("timestamp").alias("first_ts"))
    return (firsts.groupBy(month_label(F.col("first_ts")).alias("start_month"))
            .agg(F.approx_count_distinct("household_key", rsd).alias("approx_households")))


def cohort_retention_curve(lines: DataFrame) -> DataFrame:
    """Share of each acquisition cohort that buys again N months after joining.

    One row per (cohort month, months since acquisition) from 0 up to the
    last month in the data, months without a returning household included
    with 0.  A household counts once per calendar month however many lines
    or baskets it has, so duplicates and re-sent rows change nothing.

    The line-level step is a distinct (household, month) roll-up with map-side
    partial aggregation, so a shared card holding a third of all lines ships
    at most one row per partition and month.  The first month is a window over
    those pairs (a household has at most one row per month of history); the
    rest, including the last month of the data, works on the small table of
    one row per (cohort, offset), so the lines are scanned once.
    """
    months = (valid_rows(lines)
              .select("household_key", F.trunc("timestamp", "MM").alias("month"))
              .distinct())
    offsets = (months
               .withColumn("start", F.min("month").over(Window.partitionBy("household_key")))
               .select("start", F.months_between("month", "start").cast("int").alias("months_since")))
    active = offsets.groupBy("start", "months_since").agg(F.count(F.lit(1)).alias("active_households"))
    last_month = active.agg(F.max(F.add_months("start", "months_since")).alias("last_month"))
    curve = (active.where(F.col("months_since") == 0)
             .select("start", F.col("active_households").alias("cohort_size"))
             .crossJoin(F.broadcast(last_month))
             .select("start", "cohort_size",
                     F.explode(F.sequence(F.lit(0), F.months_between("last_month", "start").cast("int")))
                     .alias("months_since")))
    return (curve.join(active, ["start", "months_since"], "left")
            .select(month_label(F.col("start")).alias("start_month"), "months_since", "cohort_size",
                    F.coalesce("active_households", F.lit(0)).cast("bigint").alias("active_households"),
                    (F.coalesce("active_households", F.lit(0)) / F.col("cohort_size"))
                    .alias("retention_rate")))
