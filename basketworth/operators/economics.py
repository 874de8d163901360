"""What customers are worth against what they cost, and which categories sell together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketworth.functions.money import exact, exact_sum
from basketworth.operators.value import MARGIN
from basketworth.sources.acquisition import household_costs
from basketworth.sources.lines import valid_lines, valid_rows

#: A cohort this close to its cost has paid it back.
SHORTFALL = 0.0001

_BASKET = ("household_key", "basket_id")


def _month_index(time: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by 1."""
    return F.year(time) * 12 + F.month(time) - 1


def cohort_payback(lines: DataFrame, costs: DataFrame, margin: float = MARGIN) -> DataFrame:
    """Cumulative profit of each channel and acquisition month against what its households cost.

    Every month from the first one to the last of the data has a row; months
    without purchases repeat the profit before them.
    """
    monthly = (valid_lines(lines, cluster_by=_BASKET).groupBy("household_key", _month_index(F.col("timestamp")).alias("month"))
               .agg(F.sum(exact("sales_value")).alias("sales")))
    start = F.min("month").over(Window.partitionBy("household_key"))
    known = household_costs(costs).where(F.col("acquisition_cost").isNotNull())
    rows = monthly.withColumn("start", start).join(known, "household_key")
    first = F.col("month") == F.col("start")
    cells = rows.groupBy("channel", "start", "month").agg(
        F.sum("sales").alias("sales"), F.count(F.when(first, 1)).alias("households"),
        F.sum(F.when(first, exact("acquisition_cost"))).alias("cost"))
    last = valid_rows(lines).agg(_month_index(F.max("timestamp")).alias("last"))
    group = Window.partitionBy("channel", "start")
    in_order = group.orderBy("month")
    spans = cells.crossJoin(F.broadcast(last)).select(
        "channel", "start", F.sum("households").over(group).alias("households"),
        F.sum("cost").over(group).cast("double").alias("acquisition_cost"),
        (F.sum("sales").over(in_order).cast("double") * margin).alias("cumulative_profit"),
        "month", F.coalesce(F.lead("month").over(in_order) - 1, F.col("last")).alias("until"))
    return spans.withColumn("month", F.explode(F.sequence("month", "until"))).select(
        "channel", F.format_string("%04d-%02d", F.floor(F.col("start") / 12), F.col("start") % 12 + 1).alias("start_month"),
        (F.col("month") - F.col("start")).cast("bigint").alias("month_number"), "households", "acquisition_cost", "cumulative_profit",
        (F.col("acquisition_cost") - F.col("cumulative_profit") < SHORTFALL).alias("paid_back"))


def customer_net_value(lines: DataFrame, costs: DataFrame, predicted: DataFrame, margin: float = MARGIN) -> DataFrame:
    """Profit so far plus ``predicted`` profit (household_key, predicted_profit_3mo), less the acquisition cost.

    Households that never bought, or whose cost nobody recorded, are included.
    """
    sales = valid_lines(lines, cluster_by=_BASKET).groupBy("household_key").agg(exact_sum("sales_value").alias("total_sales"))
    joined = (sales.join(predicted.select("household_key", "predicted_profit_3mo"), "household_key", "left")
              .join(household_costs(costs), "household_key", "full"))
    filled = joined.fillna(0.0, ["total_sales", "predicted_profit_3mo"]).withColumn("historic_profit", F.col("total_sales") * margin)
    return filled.select("household_key", "channel", "total_sales", "historic_profit", "predicted_profit_3mo", "acquisition_cost",
                         (F.col("historic_profit") + F.col("predicted_profit_3mo") - F.col("acquisition_cost")).alias("net_value"))


def channel_net_value(households: DataFrame) -> DataFrame:
    """Households, cost and net value of each channel, over households with a known cost."""
    return households.where(F.col("acquisition_cost").isNotNull()).groupBy("channel").agg(
        F.count("*").alias("households"), exact_sum("acquisition_cost").alias("acquisition_cost"), F.sum("net_value").alias("net_value"))


def category_affinity(lines: DataFrame, products: DataFrame) -> DataFrame:
    """How much more often than by chance two catalog categories share a basket.

    Baskets with the same categories are counted together first.  So pairs are
    formed once for each different set, which the catalog bounds, and not in
    every basket.
    """
    catalog = products.select("product_id", F.col("commodity_desc").alias("category")).where(F.col("category").isNotNull()).distinct()
    baskets = valid_rows(lines).select(*_BASKET, "product_id").join(catalog, "product_id").groupBy(*_BASKET).agg(
        F.array_sort(F.collect_set("category")).alias("held"))
    sets = baskets.groupBy("held").agg(F.count("*").alias("baskets"))
    singles = sets.select(F.explode("held").alias("category"), "baskets").groupBy("category").agg(F.sum("baskets").alias("baskets"))
    later = F.transform("held", lambda a, i: F.struct(a.alias("a"), F.slice("held", i + 2, F.size("held")).alias("after")))
    pairs = (sets.select("baskets", F.inline(later)).select("baskets", F.col("a").alias("category_a"), F.explode("after").alias("category_b"))
             .groupBy("category_a", "category_b").agg(F.sum("baskets").alias("baskets_both")))
    everything = sets.agg(F.sum("baskets").alias("all_baskets"))
    return (pairs.join(singles.select(F.col("category").alias("category_a"), F.col("baskets").alias("baskets_a")), "category_a")
            .join(singles.select(F.col("category").alias("category_b"), F.col("baskets").alias("baskets_b")), "category_b")
            .crossJoin(F.broadcast(everything))
            .select("category_a", "category_b", "baskets_a", "baskets_b", "baskets_both",
                    (F.col("baskets_both").cast("double") * F.col("all_baskets") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))
