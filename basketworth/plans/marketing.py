"""What to offer, to whom and when, and why sales change: queries over a data folder, with reference SQL where it can state them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworth.models.store import save_model
from basketworth.operators import assortment, growth, rhythm
from basketworth.plans.outputs import publish, read_current
from basketworth.plans.reference_sql import VALID_LINES_CTE
from basketworth.session import _join, configure, output_root, stored
from basketworth.sources.catalog import read_products
from basketworth.sources.lines import read_basket_lines, valid_rows


def category_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more categories often bought together."""
    configure(spark)
    return assortment.category_bundles(read_basket_lines(spark, data_dir), read_products(spark, data_dir))


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories households go on to buy after others."""
    configure(spark)
    return assortment.purchase_sequences(read_basket_lines(spark, data_dir), read_products(spark, data_dir))


def recommend_categories(lines: DataFrame, products: DataFrame, out_dir: str, test_days: int = 90) -> DataFrame:
    """Write offers for each household, the model behind them, and how many households took up such offers lately.

    For the last, model and offers come from the lines before the last
    ``test_days`` days alone.
    """
    spark = lines.sparkSession
    # One pass over the lines finds when each household first bought each category.
    first = stored(assortment.categorised(lines, products).groupBy("household_key", "category").agg(F.min("timestamp").alias("first")), "first-purchases")
    publish(assortment.fit_companions(first), _join(out_dir, "model"))
    publish(assortment.recommend(first, read_current(spark, _join(out_dir, "model"))), _join(out_dir, "offers"))
    end = valid_rows(lines).agg((F.max("timestamp") - F.make_dt_interval(F.lit(test_days))).alias("cutoff"))
    split = first.crossJoin(F.broadcast(end)).withColumn("earlier", F.col("first") < F.col("cutoff"))
    earlier = stored(split.where("earlier").select("household_key", "category"), "earlier-purchases")
    offered = assortment.recommend(earlier, assortment.fit_companions(earlier))
    taken = (offered.join(split.where("not earlier").select("household_key", "category", F.lit(1).alias("bought")), ["household_key", "category"], "left")
             .groupBy("household_key").agg(F.max(F.coalesce("bought", F.lit(0))).alias("took_up")))
    publish(taken.agg(F.count("*").alias("households"), F.avg("took_up").alias("share_taking_up")), _join(out_dir, "take_up"))
    return read_current(spark, _join(out_dir, "offers"))


def category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five categories to offer each household next."""
    configure(spark)
    return recommend_categories(read_basket_lines(spark, data_dir), read_products(spark, data_dir), _join(output_root(spark), "category_recommendations"))


def time_to_next_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days until each household buys again; saves the fitted model and the scored households."""
    configure(spark)
    out_dir = _join(output_root(spark), "time_to_next_purchase")
    dates = stored(rhythm.purchase_dates(read_basket_lines(spark, data_dir)), "purchase-dates")
    model = rhythm.fit_return_time(dates)
    if model is not None:
        save_model(spark, model, _join(out_dir, "model"))
    publish(rhythm.time_to_next_purchase(dates, model), _join(out_dir, "households"))
    return read_current(spark, _join(out_dir, "households"))


def retention_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measured share of households still buying after each number of days."""
    configure(spark)
    return rhythm.retention_survival(read_basket_lines(spark, data_dir))


def sales_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why sales rose or fell each month."""
    configure(spark)
    return growth.sales_growth_drivers(read_basket_lines(spark, data_dir))


def cohort_clv_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both formula values of each acquisition cohort with 95% bounds."""
    configure(spark)
    return growth.cohort_clv_intervals(read_basket_lines(spark, data_dir))


RETENTION_SURVIVAL_SQL = f"""WITH {VALID_LINES_CTE},
spans AS (SELECT household_key, MIN("timestamp"::DATE) AS first, MAX("timestamp"::DATE) AS last FROM valid GROUP BY 1),
cut AS (SELECT MAX(last) - 90 AS c FROM spans),
seen AS (SELECT CASE WHEN last < c THEN last - first ELSE c - first END AS days, last < c AS lost FROM spans, cut WHERE first < c),
steps AS (SELECT DISTINCT days FROM seen WHERE lost),
counts AS (SELECT s.days, COUNT(*) AS at_risk, COUNT(*) FILTER (lost AND seen.days = s.days) AS lost
           FROM steps s JOIN seen ON seen.days >= s.days GROUP BY 1)
SELECT days, at_risk, lost, PRODUCT(1 - lost / at_risk) OVER (ORDER BY days) AS still_buying FROM counts"""

SALES_GROWTH_DRIVERS_SQL = f"""WITH {VALID_LINES_CTE},
months AS (SELECT household_key, date_trunc('month', "timestamp")::DATE AS m, SUM(sales_value::DECIMAL(27, 9))::DOUBLE AS s, COUNT(DISTINCT basket_id) AS n
           FROM valid GROUP BY ALL),
calendar AS (SELECT UNNEST(generate_series(MIN(m), MAX(m), INTERVAL 1 MONTH))::DATE AS m FROM months),
starts AS (SELECT household_key, MIN(m) AS m FROM months GROUP BY 1),
pairs AS (SELECT COALESCE(b.m, a.m + INTERVAL 1 MONTH)::DATE AS m, COALESCE(b.household_key, a.household_key) AS household_key, a.s AS sa, a.n AS na, b.s AS sb, b.n AS nb
          FROM months a FULL JOIN months b ON a.household_key = b.household_key AND b.m = a.m + INTERVAL 1 MONTH),
parts AS (SELECT p.m, CASE WHEN sa IS NULL AND p.m = f.m THEN sb ELSE 0 END AS from_new, CASE WHEN sa IS NULL AND p.m <> f.m THEN sb ELSE 0 END AS from_returned,
                 CASE WHEN sb IS NULL THEN -sa ELSE 0 END AS from_lost,
                 COALESCE((nb - na) * (sa / na + sb / nb) / 2, 0) AS from_frequency, COALESCE((sb / nb - sa / na) * (na + nb) / 2, 0) AS from_basket_size
          FROM pairs p JOIN starts f USING (household_key))
SELECT last_day(c.m) AS period_end,
       COALESCE(SUM(from_new + from_returned + from_lost + from_frequency + from_basket_size), 0) AS sales_change,
       COALESCE(SUM(from_new), 0) AS from_new, COALESCE(SUM(from_returned), 0) AS from_returned, COALESCE(SUM(from_lost), 0) AS from_lost,
       COALESCE(SUM(from_frequency), 0) AS from_frequency, COALESCE(SUM(from_basket_size), 0) AS from_basket_size
FROM calendar c LEFT JOIN parts USING (m) GROUP BY c.m"""
