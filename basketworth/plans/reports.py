"""End-to-end jobs: descriptive, probabilistic and predictive CLV reports,
and the dated feature snapshot.

Each job takes the line table (or a data folder) and an output folder,
writes its tables as new versions (see ``outputs``) and returns its headline
table.  The query functions taking ``(spark, data_dir)`` write under the
session's output root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworth.models import attributions as shap
from basketworth.models import bgnbd, gamma_gamma
from basketworth.operators import descriptive as d
from basketworth.operators import features as fe
from basketworth.operators import insights
from basketworth.operators import rfm as rfm_ops
from basketworth.operators import value
from basketworth.plans import modeling
from basketworth.plans.forecast import save_forecast_models
from basketworth.plans.outputs import publish, publish_partition, read_current, read_partitioned
from basketworth.session import _join, configure, cut_lineage, output_root
from basketworth.sources.lines import read_basket_lines, valid_lines
from basketworth.functions.money import exact, exact_sum
from basketworth.functions.timeparts import elapsed_days, month_end, month_label


# ---------------------------------------------------------------- descriptive

def descriptive_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """Monthly sales, customer summary, overall and cohort CLV from one pass over the lines.

    Valid lines are de-duplicated once on a (household, basket) exchange and
    rolled up to (household, basket, month) rows, which are materialised in
    the checkpoint folder.  Basket totals are re-aggregated from them without
    a new exchange; monthly sales come from the same rows (a basket can span
    a month end at midnight, so months are taken per line).
    """
    spark = lines.sparkSession
    basket_months = cut_lineage(
        valid_lines(lines, cluster_by=d.BASKET_KEYS)
        .groupBy("household_key", "basket_id", month_end(F.col("timestamp")).alias("period_end"))
        .agg(F.sum(exact("sales_value")).alias("sales"), F.max("timestamp").alias("last_ts"),
             F.min("timestamp").alias("first_ts")))
    monthly = basket_months.groupBy("period_end").agg(F.sum("sales").cast("double").alias("sales_value"))
    calendar = monthly.agg(F.min("period_end").alias("lo"), F.max("period_end").alias("hi")).select(
        F.explode(F.sequence(F.trunc("lo", "MM"), F.trunc("hi", "MM"), F.expr("INTERVAL 1 MONTH")))
        .alias("m")).select(F.last_day("m").alias("period_end"))
    monthly_sales = calendar.join(F.broadcast(monthly), "period_end", "left").select(
        "period_end", F.coalesce("sales_value", F.lit(0.0)).alias("sales_value"))
    baskets = basket_months.groupBy("household_key", "basket_id").agg(
        F.sum("sales").cast("double").alias("total_sales_basket"), F.max("last_ts").alias("timestamp"),
        F.min("first_ts").alias("first_line_ts"))
    customers = cut_lineage(baskets.groupBy("household_key").agg(
        elapsed_days(F.min("timestamp"), F.max("timestamp")).alias("time_days"),
        F.count(F.lit(1)).alias("frequency"),
        exact_sum("total_sales_basket").alias("total_sales"),
        month_label(F.min("first_line_ts")).alias("start_month"),
    ).withColumn("avg_sales", F.col("total_sales") / F.col("frequency")))
    overall = d.with_formula_clv(d.population_summary_of(customers))
    cohorts = d.with_formula_clv(d.population_summary_of(customers, by=("start_month",), size_name="cohort_size"))
    publish(monthly_sales, _join(out_dir, "monthly_sales"))
    publish(customers.select("household_key", "time_days", "frequency", "total_sales", "avg_sales"),
            _join(out_dir, "customer_summary"))
    publish(overall, _join(out_dir, "overall_clv"))
    publish(cohorts, _join(out_dir, "cohort_clv"))
    return read_current(spark, _join(out_dir, "cohort_clv"))


def descriptive_clv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole descriptive job on a data folder; returns the cohort CLV rows."""
    configure(spark)
    return descriptive_report(read_basket_lines(spark, data_dir),
                              _join(output_root(spark), "descriptive_clv_report"))


# ------------------------------------------------------------- probabilistic

def probabilistic_report(lines: DataFrame, out_dir: str, bg_penalizer: float = 0.15,
                         gg_penalizer: float = 0.1, months: int = 3, discount_rate: float = 0.01,
                         margin: float = 0.15) -> DataFrame:
    """RFM, both model fits and scored households, written under ``out_dir``."""
    spark = lines.sparkSession
    rfm = cut_lineage(rfm_ops.rfm_summary(lines))
    publish(rfm, _join(out_dir, "rfm_summary"))
    publish(rfm_ops.nonpositive_monetary(rfm), _join(out_dir, "nonpositive_monetary"))
    eligible = rfm_ops.eligible_customers(rfm)
    bg = bgnbd.fit_bgnbd(eligible, penalizer=bg_penalizer)
    gg = gamma_gamma.fit_gamma_gamma(eligible, penalizer=gg_penalizer)
    params = [("bgnbd", n, float(v), bool(bg.converged), False) for n, v in zip(bgnbd.PARAMETERS, bg.params)]
    params += [("gamma_gamma", n, float(v), bool(gg.converged), not gg.mean_exists)
               for n, v in zip(gamma_gamma.PARAMETERS, gg.params)]
    publish(spark.createDataFrame(params, "model string, parameter string, value double, converged boolean, "
                                          "mean_undefined boolean"), _join(out_dir, "model_parameters"))
    scored = value.with_probability_alive(eligible, bg.params)
    scored = value.discounted_clv(scored, bg.params, gg.params, months, discount_rate)
    scored = value.with_predicted_profit(scored, margin).select(
        *rfm_ops.RFM_COLUMNS, "probability_alive", "predicted_avg_sales", "predicted_clv_3mo",
        "predicted_profit_3mo")
    publish(scored, _join(out_dir, "scored_households"))
    return read_current(spark, _join(out_dir, "scored_households"))


def probabilistic_clv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole probabilistic job on a data folder; returns the scored households."""
    configure(spark)
    return probabilistic_report(read_basket_lines(spark, data_dir),
                                _join(output_root(spark), "probabilistic_clv_report"))


# ---------------------------------------------------------------- predictive

def predictive_clv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole predictive job on a data folder; returns the ranked spend predictions.

    Writes the feature table, both scored tables, cross-validation metrics,
    attributions and importance, predicted revenue and uplift, and both top-20
    category rankings.  Both fitted models and the feature scaling are saved
    beside them, so that ``forecast_households`` can score new features later.
    """
    configure(spark)
    out_dir = _join(output_root(spark), "predictive_clv_report")
    inputs = modeling.model_inputs(spark, data_dir)
    lines = read_basket_lines(spark, data_dir)
    publish(inputs.features, _join(out_dir, "feature_table"))
    # Fitted and stored here, all at once; the steps below read them.
    modeling.side_by_side(modeling.spend_model, modeling.purchase_model, modeling.cross_validation_spend,
                          modeling.cross_validation_purchase, inputs=inputs)
    save_forecast_models(spark, data_dir, _join(out_dir, "models"))
    spend = modeling.predict_spend(spark, data_dir)
    publish(spend, _join(out_dir, "spend_scores"))
    publish(modeling.predict_purchase(spark, data_dir), _join(out_dir, "purchase_scores"))
    publish(modeling.cross_validation_spend(inputs), _join(out_dir, "cv_spend"))
    publish(modeling.cross_validation_purchase(inputs), _join(out_dir, "cv_purchase"))
    attributions = modeling.feature_attributions(spark, data_dir)
    publish(attributions, _join(out_dir, "feature_attributions"))
    publish(shap.feature_importance(attributions), _join(out_dir, "feature_importance"))
    current = read_current(spark, _join(out_dir, "spend_scores"))
    scores = current.select("household_key", F.col("prediction_label").alias("score"))
    publish(insights.revenue_uplift(scores), _join(out_dir, "revenue_uplift"))
    top = insights.top_customers(scores)
    publish(top, _join(out_dir, "top_customers"))
    publish(insights.top_commodities_by_count(lines, top), _join(out_dir, "top_commodities_by_count"))
    publish(insights.top_commodities_by_sales(lines, top), _join(out_dir, "top_commodities_by_sales"))
    return current


# ----------------------------------------------------------- feature snapshot

def write_feature_snapshot(lines: DataFrame, table_dir: str, cutoff: dt.datetime | None = None,
                           horizon_days: int = fe.HORIZON_DAYS) -> DataFrame:
    """Features for ``cutoff`` written as that cutoff date's partition; returns the stored rows."""
    spark = lines.sparkSession
    if cutoff is None:
        cutoff = fe.cutoff_frame(lines, horizon_days).first()["cutoff"]
    snapshot = fe.feature_table(lines, horizon_days, cutoff=cutoff, with_cutoff=True)
    publish_partition(snapshot.withColumn("cutoff_date", F.lit(cutoff.date().isoformat())),
                      table_dir, "cutoff_date", cutoff.date().isoformat())
    stored = read_partitioned(spark, table_dir, "cutoff_date")
    return stored.where(F.col("cutoff_date") == cutoff.date().isoformat()).select(
        "cutoff", *fe.FEATURE_TABLE_COLUMNS)


def feature_snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the default-cutoff feature snapshot under the output root and return it."""
    configure(spark)
    return write_feature_snapshot(read_basket_lines(spark, data_dir),
                                  _join(output_root(spark), "feature_snapshots"))


def _feature_snapshot_sql() -> str:
    from basketworth.plans.predictive import _FEATURES_CTE

    return f"""WITH {_FEATURES_CTE}
SELECT CAST((SELECT cutoff FROM cut) AS TIMESTAMP) AS cutoff, f.* FROM features f"""


FEATURE_SNAPSHOT_SQL = _feature_snapshot_sql()
