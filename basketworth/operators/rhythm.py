"""How long households keep buying, and when they will buy again, from their purchase dates."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketworth.sources.lines import valid_rows


def retention_survival(lines: DataFrame, silent_days: int = 90) -> DataFrame:
    """The share of households still buying after each number of days (Kaplan-Meier).

    A household without a purchase in the last ``silent_days`` days is lost on
    its last purchase date.  The others still buy: they count as long as they
    have been seen, and are neither left out nor taken as lost.
    """
    spans = valid_rows(lines).groupBy("household_key").agg(F.min(F.to_date("timestamp")).alias("first"), F.max(F.to_date("timestamp")).alias("last"))
    end = spans.agg(F.date_sub(F.max("last"), silent_days).alias("end"))
    known = spans.crossJoin(F.broadcast(end)).where("first < end")
    counts = (known.groupBy(F.datediff(F.least("last", "end"), "first").cast("bigint").alias("days"))
              .agg(F.count("*").alias("households"), F.count_if(F.col("last") < F.col("end")).alias("lost")))
    # One row for each number of days that occurs, so these windows stay as small as the calendar.
    at_risk = counts.withColumn("at_risk", F.sum("households").over(Window.orderBy(F.desc("days")))).where("lost > 0")
    staying = F.product(1 - F.col("lost") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "lost", staying.alias("still_buying"))


def purchase_dates(lines: DataFrame) -> DataFrame:
    """household_key and its purchase dates in order; at most one for each day of the calendar."""
    return valid_rows(lines).groupBy("household_key").agg(F.sort_array(F.collect_set(F.to_date("timestamp"))).alias("dates"))


def _rhythm(gaps_before: Column, days_before: Column) -> list[Column]:
    """What is known of a household's rhythm when a gap begins: whether it has had gaps, and their usual length."""
    known = gaps_before > 0
    return [known.cast("double").alias("known"), F.when(known, F.ln(days_before / gaps_before)).otherwise(0.0).alias("usual")]


def fit_return_time(dates: DataFrame) -> PipelineModel | None:
    """Learn how long the gaps between purchase dates last, given the gaps of the same household before.

    A Weibull regression.  A gap still open on the last date of all counts as
    longer than it is so far.  None if no household ever came back.
    """
    end = dates.agg(F.max(F.element_at("dates", -1)).alias("end"))
    gaps = (dates.crossJoin(F.broadcast(end)).select("dates", "end", F.posexplode("dates").alias("k", "start"))
            .withColumn("next", F.get("dates", F.col("k") + 1))
            .select(F.datediff(F.coalesce("next", "end"), "start").cast("double").alias("label"), F.col("next").isNotNull().cast("double").alias("censor"),
                    *_rhythm(F.col("k"), F.datediff("start", F.col("dates")[0]))).where("label > 0"))
    if gaps.where("censor = 1").isEmpty():
        return None
    features = VectorAssembler(inputCols=["known", "usual"], outputCol="features")
    return PipelineModel([features, AFTSurvivalRegression(maxIter=100).fit(features.transform(gaps))])


def time_to_next_purchase(dates: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Days after the last date of all by which each household has bought again with probability one half.

    Given that it has been silent for ``days_silent`` days.  Without a model
    nothing is known about returning, and ``expected_days`` is null.
    """
    end = dates.agg(F.max(F.element_at("dates", -1)).alias("end"))
    last = F.element_at("dates", -1)
    rows = dates.crossJoin(F.broadcast(end)).select(
        "household_key", last.alias("last_purchase_date"), F.datediff("end", last).cast("bigint").alias("days_silent"),
        *_rhythm(F.size("dates") - 1, F.datediff(last, F.col("dates")[0])))
    if model is None:
        return rows.select("household_key", "last_purchase_date", "days_silent", F.lit(None).cast("double").alias("expected_days"))
    fitted = model.stages[-1]
    shape, (known, usual) = 1 / fitted.scale, fitted.coefficients
    typical = F.exp(F.lit(float(fitted.intercept)) + F.col("known") * float(known) + F.col("usual") * float(usual))
    # Half of those silent for s days are back after t more: ((s + t) / typical)^shape = (s / typical)^shape + ln 2.
    silent = F.col("days_silent")
    begun = silent * F.expm1(F.log1p(F.lit(0.6931471805599453) * F.pow(typical / silent, F.lit(shape))) / shape)
    expected = F.when(silent > 0, begun).otherwise(typical * 0.6931471805599453 ** (1 / shape))
    return rows.select("household_key", "last_purchase_date", "days_silent", expected.alias("expected_days"))
