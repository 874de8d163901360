"""Time-split behaviour features and holdout targets.

``cutoff`` defaults to the latest valid timestamp minus exactly the horizon.
History (``in``) is every valid line before the cutoff; holdout (``out``) is
every valid line from the cutoff on (up to cutoff + horizon, inclusive) of a
household that has history.  Look-back windows count back from the cutoff,
while recency is measured against the latest history purchase overall.

All seven features and both targets come from one fused plan:

1. valid lines, hash-partitioned on (household, timestamp) -- the shared
   card's rows spread over its thousands of distinct times;
2. de-duplication, then ``(household, timestamp, amount)`` groups (the
   de-duplicated two-week spend counts each such group once), then
   ``(household, timestamp)`` groups -- all on that one exchange;
3. one conditional aggregate per household over the reduced rows, with
   map-side partial aggregation.

The separate feature queries are projections of that household table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworth.functions.money import exact, exact_sum
from basketworth.functions.timeparts import days_before, elapsed_days
from basketworth.session import dealt
from basketworth.sources.lines import CORE_COLUMNS, IDENTITY_COLUMNS, valid_rows

HORIZON_DAYS = 90
MONTH_WINDOW_DAYS = 28
TWO_WEEK_WINDOW_DAYS = 14

FEATURES = ["recency", "frequency", "sales_value_sum", "sales_value_mean",
            "transactions_last_month", "transactions_last_2weeks", "sales_value_last_2weeks"]
TARGETS = ["sales_90_value", "sales_90_flag"]
FEATURE_TABLE_COLUMNS = ["household_key", *FEATURES, *TARGETS]


def _dedup_lines(lines: DataFrame) -> DataFrame:
    return dealt(valid_rows(lines).select(*IDENTITY_COLUMNS), "household_key", "timestamp").distinct()


def time_literal(time: dt.datetime) -> Column:
    """A time without zone; by way of text, so that no machine's time zone shifts it."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def cutoff_frame(lines: DataFrame, horizon_days: int = HORIZON_DAYS,
                 cutoff: dt.datetime | None = None) -> DataFrame:
    """One row holding the cutoff (latest valid time minus the horizon, unless given)."""
    if cutoff is not None:
        return lines.sparkSession.range(1).select(
            time_literal(cutoff).alias("cutoff"))
    return valid_rows(lines).agg(days_before(F.max("timestamp"), horizon_days).alias("cutoff"))


def history_end(lines: DataFrame, horizon_days: int = HORIZON_DAYS,
                cutoff: dt.datetime | None = None) -> DataFrame:
    """One row with the cutoff and the last valid time before it.

    Repeated lines cannot change a maximum, so this needs no shuffle of lines.
    """
    cut = cutoff_frame(lines, horizon_days, cutoff)
    history = valid_rows(lines).select("timestamp").crossJoin(F.broadcast(cut)).where(F.col("timestamp") < F.col("cutoff"))
    return cut.crossJoin(history.agg(F.max("timestamp").alias("last_history")))


def _recent(lines: DataFrame, horizon_days: int, window_days: int) -> DataFrame:
    """Valid rows in the last days before the cutoff, cut out before anything is shuffled."""
    cut = cutoff_frame(lines, horizon_days)
    since = days_before(F.col("cutoff"), window_days)
    return valid_rows(lines).crossJoin(F.broadcast(cut)).where((F.col("timestamp") >= since) & (F.col("timestamp") < F.col("cutoff")))


def _purchase_times(rows: DataFrame, name: str) -> DataFrame:
    times = rows.select("household_key", "timestamp").distinct()
    return times.groupBy("household_key").agg(F.count(F.lit(1)).alias(name))


def _time_totals(lines: DataFrame) -> DataFrame:
    """Lines and amounts of each purchase time; ``distinct_sales`` counts equal amounts of one time once."""
    groups = (_dedup_lines(lines)
              .groupBy("household_key", "timestamp", "sales_value")
              .agg(F.count(F.lit(1)).alias("n")))
    return groups.groupBy("household_key", "timestamp").agg(
        F.sum("n").alias("n"),
        F.sum(exact(F.col("n") * F.col("sales_value"))).alias("sales"),
        F.sum(exact("sales_value")).alias("distinct_sales"))


def current_features(lines: DataFrame) -> DataFrame:
    """The seven features of every household at the last valid time, from all lines up to and including it."""
    end = valid_rows(lines).agg(F.max("timestamp").alias("end"))
    ts = F.col("timestamp")

    def recent(days: int) -> Column:
        return ts >= days_before(F.col("end"), days)

    return _time_totals(lines).crossJoin(F.broadcast(end)).groupBy("household_key").agg(
        (-elapsed_days(F.max(ts), F.first("end"))).alias("recency"),
        F.sum("n").alias("frequency"),
        F.sum("sales").cast("double").alias("sales_value_sum"),
        (F.sum("sales").cast("double") / F.sum("n")).alias("sales_value_mean"),
        F.count(F.when(recent(MONTH_WINDOW_DAYS), 1)).alias("transactions_last_month"),
        F.count(F.when(recent(TWO_WEEK_WINDOW_DAYS), 1)).alias("transactions_last_2weeks"),
        F.coalesce(F.sum(F.when(recent(TWO_WEEK_WINDOW_DAYS), F.col("distinct_sales"))).cast("double"), F.lit(0.0))
        .alias("sales_value_last_2weeks"))


def household_activity(lines: DataFrame, horizon_days: int = HORIZON_DAYS,
                       cutoff: dt.datetime | None = None, dedupe: bool = True) -> DataFrame:
    """Per household: history and holdout aggregates around the cutoff.

    Columns: household_key, cutoff, in_lines, in_sales, last_in_ts, tx_28,
    tx_14, sales_14, out_lines, out_sales, all_lines, all_sales, first_ts.
    With an explicit ``cutoff`` the holdout ends at cutoff + horizon
    (inclusive) and the time filter is a literal that reaches the scan.
    """
    source = lines
    if cutoff is not None:
        # Lines after the holdout window never matter; a literal bound prunes the scan.
        source = lines.where(F.col("timestamp") <= time_literal(cutoff + dt.timedelta(days=horizon_days)))
    per_time = _time_totals(source)
    cut = history_end(source, horizon_days, cutoff)
    ts = F.col("timestamp")
    c = F.col("cutoff")
    with_cut = per_time.crossJoin(F.broadcast(cut))
    is_in = ts < c
    is_out = (ts >= c) & (ts <= c + F.make_dt_interval(F.lit(horizon_days))) if cutoff is not None \
        else ts >= c
    in28 = is_in & (ts >= days_before(c, MONTH_WINDOW_DAYS))
    in14 = is_in & (ts >= days_before(c, TWO_WEEK_WINDOW_DAYS))
    two_week_amount = F.col("distinct_sales") if dedupe else F.col("sales")

    def s(cond: Column, value: Column) -> Column:
        return F.sum(F.when(cond, value)).cast("double")

    return with_cut.groupBy("household_key").agg(
        F.first("cutoff").alias("cutoff"),
        F.first("last_history").alias("last_history"),
        F.coalesce(F.sum(F.when(is_in, F.col("n"))), F.lit(0)).alias("in_lines"),
        s(is_in, F.col("sales")).alias("in_sales"),
        F.max(F.when(is_in, ts)).alias("last_in_ts"),
        F.count(F.when(in28, F.lit(1))).alias("tx_28"),
        F.count(F.when(in14, F.lit(1))).alias("tx_14"),
        s(in14, two_week_amount).alias("sales_14"),
        F.coalesce(F.sum(F.when(is_out, F.col("n"))), F.lit(0)).alias("out_lines"),
        s(is_out, F.col("sales")).alias("out_sales"),
        F.sum("n").alias("all_lines"),
        F.sum("sales").cast("double").alias("all_sales"),
        F.min("timestamp").alias("first_ts"),
    )


def feature_table_from_activity(activity: DataFrame, with_cutoff: bool = False) -> DataFrame:
    """Seven features and two targets for every household with history; gaps are 0."""
    hist = activity.where(F.col("in_lines") > 0)
    out = hist.select(
        *(["cutoff"] if with_cutoff else []),
        "household_key",
        (-elapsed_days(F.col("last_in_ts"), F.col("last_history"))).alias("recency"),
        F.col("in_lines").cast("bigint").alias("frequency"),
        F.col("in_sales").alias("sales_value_sum"),
        (F.col("in_sales") / F.col("in_lines")).alias("sales_value_mean"),
        F.col("tx_28").cast("bigint").alias("transactions_last_month"),
        F.col("tx_14").cast("bigint").alias("transactions_last_2weeks"),
        F.coalesce(F.col("sales_14"), F.lit(0.0)).alias("sales_value_last_2weeks"),
        F.coalesce(F.col("out_sales"), F.lit(0.0)).alias("sales_90_value"),
        F.when(F.col("out_lines") > 0, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("sales_90_flag"),
    )
    return out


def feature_table(lines: DataFrame, horizon_days: int = HORIZON_DAYS,
                  cutoff: dt.datetime | None = None, dedupe: bool = True,
                  with_cutoff: bool = False) -> DataFrame:
    """One row per history household: seven features and the two holdout targets."""
    return feature_table_from_activity(household_activity(lines, horizon_days, cutoff, dedupe),
                                       with_cutoff)


def recency_feature(lines: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    end = history_end(lines, horizon_days)
    history = valid_rows(lines).crossJoin(F.broadcast(end)).where(F.col("timestamp") < F.col("cutoff"))
    last = history.groupBy("household_key").agg(F.max("timestamp").alias("last"), F.first("last_history").alias("last_history"))
    return last.select("household_key", (-elapsed_days(F.col("last"), F.col("last_history"))).alias("recency"))


def frequency_monetary_features(lines: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    return feature_table(lines, horizon_days).select(
        "household_key", "frequency", "sales_value_sum", "sales_value_mean")


def transactions_last_month(lines: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    return _purchase_times(_recent(lines, horizon_days, MONTH_WINDOW_DAYS), "transactions_last_month")


def transactions_last_2weeks(lines: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    return _purchase_times(_recent(lines, horizon_days, TWO_WEEK_WINDOW_DAYS), "transactions_last_2weeks")


def sales_last_2weeks(lines: DataFrame, horizon_days: int = HORIZON_DAYS,
                      dedupe: bool = True) -> DataFrame:
    same_sale = ["household_key", "timestamp", "sales_value"] if dedupe else IDENTITY_COLUMNS
    sales = _recent(lines, horizon_days, TWO_WEEK_WINDOW_DAYS).select(*same_sale).distinct()
    return sales.groupBy("household_key").agg(exact_sum("sales_value").alias("sales_value_last_2weeks"))


def holdout_targets(lines: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    return (household_activity(lines, horizon_days)
            .where((F.col("in_lines") > 0) & (F.col("out_lines") > 0))
            .select("household_key", F.col("out_sales").alias("sales_90_value"),
                    F.lit(1).cast("int").alias("sales_90_flag")))


def holdout_only_customers(lines: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Households whose every valid line is at or after the cutoff."""
    return (household_activity(lines, horizon_days).where(F.col("in_lines") == 0)
            .select("household_key", F.col("all_lines").cast("bigint").alias("lines"),
                    F.col("all_sales").alias("sales_value"), F.col("first_ts").alias("first_timestamp")))


def temporal_split(lines: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Valid lines labelled 'in' (before cutoff) or 'out' (holdout of history households)."""
    valid = valid_rows(lines).select(*IDENTITY_COLUMNS).distinct()
    cut = cutoff_frame(lines, horizon_days)
    with_cut = valid.crossJoin(F.broadcast(cut))
    history_households = (with_cut.where(F.col("timestamp") < F.col("cutoff"))
                          .select("household_key").distinct())
    labelled = with_cut.withColumn(
        "period", F.when(F.col("timestamp") < F.col("cutoff"), F.lit("in")).otherwise(F.lit("out")))
    return labelled.join(history_households, "household_key", "left_semi").select(*CORE_COLUMNS, "period")
