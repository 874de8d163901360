import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketworth.operators import descriptive as d
from basketworth.operators import rfm
from basketworth.plans import incremental
from basketworth.sources.lines import LINE_SCHEMA, read_basket_lines
from basketworth.streaming import queries as sq
from basketworth.streaming.incremental import CustomerSummaryStore, PurchaseGapStore, RfmStore, upsert_by_load_date
from fixtures import edge_lines


def _rows(df, key="household_key"):
    return {r[key]: tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()}


@pytest.fixture(scope="module")
def small_lines(spark, data_root):
    """The smallest line table restricted to its first six load dates (re-sent copies included)."""
    lines = read_basket_lines(spark, f"{data_root}/sf0.001")
    dates = [r[0] for r in lines.select(F.to_date("loaded_at")).distinct().orderBy(1).limit(6).collect()]
    return lines.where(F.to_date("loaded_at") <= F.lit(dates[-1])).cache()


def test_upsert_equals_recomputation_after_each_batch(spark, small_lines, scratch_dir):
    store = CustomerSummaryStore(spark, os.path.join(scratch_dir, "store"))
    dates = [r[0] for r in small_lines.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").collect()]
    for day in dates:
        store.merge(small_lines.where(F.to_date("loaded_at") == F.lit(day)), label=day.isoformat())
        so_far = small_lines.where(F.to_date("loaded_at") <= F.lit(day))
        assert _rows(store.summary()) == _rows(d.customer_summary(so_far))


def test_resent_batch_and_restart_never_double_count(spark, small_lines, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    store = upsert_by_load_date(spark, small_lines, root)
    expected = _rows(d.customer_summary(small_lines))
    assert _rows(store.summary()) == expected
    # the same feed again (a rerun) adds nothing
    again = upsert_by_load_date(spark, small_lines, root)
    assert _rows(again.summary()) == expected
    # a batch whose files were written but whose commit never happened is redone cleanly
    store = CustomerSummaryStore(spark, root)
    n = store.last_batch() + 1
    late = small_lines.limit(20).withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 40 DAYS"))
    first_month = late.select(F.date_format(F.min("timestamp"), "yyyy-MM")).first()[0]
    attempt_dir = os.path.join(root, "seen", f"line_month={first_month}", f"batch={n:09d}-deadbeef")
    late.drop("loaded_at").write.parquet(attempt_dir)  # debris of a failed attempt, never committed
    store.merge(late, label="resent")
    assert _rows(store.summary()) == expected


def test_streaming_customer_summary_and_rfm_restart(spark, small_lines, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    by_day = [r[0] for r in small_lines.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").collect()]
    for i, day in enumerate(by_day[:3]):
        small_lines.where(F.to_date("loaded_at") == F.lit(day)).coalesce(1).write.parquet(
            os.path.join(src, f"part{i}"))
    work = os.path.join(scratch_dir, "work")
    lines_glob = "*.parquet"
    first = sq.run_customer_summary(spark, src + "/*", work, lines_glob, max_files_per_trigger=1)
    so_far = small_lines.where(F.to_date("loaded_at") <= F.lit(by_day[2]))
    assert _rows(first) == _rows(d.customer_summary(so_far))
    for i, day in enumerate(by_day[3:], start=3):
        small_lines.where(F.to_date("loaded_at") == F.lit(day)).coalesce(1).write.parquet(
            os.path.join(src, f"part{i}"))
    resumed = sq.run_customer_summary(spark, src + "/*", work, lines_glob, max_files_per_trigger=1)
    assert _rows(resumed) == _rows(d.customer_summary(small_lines))
    rfm_work = os.path.join(scratch_dir, "rfm")
    streamed = sq.run_rfm_summary(spark, src + "/*", rfm_work, lines_glob, max_files_per_trigger=2)
    assert _rows(streamed) == _rows(rfm.rfm_summary(small_lines))


def test_streaming_monthly_sales_counts_late_rows(spark, small_lines, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    small_lines.coalesce(1).write.parquet(os.path.join(src, "a"))
    late = small_lines.limit(10).withColumn("loaded_at", F.lit(dt.datetime(2025, 2, 1)).cast("timestamp_ntz"))
    work = os.path.join(scratch_dir, "work")
    sq.run_monthly_sales(spark, src + "/*", work)
    late.coalesce(1).write.parquet(os.path.join(src, "b"))  # re-sent copies arriving late
    final = sq.run_monthly_sales(spark, src + "/*", work)
    expected = d.valid_lines(small_lines).groupBy(F.last_day(F.to_date("timestamp")).alias("period_end")).agg(
        F.sum("sales_value").alias("sales_value"))
    got = {r["period_end"]: r["sales_value"] for r in final.collect()}
    want = {r["period_end"]: r["sales_value"] for r in expected.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_late_line_moving_the_first_basket_is_recomputed(spark, scratch_dir):
    from basketworth.streaming.incremental import RfmStore
    from fixtures import edge_lines, ts

    base = edge_lines(spark)
    later = dt.datetime(2020, 9, 1)
    # a later line of household 2's first basket, and a new earliest day for household 5
    extra = spark.createDataFrame(
        [(2, 201, ts("2020-01-20 09:30:00"), 1.5, "MILK", 11, 1, 7, later),
         (5, 500, ts("2019-12-31 10:00:00"), 4.0, "BREAD", 12, 1, 7, later)], base.schema)
    store = CustomerSummaryStore(spark, os.path.join(scratch_dir, "cs"))
    store.merge(base)
    store.merge(extra)
    assert _rows(store.summary()) == _rows(d.customer_summary(base.unionByName(extra)))
    rstore = RfmStore(spark, os.path.join(scratch_dir, "rfm"))
    rstore.merge(base)
    rstore.merge(extra)
    assert _rows(rstore.rfm()) == _rows(rfm.rfm_summary(base.unionByName(extra)))


def test_a_basket_over_a_month_end_is_one_basket(spark, scratch_dir):
    """The line before midnight may arrive first or last."""
    def line(text, value, loaded):
        return (1, 7, dt.datetime.fromisoformat(text), value, "MILK", 1, 1, 1, dt.datetime.fromisoformat(loaded))

    before, after = ("2023-01-31 23:59:00", 1.0), ("2023-02-01 00:00:00", 2.0)
    for name, (first, second) in {"a": (before, after), "b": (after, before)}.items():
        lines = spark.createDataFrame([line(*first, "2023-02-02"), line(*second, "2023-02-03")], LINE_SCHEMA)
        row = upsert_by_load_date(spark, lines, os.path.join(scratch_dir, name)).summary().first()
        assert (row["frequency"], row["total_sales"]) == (1, 3.0)


def test_rows_that_arrive_later_on_a_merged_date_count(spark, scratch_dir):
    rows = [(1, k, dt.datetime(2023, 1, k), 5.0 + 2 * (k - 1), "MILK", 1, 1, 1, dt.datetime(2023, 2, 1)) for k in (1, 2)]
    upsert_by_load_date(spark, spark.createDataFrame(rows[:1], LINE_SCHEMA), scratch_dir)
    assert upsert_by_load_date(spark, spark.createDataFrame(rows, LINE_SCHEMA), scratch_dir).summary().first()["total_sales"] == 12.0


def test_a_purchase_and_its_return_leave_nothing(spark, scratch_dir):
    """Money is kept exactly, however it arrives: 0.1 + 0.2 - 0.3 is 0."""
    rows = [(1, 1, "2024-01-01 10:00:00", 5.0), (1, 2, "2024-01-02 10:00:00", 0.1), (1, 2, "2024-01-02 10:01:00", 0.2), (1, 3, "2024-01-02 12:00:00", -0.3)]
    loaded = dt.datetime(2024, 2, 1)
    lines = [spark.createDataFrame([(h, b, dt.datetime.fromisoformat(t), v, "x", 1, 1, 1, loaded)], LINE_SCHEMA) for h, b, t, v in rows]
    rfm, summary = RfmStore(spark, f"{scratch_dir}/rfm"), CustomerSummaryStore(spark, f"{scratch_dir}/summary")
    for line in lines:
        rfm.merge(line)
        summary.merge(line)
    assert rfm.rfm().first()["monetary_value"] == 0.0
    assert summary.summary().first()["total_sales"] == 5.0


def _silent(days_of):
    """Open alerts worked out from each household's purchase dates in plain Python."""
    today, found = max(max(d) for d in days_of.values() if d), {}
    for household, days in days_of.items():
        days = sorted(days)
        gaps = [(b - a).days for a, b in zip(days, days[1:], strict=False)]
        if gaps and days[-1] + dt.timedelta(max(gaps) + 1) <= today:
            found[household] = (household, days[-1], max(gaps), days[-1] + dt.timedelta(max(gaps) + 1))
    return found


def test_silent_households_after_each_batch(spark, scratch_dir):
    # Made-up purchase days: (household, day of the year), in order of arrival.
    batches = [
        [(1, 10), (1, 15), (2, 10), (3, 12), (None, 90)],
        [(4, 40), (4, 41)],             # time passes: household 1 is overdue
        [(1, 30), (2, 13), (4, 41)],    # late: 1 has a longer gap now, 2 gets its first one
        [(2, 60), (1, 5), (1, 10)],     # 2 buys again; 1 gets an earlier first date
        [(1, 12), (1, 22), (5, 61)],    # late dates part the gaps of household 1
    ]
    store, days_of = PurchaseGapStore(spark, os.path.join(scratch_dir, "gaps")), {}
    for number, batch in enumerate(batches):
        rows = [(h, 7, dt.datetime(2024, 1, 1, 9) + dt.timedelta(day - 1), 1.5, "X", 1, 1, 1, dt.datetime(2024, 12, 1)) for h, day in batch]
        store.merge(spark.createDataFrame(rows, LINE_SCHEMA), batch_number=number)
        for household, _, time, *_ in rows:
            if household:
                days_of.setdefault(household, set()).add(time.date())
        assert {r[0]: tuple(r) for r in store.alerts().collect()} == _silent(days_of)


def test_silent_household_stream_resumes(spark, small_lines, scratch_dir):
    src, work = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "work")
    small_lines.where("household_key % 2 = 0").coalesce(1).write.parquet(os.path.join(src, "a"))
    sq.run_silent_household_alerts(spark, src + "/*", work)
    small_lines.where("household_key % 3 > 0").coalesce(1).write.parquet(os.path.join(src, "b"))
    got = sq.run_silent_household_alerts(spark, src + "/*", work)
    days_of = {}
    for household, day in small_lines.where("(household_key % 2 = 0 or household_key % 3 > 0) and timestamp is not null and not isnan(sales_value)").select("household_key", F.to_date("timestamp")).collect():
        days_of.setdefault(household, set()).add(day)
    assert {r[0]: tuple(r) for r in got.collect()} == _silent(days_of)


def _line_folder(spark, lines, scratch_dir):
    """A data folder whose line table is a folder of several files."""
    lines.repartition(3).write.parquet(os.path.join(scratch_dir, "basket_lines.parquet"))
    return scratch_dir


def test_alerts_from_a_folder_of_line_files(spark, scratch_dir):
    days_of = {1: {dt.date(2024, 1, 1), dt.date(2024, 1, 3)}, 2: {dt.date(2024, 2, 1)}}
    rows = [(h, 7, dt.datetime(d.year, d.month, d.day, 9), 1.5, "X", 1, 1, 1, dt.datetime(2024, 12, 1)) for h, days in days_of.items() for d in days]
    got = incremental.silent_household_alerts(spark, _line_folder(spark, spark.createDataFrame(rows, LINE_SCHEMA), scratch_dir))
    assert {r[0]: tuple(r) for r in got.collect()} == _silent(days_of)


def test_customer_summary_from_a_folder_of_line_files(spark, scratch_dir):
    lines = edge_lines(spark)
    assert _rows(incremental.streaming_customer_summary(spark, _line_folder(spark, lines, scratch_dir))) == _rows(d.customer_summary(lines))


def test_monthly_sales_from_a_folder_of_line_files(spark, scratch_dir):
    got = incremental.streaming_monthly_sales(spark, _line_folder(spark, edge_lines(spark), scratch_dir))
    assert {r["period_end"].month: r["sales_value"] for r in got.collect()} == {1: 51.0, 3: 10.0, 4: 7.0, 5: 0.0, 6: 9.0}


def test_rfm_summary_from_a_folder_of_line_files(spark, scratch_dir):
    lines = edge_lines(spark)
    assert _rows(incremental.streaming_rfm_summary(spark, _line_folder(spark, lines, scratch_dir))) == _rows(rfm.rfm_summary(lines))
