import datetime as dt

import pytest

from basketworth.operators import descriptive as d
from basketworth.sources.lines import line_dedup, valid_lines
from fixtures import edge_lines, ts


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_customer_summary_edge(spark):
    got = rows_by(d.customer_summary(edge_lines(spark)), "household_key")
    expected = {1: (81, 4, 48, 12), 2: (0, 2, 10, 5), 3: (57, 2, 4, 2), 4: (0, 1, 9, 9), 5: (5, 6, 6, 1)}
    for hk, (days, freq, total, avg) in expected.items():
        r = got[hk]
        assert (r["time_days"], r["frequency"]) == (days, freq)
        assert r["total_sales"] == pytest.approx(total)
        assert r["avg_sales"] == pytest.approx(avg)


def test_overall_and_cohort_clv_edge(spark):
    overall = d.overall_clv(edge_lines(spark)).first()
    assert overall["households"] == 5
    assert overall["average_sales"] == pytest.approx(5.8)
    assert overall["average_purchase_freq"] == pytest.approx(3)
    assert overall["churn_rate"] == pytest.approx(0.8)
    assert overall["max_days"] == 81
    assert overall["clv_churn_method"] == pytest.approx(3.258427, abs=1e-6)
    assert overall["clv_lifetime_method"] == pytest.approx(58.805556, abs=1e-6)
    cohorts = rows_by(d.cohort_clv(edge_lines(spark)), "start_month")
    assert cohorts["2020-01"]["cohort_size"] == 3
    assert cohorts["2020-01"]["clv_churn_method"] == pytest.approx(5.391912, abs=1e-6)
    assert cohorts["2020-01"]["clv_lifetime_method"] == pytest.approx(81.111111, abs=1e-6)
    assert cohorts["2020-03"]["clv_lifetime_method"] == pytest.approx(19.210526, abs=1e-6)
    assert cohorts["2020-06"]["clv_churn_method"] == pytest.approx(1.348651, abs=1e-6)
    assert cohorts["2020-06"]["clv_lifetime_method"] is None  # zero span: no lifetime CLV


def test_monthly_sales_fills_gaps(spark):
    got = {r["period_end"]: r["sales_value"] for r in d.monthly_sales(edge_lines(spark)).collect()}
    assert [got[k] for k in sorted(got)] == pytest.approx([51, 0, 10, 7, 0, 9])
    assert sorted(got)[0] == dt.date(2020, 1, 31)


def test_dirty_rows_are_dropped_or_collapsed(spark):
    loaded_later = dt.datetime(2020, 8, 1)
    extra = [
        (None, 900, ts("2020-02-01 10:00:00"), 5.0, "MILK", 11, 1, 7, loaded_later),   # guest basket
        (6, 601, None, 5.0, "MILK", 11, 1, 7, loaded_later),                            # no time
        (6, 602, ts("2020-02-01 10:00:00"), None, "MILK", 11, 1, 7, loaded_later),      # no amount
        (6, 603, ts("2020-02-01 10:00:00"), float("nan"), "MILK", 11, 1, 7, loaded_later),
        (1, 101, ts("2020-01-10 23:00:00"), 10.0, "MILK", 11, 1, 7, loaded_later),      # re-sent copy
    ]
    lines = edge_lines(spark, extra)
    assert valid_lines(lines).count() == 17
    assert d.total_sales(lines).first()["total_sales"] == pytest.approx(77)
    deduped = line_dedup(lines)
    assert deduped.count() == 21
    again = line_dedup(deduped)
    assert sorted(repr(tuple(r)) for r in again.collect()) == sorted(repr(tuple(r)) for r in deduped.collect())


def test_assign_cohort_one_month_per_household(spark):
    tagged = d.assign_cohort(edge_lines(spark))
    per = tagged.groupBy("household_key").agg({"start_month": "count"}).count()
    assert per == 5
    assert tagged.select("household_key", "start_month").distinct().count() == 5


def test_empty_table(spark):
    empty = edge_lines(spark).limit(0)
    assert d.customer_summary(empty).count() == 0
    assert d.cohort_clv(empty).count() == 0
    assert d.monthly_sales(empty).count() == 0


def test_cohort_retention_curve_edge(spark):
    loaded_later = dt.datetime(2020, 8, 1)
    resent = [(1, 104, ts("2020-04-01 12:00:00"), 7.0, "MILK", 11, 1, 7, loaded_later)]
    got = {(r["start_month"], r["months_since"]): (r["cohort_size"], r["active_households"],
                                                   r["retention_rate"])
           for r in d.cohort_retention_curve(edge_lines(spark, resent)).collect()}
    # Cohort 2020-01 holds households 1, 2 and 5; only household 1 returns (March, April).
    assert [got[("2020-01", k)][1] for k in range(6)] == [3, 0, 1, 1, 0, 0]
    assert got[("2020-01", 2)][2] == pytest.approx(1 / 3)
    # Household 3 joins in March and returns in May; household 4 joins in the last month.
    assert [got[("2020-03", k)][1] for k in range(4)] == [1, 0, 1, 0]
    assert got[("2020-06", 0)] == (1, 1, 1.0)
    assert len(got) == 6 + 4 + 1
    assert d.cohort_retention_curve(edge_lines(spark).limit(0)).count() == 0
