import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from basketworth.operators import features as fe
from basketworth.operators import rfm
from basketworth.sources.lines import LINE_SCHEMA
from fixtures import edge_lines


def by_key(df):
    return {r["household_key"]: r.asDict() for r in df.collect()}


def test_rfm_edge(spark):
    got = by_key(rfm.rfm_summary(edge_lines(spark)))
    expected = {1: (3, 82, 172, 11), 2: (0, 0, 162, 0), 3: (1, 58, 118, 0), 4: (0, 0, 0, 0), 5: (5, 5, 181, 1)}
    for hk, (x, rec, T, m) in expected.items():
        r = got[hk]
        assert (r["frequency"], r["recency"], r["T"]) == (x, rec, T)
        assert r["monetary_value"] == pytest.approx(m)
    eligible = {r["household_key"] for r in rfm.eligible_customers(rfm.rfm_summary(edge_lines(spark))).collect()}
    assert eligible == {1, 5}


def test_rfm_laws(spark, data_root):
    from basketworth.sources.lines import read_basket_lines

    table = rfm.rfm_summary(read_basket_lines(spark, f"{data_root}/sf0.001"))
    bad = table.where("recency < 0 OR recency > T OR (frequency = 0 AND recency <> 0)").count()
    assert bad == 0
    parts = (rfm.eligible_customers(table).count() + rfm.nonpositive_monetary(table).count())
    assert parts == table.count()


def test_feature_table_edge(spark):
    got = by_key(fe.feature_table(edge_lines(spark)))
    assert set(got) == {1, 2, 3, 5}  # household 4 buys only in the holdout
    expected = {
        1: (0, 5, 41, 8.2, 1, 1, 3, 7, 1),
        2: (-64, 2, 10, 5, 0, 0, 0, 0, 0),
        3: (-20, 1, 4, 4, 1, 0, 0, 0, 1),
        5: (-78, 6, 6, 1, 0, 0, 0, 0, 0),
    }
    for hk, values in expected.items():
        row = got[hk]
        actual = tuple(row[c] for c in fe.FEATURES + fe.TARGETS)
        assert actual == pytest.approx(values)


def test_two_week_spend_without_dedupe(spark):
    got = by_key(fe.sales_last_2weeks(edge_lines(spark), dedupe=False))
    assert got[1]["sales_value_last_2weeks"] == pytest.approx(6)
    got = by_key(fe.sales_last_2weeks(edge_lines(spark)))
    assert got[1]["sales_value_last_2weeks"] == pytest.approx(3)


def test_holdout_only_and_targets(spark):
    only = by_key(fe.holdout_only_customers(edge_lines(spark)))
    assert set(only) == {4}
    assert only[4]["lines"] == 1 and only[4]["sales_value"] == pytest.approx(9)
    targets = by_key(fe.holdout_targets(edge_lines(spark)))
    assert targets[3]["sales_90_flag"] == 1 and targets[3]["sales_90_value"] == 0


def test_holdout_amounts_never_change_features(spark):
    from pyspark.sql import functions as F

    lines = edge_lines(spark)
    cutoff = fe.cutoff_frame(lines).first()["cutoff"]
    edited = lines.withColumn(
        "sales_value", F.when(F.col("timestamp") >= F.lit(cutoff).cast("timestamp_ntz"),
                              F.col("sales_value") + 100).otherwise(F.col("sales_value")))
    a = by_key(fe.feature_table(lines))
    b = by_key(fe.feature_table(edited))
    for hk in a:
        assert [a[hk][c] for c in fe.FEATURES] == [b[hk][c] for c in fe.FEATURES]


def test_temporal_split_labels(spark):
    split = fe.temporal_split(edge_lines(spark))
    counts = {r["period"]: r["count"] for r in split.groupBy("period").count().collect()}
    assert counts == {"in": 14, "out": 2}


def test_a_purchase_and_its_return_cancel_out(spark):
    """200 amounts, each bought, bought again and returned: nobody has repeat spend."""
    rows = []
    for k in range(200):
        amount = round(0.07 + 0.84 * k, 2)
        for day, value in ((1, 1.26 + k / 100), (2, amount), (2, 0.1), (3, -amount), (3, -0.1)):
            rows.append((k, 10 * k + day, dt.datetime(2023, 1, day), value, "MILK", 1, 1, 1, dt.datetime(2023, 2, 1)))
    got = rfm.rfm_summary(spark.createDataFrame(rows, LINE_SCHEMA))
    assert rfm.nonpositive_monetary(got).count() == 200
    assert rfm.eligible_customers(got).count() == 0


def test_a_given_cutoff_is_the_same_in_every_time_zone(spark):
    old = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        cut = fe.cutoff_frame(edge_lines(spark), cutoff=dt.datetime(2020, 4, 1, 12)).select(F.col("cutoff").cast("string")).first()[0]
    finally:
        os.environ.pop("TZ")
        if old is not None:
            os.environ["TZ"] = old
        time.tzset()
    assert cut == "2020-04-01 12:00:00"
