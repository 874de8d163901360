"""Features at the last line, scoring with saved models, and the backtest."""

import datetime as dt

from pyspark.sql import functions as F
from basketworth.operators import features as fe
from basketworth.sources.lines import read_basket_lines, valid_rows
from fixtures import edge_lines

FEW = {"num_trees": 2, "max_depth": 2}


def test_current_features_count_windows_back_from_the_last_line(spark):
    rows = {r.household_key: r for r in fe.current_features(edge_lines(spark)).collect()}
    # The last line is at 2020-06-30 12:00, of household 4.
    assert rows[4][1:] == (0, 1, 9.0, 9.0, 1, 1, 9.0)
    assert rows[3][1:] == (-60, 2, 4.0, 2.0, 0, 0, 0.0)
    assert rows[1].frequency == 6 and rows[1].sales_value_sum == 48.0


def test_current_features_equal_the_feature_table_right_after_the_last_history_line(spark, data_root):
    lines = read_basket_lines(spark, f"{data_root}/sf0.001")
    end = valid_rows(lines).agg(F.max("timestamp")).first()[0]
    got = fe.current_features(lines).drop("transactions_last_month", "transactions_last_2weeks", "sales_value_last_2weeks")
    want = fe.feature_table(lines, cutoff=end + dt.timedelta(seconds=1)).select(got.columns)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
