"""Outputs that replace what an earlier run wrote."""

import datetime as dt

from pyspark.sql import functions as F

from basketworth.plans import reports
from basketworth.sources.lines import read_basket_lines


def test_a_second_run_leaves_one_equal_copy(spark, data_root, scratch_dir):
    lines = read_basket_lines(spark, f"{data_root}/sf0.001")
    found = []
    for seed in (1, 2):
        reports.descriptive_report(lines.orderBy(F.rand(seed)).repartition(seed + 2), scratch_dir)
        found.append({t: sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/{t}").collect()), key=str)
                      for t in ("monthly_sales", "customer_summary", "overall_clv", "cohort_clv")})
    assert found[0] == found[1] and len(found[0]["overall_clv"]) == 1


def test_a_snapshot_replaces_only_its_own_cutoff(spark, data_root, scratch_dir):
    lines = read_basket_lines(spark, f"{data_root}/sf0.001")
    first, second = (reports.write_feature_snapshot(lines, scratch_dir, cutoff=dt.datetime(2024, month, 1)).count() for month in (6, 7))
    reports.write_feature_snapshot(lines, scratch_dir, cutoff=dt.datetime(2024, 7, 1))
    stored = {str(r["cutoff_date"]): r["count"] for r in spark.read.parquet(scratch_dir).groupBy("cutoff_date").count().collect()}
    assert stored == {"2024-06-01": first, "2024-07-01": second}
