import itertools

import pytest
from pyspark.sql import functions as F
from basketworth.operators.ranking import global_rank, group_rank, running_totals


def test_global_rank_is_total_order(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("score"), F.col("id").alias("household_key"))
    ranked = global_rank(df, [F.col("score").desc(), F.col("household_key").asc()], partitions=7).collect()
    expected = sorted(((r["score"], r["household_key"]) for r in ranked), key=lambda t: (-t[0], t[1]))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [(r["score"], r["household_key"]) for r in by_rank] == expected
    assert [r["rank"] for r in by_rank] == list(range(1, 501))


def test_group_rank_and_running_totals(spark):
    df = spark.range(0, 100).select((F.col("id") % 3).alias("g"), F.col("id").alias("k"),
                                    (F.col("id") * 0.5).alias("v"))
    ranked = group_rank(df, "g", [F.col("k")], name="pos").collect()
    for r in ranked:
        assert r["pos"] == r["k"] // 3 + 1
    sums = {r["k"]: r["cum"] for r in running_totals(df, [F.col("k")], {"cum": "v"}, partitions=5).collect()}
    assert sums[99] == pytest.approx(sum(i * 0.5 for i in range(100)))
    assert sums[10] == pytest.approx(sum(i * 0.5 for i in range(11)))
