"""Shuffles of the line table start finely, however few partitions a session is set to."""

import pytest

from basketworth import session as settings
from basketworth.operators.rfm import daily_totals
from basketworth.plans import descriptive, economics, probabilistic
from basketworth.session import SHUFFLE_START_CONF
from basketworth.sources.lines import line_dedup, valid_lines
from fixtures import edge_lines


@pytest.mark.parametrize("query", [
    probabilistic.bgnbd_objective,
    probabilistic.bgnbd_parameter_recovery,
    probabilistic.bgnbd_summary,
    probabilistic.customer_value_segments,
    probabilistic.discounted_clv,
    probabilistic.eligible_customers,
    descriptive.line_dedup,
    economics.customer_net_value,
])
def test_few_shuffle_partitions_do_not_make_large_tasks(spark, scratch_dir, query):
    edge_lines(spark).write.parquet(f"{scratch_dir}/basket_lines.parquet")
    costs = spark.createDataFrame([(1, "web", 2.0)], "household_key long, channel string, acquisition_cost double")
    costs.write.parquet(f"{scratch_dir}/acquisition_costs.parquet")
    session = spark.newSession()
    session.conf.unset(SHUFFLE_START_CONF)
    session.conf.set("spark.sql.shuffle.partitions", "2")
    query(session, scratch_dir)
    assert session.conf.get(SHUFFLE_START_CONF) == "200"


@pytest.mark.parametrize("step", [daily_totals, line_dedup, valid_lines])
def test_line_shuffles_get_more_partitions_as_the_table_grows(spark, monkeypatch, step):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    lines = edge_lines(session)
    monkeypatch.setattr(settings, "_bytes_read", lambda df: 80 << 20)
    assert step(lines).rdd.getNumPartitions() == 10


@pytest.mark.parametrize("query", [
    probabilistic.bgnbd_parameter_recovery,
    probabilistic.bgnbd_summary,
    probabilistic.customer_value_segments,
    probabilistic.discounted_clv,
    probabilistic.eligible_customers,
    descriptive.line_dedup,
    economics.customer_net_value,
])
def test_queries_size_their_line_shuffles_by_the_table(spark, scratch_dir, monkeypatch, query):
    edge_lines(spark).write.parquet(f"{scratch_dir}/basket_lines.parquet")
    costs = spark.createDataFrame([(1, "web", 2.0)], "household_key long, channel string, acquisition_cost double")
    costs.write.parquet(f"{scratch_dir}/acquisition_costs.parquet")
    sizes, estimate = [], settings._bytes_read
    monkeypatch.setattr(settings, "_bytes_read", lambda df: sizes.append(estimate(df)) or sizes[-1])
    query(spark, scratch_dir)
    assert sizes and all(0 < size < 1 << 20 for size in sizes)
