"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from basketworth.plans import descriptive, economics, incremental, ingest, marketing, predictive, probabilistic, reports
from oracle_helpers import compare_frames, duckdb_result

CASES = [
    (descriptive.basket_totals, descriptive.BASKET_TOTALS_SQL),
    (descriptive.customer_summary, descriptive.CUSTOMER_SUMMARY_SQL),
    (descriptive.population_summary, descriptive.POPULATION_SUMMARY_SQL),
    (descriptive.overall_clv, descriptive.OVERALL_CLV_SQL),
    (descriptive.assign_cohort, descriptive.ASSIGN_COHORT_SQL),
    (descriptive.cohort_customer_summary, descriptive.COHORT_CUSTOMER_SUMMARY_SQL),
    (descriptive.cohort_summary, descriptive.COHORT_SUMMARY_SQL),
    (descriptive.cohort_clv, descriptive.COHORT_CLV_SQL),
    (descriptive.monthly_sales, descriptive.MONTHLY_SALES_SQL),
    (descriptive.total_sales, descriptive.TOTAL_SALES_SQL),
    (descriptive.line_dedup, descriptive.LINE_DEDUP_SQL),
    (descriptive.cohort_retention_curve, descriptive.COHORT_RETENTION_CURVE_SQL),
    (probabilistic.rfm_summary, probabilistic.RFM_SUMMARY_SQL),
    (probabilistic.eligible_customers, probabilistic.ELIGIBLE_CUSTOMERS_SQL),
    (probabilistic.nonpositive_monetary, probabilistic.NONPOSITIVE_MONETARY_SQL),
    (probabilistic.frequency_recency_counts, probabilistic.FREQUENCY_RECENCY_COUNTS_SQL),
    (probabilistic.probability_alive, probabilistic.PROBABILITY_ALIVE_SQL),
    (probabilistic.probability_alive_grid, probabilistic.PROBABILITY_ALIVE_GRID_SQL),
    (probabilistic.expected_purchases, probabilistic.EXPECTED_PURCHASES_SQL),
    (probabilistic.expected_average_spend, probabilistic.EXPECTED_AVERAGE_SPEND_SQL),
    (probabilistic.discounted_clv, probabilistic.DISCOUNTED_CLV_SQL),
    (probabilistic.predicted_profit, probabilistic.PREDICTED_PROFIT_SQL),
    (probabilistic.cohort_predicted_clv, probabilistic.COHORT_PREDICTED_CLV_SQL),
    (probabilistic.customer_value_segments, probabilistic.CUSTOMER_VALUE_SEGMENTS_SQL),
    (probabilistic.bgnbd_objective, probabilistic.BGNBD_OBJECTIVE_SQL),
    (probabilistic.gamma_gamma_objective, probabilistic.GAMMA_GAMMA_OBJECTIVE_SQL),
    (predictive.temporal_split, predictive.TEMPORAL_SPLIT_SQL),
    (predictive.holdout_targets, predictive.HOLDOUT_TARGETS_SQL),
    (predictive.recency_feature, predictive.RECENCY_FEATURE_SQL),
    (predictive.frequency_monetary_features, predictive.FREQUENCY_MONETARY_FEATURES_SQL),
    (predictive.transactions_last_month, predictive.TRANSACTIONS_LAST_MONTH_SQL),
    (predictive.transactions_last_2weeks, predictive.TRANSACTIONS_LAST_2WEEKS_SQL),
    (predictive.sales_last_2weeks, predictive.SALES_LAST_2WEEKS_SQL),
    (predictive.feature_table, predictive.FEATURE_TABLE_SQL),
    (predictive.holdout_only_customers, predictive.HOLDOUT_ONLY_CUSTOMERS_SQL),
    (predictive.total_predicted_revenue, predictive.TOTAL_PREDICTED_REVENUE_SQL),
    (predictive.revenue_uplift, predictive.REVENUE_UPLIFT_SQL),
    (predictive.top_customers, predictive.TOP_CUSTOMERS_SQL),
    (predictive.top_customer_lines, predictive.TOP_CUSTOMER_LINES_SQL),
    (predictive.top_commodities_by_count, predictive.TOP_COMMODITIES_BY_COUNT_SQL),
    (predictive.top_commodities_by_sales, predictive.TOP_COMMODITIES_BY_SALES_SQL),
    (predictive.regression_metrics, predictive.REGRESSION_METRICS_SQL),
    (predictive.classification_metrics, predictive.CLASSIFICATION_METRICS_SQL),
    (ingest.landing_parse, ingest.LANDING_PARSE_SQL),
    (ingest.landing_reject_summary, ingest.LANDING_REJECT_SUMMARY_SQL),
    (ingest.landing_ingest, ingest.LANDING_INGEST_SQL),
    (ingest.delivery_value_refresh, ingest.DELIVERY_VALUE_REFRESH_SQL),
    (incremental.silent_household_alerts, incremental.SILENT_HOUSEHOLD_ALERTS_SQL),
    (ingest.enrich_lines_with_catalog, ingest.ENRICH_LINES_WITH_CATALOG_SQL),
    (economics.cohort_payback, economics.COHORT_PAYBACK_SQL),
    (economics.customer_net_value, economics.CUSTOMER_NET_VALUE_SQL),
    (economics.category_affinity, economics.CATEGORY_AFFINITY_SQL),
    (marketing.retention_survival, marketing.RETENTION_SURVIVAL_SQL),
    (marketing.sales_growth_drivers, marketing.SALES_GROWTH_DRIVERS_SQL),
    (reports.descriptive_clv_report, descriptive.COHORT_CLV_SQL),
    (reports.feature_snapshot_write, reports.FEATURE_SNAPSHOT_SQL),
    (incremental.streaming_customer_summary, descriptive.CUSTOMER_SUMMARY_SQL),
    (incremental.streaming_monthly_sales, incremental.STREAMING_MONTHLY_SALES_SQL),
    (incremental.streaming_rfm_summary, probabilistic.RFM_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, query, sql):
    folder = f"{data_root}/sf0.001"
    got = query(spark, folder).toPandas()
    want = duckdb_result(folder, sql)
    assert compare_frames(got, want) == []


@pytest.mark.parametrize("query", [predictive.train_test_split, predictive.stratified_split])
def test_splits_cover_every_feature_household(spark, data_root, query):
    folder = f"{data_root}/sf0.001"
    got = query(spark, folder)
    assert got.count() == predictive.feature_table(spark, folder).count()
    assert {r[0] for r in got.select("split").distinct().collect()} == {"train", "test"}
