import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from basketworth.plans.ingest import ingest_landing
from basketworth.sources import landing
from basketworth.sources.catalog import enrich_lines_with_catalog
from basketworth.sources.csv import read_lines_csv
from basketworth.sources.profile import table_profile
from fixtures import edge_lines


def _raw(spark, rows):
    return spark.createDataFrame(rows, landing.LANDING_SCHEMA)


# Made-up export rows covering each accepted and rejected text form.
RAW_ROWS = [
    ("f1.csv", 2, " 300001 ", "27150000000", "2024-10-17 10:00:00", "2.99", "RICE", "882949"),
    ("f1.csv", 3, "300002", "+27150000001", "2024-10-17T10:00:00.123", " 4.5", "CAT FOOD", ""),
    ("f1.csv", 4, "NULL", "27150000002", "2024-10-17 10:00:00", "3", "X", "1"),
    ("f1.csv", 5, "300003", "", "2024-10-17 10:00:00", "3", "X", "1"),
    ("f1.csv", 6, "300004", "27150000003", "2024-02-30 10:00:00", "3", "X", "1"),
    ("f2.csv", 2, "300005", "27150000004", "17/10/2024 10:00", "3", "X", "1"),
    ("f2.csv", 3, "300006", "27150000005", "2024-10-17 10:00:00", "1,234.50", "X", "1"),
    ("f2.csv", 4, "300007", "27150000006", "2024-10-17 10:00:00", "NaN", None, "1"),
    ("f2.csv", 5, "300008", "27150000007", "not recorded", "#VALUE!", "X", "1"),
    ("f2.csv", 6, "300009", "27150000008", "2024-10-17 10:00:00", "-12.3456", "X", "abc"),
]


def test_landing_parse_rules(spark):
    parsed = {r["line_no"] + (100 if r["source_file"] == "f2.csv" else 0): r
              for r in landing.parse_landing(_raw(spark, RAW_ROWS)).collect()}
    assert parsed[2]["household_key"] == 300001 and parsed[2]["reject_reason"] is None
    assert parsed[3]["basket_id"] == 27150000001
    assert parsed[3]["timestamp"] == dt.datetime(2024, 10, 17, 10, 0, 0, 123000)
    assert parsed[3]["sales_value"] == decimal.Decimal("4.5000") and parsed[3]["product_id"] is None
    assert parsed[4]["reject_reason"] == "household_key"
    assert parsed[5]["reject_reason"] == "basket_id"
    assert parsed[6]["reject_reason"] == "timestamp"  # February 30 is not a calendar time
    assert parsed[102]["reject_reason"] == "timestamp"  # day-first text is not accepted
    assert parsed[103]["reject_reason"] == "sales_value"
    assert parsed[104]["reject_reason"] == "sales_value"
    assert parsed[105]["reject_reason"] == "timestamp"  # the first failing field is reported
    assert parsed[106]["sales_value"] == decimal.Decimal("-12.3456") and parsed[106]["product_id"] is None


def test_reject_summary_counts_files(spark):
    summary = {r["reject_reason"]: (r["rejected_rows"], r["files"])
               for r in landing.reject_summary(landing.parse_landing(_raw(spark, RAW_ROWS))).collect()}
    assert summary == {"household_key": (1, 1), "basket_id": (1, 1), "timestamp": (3, 2), "sales_value": (2, 1)}


def test_ingest_is_idempotent_and_covers_every_row(spark, scratch_dir):
    rows = RAW_ROWS + RAW_ROWS[:3]  # a re-delivered file
    raw = _raw(spark, rows)
    typed, quarantine = os.path.join(scratch_dir, "typed"), os.path.join(scratch_dir, "quarantine")
    clean = ingest_landing(spark, raw, typed, quarantine)
    assert clean.count() == 3
    ingest_landing(spark, raw, typed, quarantine)
    assert spark.read.parquet(typed).count() == 3
    assert spark.read.parquet(quarantine).count() == 7
    assert spark.read.parquet(typed).count() + spark.read.parquet(quarantine).count() == raw.distinct().count()


def test_enrich_flags_category_variants(spark):
    products = spark.createDataFrame([(11, "MILK", "DAIRY", "NATIONAL", None), (12, "BREAD", "BAKERY", "PRIVATE", "1 LB")],
                                     "product_id bigint, commodity_desc string, department string, brand string, "
                                     "curr_size_of_product string")
    lines = edge_lines(spark)
    odd = lines.limit(1).withColumn("commodity_desc", F.lit("  mi lk ")).unionByName(
        lines.limit(1).withColumn("commodity_desc", F.lit(" milk  ")))
    out = enrich_lines_with_catalog(lines.unionByName(odd), products)
    assert out.count() == 19
    flags = {(r["commodity_desc"], r["category_mismatch"]) for r in out.where("product_id = 11").collect()}
    assert ("  mi lk ", True) in flags and (" milk  ", False) in flags and ("MILK", False) in flags
    assert out.where("product_id = 13").where("category_mismatch IS NOT NULL").count() == 0


def test_table_profile(spark):
    df = spark.createDataFrame([(1, 2.5, "b", dt.datetime(2020, 1, 1, 0, 0, 0, 500000)),
                                (None, float("nan"), "a", dt.datetime(2020, 1, 2)),
                                (3, 1e7, None, None)],
                               "k bigint, v double, s string, t timestamp_ntz")
    prof = {r["column_name"]: r for r in table_profile(df).collect()}
    assert prof["k"]["data_type"] == "bigint" and prof["k"]["non_null"] == 2 and prof["k"]["rows"] == 3
    assert (prof["v"]["min_value"], prof["v"]["max_value"]) == ("2.5", "NaN")
    assert prof["v"]["non_null"] == 3
    assert (prof["s"]["min_value"], prof["s"]["max_value"]) == ("a", "b")
    assert prof["t"]["min_value"] == "2020-01-01 00:00:00.5" and prof["t"]["max_value"] == "2020-01-02 00:00:00"
    assert prof["t"]["data_type"] == "timestamp_ntz"


def test_csv_round_trip(spark, scratch_dir):
    lines = edge_lines(spark)
    path = os.path.join(scratch_dir, "lines_csv")
    lines.write.option("header", True).csv(path)
    back = read_lines_csv(spark, path)
    assert back.schema == lines.schema
    assert sorted(repr(tuple(r)) for r in back.collect()) == sorted(repr(tuple(r)) for r in lines.collect())


def test_tabs_and_line_ends_around_required_fields(spark):
    # Made-up row whose four required fields are surrounded by white space.
    row = ("f.csv", 2, "\t12 ", "\n34\r\n", " 2024-10-17 10:00:00\t", "\t2.5\n", "X", "1")
    got = landing.parse_landing(_raw(spark, [row])).first()
    assert (got["household_key"], got["basket_id"], got["reject_reason"]) == (12, 34, None)
    assert got["timestamp"] == dt.datetime(2024, 10, 17, 10) and float(got["sales_value"]) == 2.5


def test_only_the_months_of_a_delivery_are_compared(spark, scratch_dir):
    # Made-up files of two months and one without a date in its name.
    rows = [(name, 2, "1", "2", "2024-03-01 10:00:00", "2.5", "X", "1") for name in ("in/2024/03/05/a.csv", "in/2024/04/05/a.csv", "b.csv")]
    rows += [("in/2024/04/05/a.csv", 3, "no id", "2", "2024-03-01 10:00:00", "2.5", "X", "1")]
    typed, quarantine = (os.path.join(scratch_dir, n) for n in ("typed", "quarantine"))
    for delivery in (rows[:1], rows[1:], rows[1:2], rows):
        ingest_landing(spark, _raw(spark, delivery), typed, quarantine)
    assert sorted(os.listdir(typed))[-3:] == ["delivered=2024-03", "delivered=2024-04", "delivered=undated"]
    assert spark.read.parquet(typed).count() == 3 and spark.read.parquet(quarantine).count() == 1


def test_value_refresh_counts_every_delivered_line(spark):
    from basketworth.operators.rfm import eligible_customers, rfm_summary
    from basketworth.operators.value import discounted_clv, value_refresh
    from basketworth.sources.lines import LINE_SCHEMA

    def line(household, day, amount, item=1):
        return (household, day, dt.datetime(2024, 1, day, 9), amount, "X", item, 1, 1, dt.datetime(2024, 2, 1))

    def values(rows):
        return {r.household_key: r.predicted_clv_3mo for r in discounted_clv(eligible_customers(rfm_summary(spark.createDataFrame(rows, LINE_SCHEMA)))).collect()}

    # Household 1 gets a copy of a known line, 2 a return that leaves nothing, 3 is new, 4 gets nothing.
    known = [line(1, 3, 5.0), line(1, 9, 4.1), line(2, 3, 5.0), line(2, 8, 0.3), line(4, 1, 2.0), line(4, 20, 2.0)]
    new = [(1, line(1, 9, 4.1, 2)), (2, line(2, 8, -0.1, 2)), (2, line(2, 8, -0.2, 3)), (3, line(3, 25, 3.0)), (3, line(3, 28, 3.0))]
    delivered = spark.createDataFrame([(h, x[2], x[3]) for h, x in new], "household_key bigint, timestamp timestamp_ntz, sales_value double")
    delivered = delivered.withColumn("sales_value", F.col("sales_value").cast("decimal(18,4)"))
    before, after = values(known), values(known + [x for _, x in new])
    got = {r[0]: tuple(r)[1:] for r in value_refresh(spark.createDataFrame(known, LINE_SCHEMA), delivered).collect()}
    assert got == {h: (n, before.get(h), after.get(h)) for h, n in ((1, 1), (2, 2), (3, 2), (4, 0))}
    assert got[2][1] > 0 and got[2][2] is None and got[3][1] is None and got[4][1] != got[4][2]
