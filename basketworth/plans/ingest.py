"""Ingest, data-quality and catalog queries over a data folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketworth.operators.value import value_refresh
from basketworth.plans.outputs import publish, read_current
from basketworth.plans.probabilistic import DISCOUNTED_CLV_SQL
from basketworth.plans.reference_sql import VALID_LINES_CTE
from basketworth.session import _join, configure, output_root
from basketworth.sources import landing
from basketworth.sources.catalog import enrich_lines_with_catalog as _enrich
from basketworth.sources.catalog import read_products
from basketworth.sources.lines import read_basket_lines
from basketworth.sources.profile import table_profile as _profile


def landing_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing row typed, with the reason it cannot be used."""
    configure(spark)
    return landing.parse_landing(landing.read_landing(spark, data_dir))


def landing_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable landing rows and files per reason."""
    return landing.reject_summary(landing_parse(spark, data_dir))


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _append_new(df: DataFrame, path: str, months: list[str]) -> None:
    """Append rows of ``df`` not already stored at ``path`` (null-safe on all columns).

    Rows lie in folders by month of delivery, and only those in ``months`` are read.
    """
    spark = df.sparkSession
    if _path_exists(spark, path):
        # The schema is given because a delivery without such rows leaves a folder without files.
        stored = spark.read.schema(T.StructType([*df.schema, T.StructField("delivered", T.StringType())])).parquet(path)
        stored = stored.where(F.col("delivered").isin(months)).select(*df.columns)
        cond = [df[c].eqNullSafe(stored[c]) for c in df.columns]
        df = df.join(stored, cond, "left_anti")
    df.withColumn("delivered", landing.delivery_month()).write.mode("append").partitionBy("delivered").parquet(path)


def ingest_landing(spark: SparkSession, raw: DataFrame, typed_path: str, quarantine_path: str) -> DataFrame:
    """Type landing rows, quarantine unusable ones, append new clean rows to the typed table.

    Re-delivered rows are counted once, and rerunning over the same files adds
    nothing to either output (rows already stored are anti-joined away).  Both
    outputs have the month of delivery as a further column, ``delivered``.
    Returns the clean, de-duplicated rows of this input.
    """
    months = [r[0] for r in raw.select(landing.delivery_month()).distinct().collect()]
    clean = landing.clean_rows(landing.parse_landing(raw))
    _append_new(landing.quarantine_rows(raw), quarantine_path, months)
    _append_new(clean, typed_path, months)
    return clean


def landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the folder's landing files into the job output area; return the clean rows."""
    configure(spark)
    base = _join(output_root(spark), "landing_ingest")
    return ingest_landing(spark, landing.read_landing(spark, data_dir),
                          _join(base, "typed_lines"), _join(base, "quarantine"))


def delivery_value_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the landing files in and write how the predicted value of each household changes."""
    delivered = landing_ingest(spark, data_dir)
    out_dir = _join(_join(output_root(spark), "delivery_value_refresh"), "households")
    publish(value_refresh(read_basket_lines(spark, data_dir), delivered), out_dir)
    return read_current(spark, out_dir)


def enrich_lines_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with the catalog's category, department and a mismatch flag."""
    configure(spark)
    return _enrich(read_basket_lines(spark, data_dir), read_products(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the line table: one row per column."""
    configure(spark)
    return _profile(read_basket_lines(spark, data_dir))


_PARSED_SELECT = r"""source_file, line_no,
    CASE WHEN regexp_full_match(trim(household_key), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(household_key) AS BIGINT) END AS household_key,
    CASE WHEN regexp_full_match(trim(basket_id), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(basket_id) AS BIGINT) END AS basket_id,
    CASE WHEN regexp_full_match(trim("timestamp"),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN TRY_CAST(replace(trim("timestamp"), 'T', ' ') AS TIMESTAMP) END AS "timestamp",
    CASE WHEN regexp_full_match(trim(sales_value), '-?[0-9]+(\.[0-9]{1,4})?')
         THEN TRY_CAST(trim(sales_value) AS DECIMAL(18,4)) END AS sales_value,
    commodity_desc,
    CASE WHEN regexp_full_match(trim(product_id), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(product_id) AS BIGINT) END AS product_id"""

_PARSED_CTE = f"""parsed AS (
    SELECT *, CASE WHEN household_key IS NULL THEN 'household_key'
                   WHEN basket_id IS NULL THEN 'basket_id'
                   WHEN "timestamp" IS NULL THEN 'timestamp'
                   WHEN sales_value IS NULL THEN 'sales_value' END AS reject_reason
    FROM (SELECT {_PARSED_SELECT} FROM landing_lines)
)"""

LANDING_PARSE_SQL = f"WITH {_PARSED_CTE} SELECT * FROM parsed"

LANDING_REJECT_SUMMARY_SQL = f"""WITH {_PARSED_CTE}
SELECT reject_reason, COUNT(*) AS rejected_rows, COUNT(DISTINCT source_file) AS files
FROM parsed WHERE reject_reason IS NOT NULL GROUP BY reject_reason"""

LANDING_INGEST_SQL = f"""WITH {_PARSED_CTE}
SELECT DISTINCT source_file, line_no, household_key, basket_id, "timestamp", sales_value, commodity_desc,
       product_id
FROM parsed WHERE reject_reason IS NULL"""

_WITH_DELIVERY = """valid AS (SELECT household_key, "timestamp", sales_value FROM known
          UNION ALL SELECT household_key, "timestamp", sales_value FROM delivered)"""

DELIVERY_VALUE_REFRESH_SQL = f"""WITH known AS (WITH {VALID_LINES_CTE} SELECT * FROM valid),
delivered AS ({LANDING_INGEST_SQL}),
new_lines AS (SELECT household_key, COUNT(*) AS n FROM delivered GROUP BY 1),
households AS (SELECT household_key FROM known UNION SELECT household_key FROM delivered),
before AS ({DISCOUNTED_CLV_SQL}),
after AS ({DISCOUNTED_CLV_SQL.replace(VALID_LINES_CTE, _WITH_DELIVERY)})
SELECT h.household_key, COALESCE(n, 0) AS delivered_lines, b.predicted_clv_3mo AS clv_before, a.predicted_clv_3mo AS clv_after
FROM households h LEFT JOIN new_lines USING (household_key) LEFT JOIN before b USING (household_key)
     LEFT JOIN after a USING (household_key)"""

ENRICH_LINES_WITH_CATALOG_SQL = r"""SELECT l.household_key, l.basket_id, l."timestamp", l.sales_value, l.commodity_desc,
       l.product_id, l.quantity, l.store_id, l.loaded_at,
       p.commodity_desc AS catalog_commodity_desc, p.department,
       CASE WHEN l.commodity_desc IS NOT NULL AND p.commodity_desc IS NOT NULL
            THEN upper(trim(regexp_replace(nfc_normalize(l.commodity_desc), '\s+', ' ', 'g')))
                 <> p.commodity_desc END AS category_mismatch
FROM basket_lines l LEFT JOIN products p USING (product_id)"""
