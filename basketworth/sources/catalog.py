"""Product catalog and line enrichment.

The catalog is a dimension: one row per product, independent of the line
volume.  Spark broadcasts it if its size is below the session's limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketworth.functions.text import canonical_category
from basketworth.sources.lines import LINE_COLUMNS, table_path

PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("commodity_desc", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("curr_size_of_product", T.StringType()),
])


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PRODUCT_SCHEMA).parquet(table_path(data_dir, "products"))


def enrich_lines_with_catalog(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every line (repeats kept) with the catalog category, department and a mismatch flag."""
    catalog = products.select("product_id", F.col("commodity_desc").alias("catalog_commodity_desc"), "department")
    joined = lines.select(*LINE_COLUMNS).join(catalog, "product_id", "left")
    canon = canonical_category(F.col("commodity_desc"))
    mismatch = F.when(F.col("commodity_desc").isNotNull() & F.col("catalog_commodity_desc").isNotNull(),
                      canon != F.col("catalog_commodity_desc"))
    return joined.select(*LINE_COLUMNS, "catalog_commodity_desc", "department",
                         mismatch.alias("category_mismatch"))
