"""What it cost to win each household, and through which channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketworth.functions.text import canonical_category
from basketworth.sources.lines import table_path

ACQUISITION_SCHEMA = T.StructType([
    T.StructField("household_key", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("acquisition_cost", T.DoubleType()),
])


def read_acquisition_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ACQUISITION_SCHEMA).parquet(table_path(data_dir, "acquisition_costs"))


def household_costs(costs: DataFrame) -> DataFrame:
    """One row per household: channel in its canonical spelling, and the cost (NULL when missing or NaN).

    If a household was delivered more than once, its lowest known cost counts.
    """
    cost = F.when(~F.isnan("acquisition_cost"), F.col("acquisition_cost"))
    rows = costs.where(F.col("household_key").isNotNull()).select("household_key", "channel", cost.alias("acquisition_cost"))
    one = F.min(F.struct(F.col("acquisition_cost").isNull(), "acquisition_cost", "channel")).alias("one")
    return rows.groupBy("household_key").agg(one).select(
        "household_key", canonical_category(F.col("one.channel")).alias("channel"), "one.acquisition_cost")
