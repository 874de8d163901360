"""Structured Streaming over arriving line files.

Line files are read as a file stream with the fixed line schema.  Progress
and state live in the query's checkpoint folder, so a stopped query resumes
at the first unprocessed file, and every row is counted exactly once across
restarts:

* ``monthly_sales_stream`` -- Spark's own stateful operators: streaming
  de-duplication of lines (no watermark, so late rows are never dropped)
  feeding a running sum per calendar month in complete mode; each trigger
  publishes the full month table as a new version.
* ``customer_summary_stream``, ``rfm_summary_stream`` and ``purchase_gap_stream`` -- the per-household
  state spans several aggregation levels (lines -> baskets or days ->
  households), which a single streaming aggregation cannot express, so each
  micro-batch is merged into a ``HouseholdStore`` with ``foreachBatch``,
  keyed by the batch id (a replayed batch is skipped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworth.functions.money import exact_sum
from basketworth.functions.timeparts import month_end
from basketworth.plans.outputs import publish, read_current
from basketworth.session import _join
from basketworth.sources.lines import IDENTITY_COLUMNS, LINE_SCHEMA, is_valid_line
from basketworth.streaming.incremental import CustomerSummaryStore, HouseholdStore, PurchaseGapStore, RfmStore


def line_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Line files arriving in ``source_dir`` as a stream, oldest files first."""
    reader = (spark.readStream.schema(LINE_SCHEMA).option("pathGlobFilter", file_glob)
              .option("latestFirst", False))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to local disk, checkpoints incrementally)
    unless the session already names a state store provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def monthly_sales_stream(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the running monthly-sales query; returns the StreamingQuery.

    The de-duplication state holds every distinct line seen (exact counting
    of re-sent rows however late), so it lives in RocksDB.
    """
    use_rocksdb_state(lines.sparkSession)
    monthly = (lines.where(is_valid_line()).select(*IDENTITY_COLUMNS)
               .dropDuplicates(IDENTITY_COLUMNS)
               .groupBy(month_end(F.col("timestamp")).alias("period_end"))
               .agg(exact_sum("sales_value").alias("sales_value")))
    writer = (monthly.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _batch_id: publish(df, out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _merging_stream(lines: DataFrame, store: HouseholdStore, checkpoint: str, available_now: bool):
    """Start a query that merges each micro-batch into ``store``; returns the StreamingQuery."""
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: store.merge(df, label=f"batch {batch_id}",
                                                             batch_number=batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def customer_summary_stream(lines: DataFrame, store_root: str, checkpoint: str, available_now: bool = True):
    """Start the customer-summary maintenance query; returns the StreamingQuery."""
    return _merging_stream(lines, CustomerSummaryStore(lines.sparkSession, store_root), checkpoint, available_now)


def rfm_summary_stream(lines: DataFrame, store_root: str, checkpoint: str, available_now: bool = True):
    """Start the RFM maintenance query; returns the StreamingQuery."""
    return _merging_stream(lines, RfmStore(lines.sparkSession, store_root), checkpoint, available_now)


def purchase_gap_stream(lines: DataFrame, store_root: str, checkpoint: str, available_now: bool = True):
    """Start the query that keeps track of silent households; returns the StreamingQuery."""
    return _merging_stream(lines, PurchaseGapStore(lines.sparkSession, store_root), checkpoint, available_now)


def run_monthly_sales(spark: SparkSession, source_dir: str, work_dir: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available file and return the current month table."""
    out = _join(work_dir, "monthly_sales")
    _run(monthly_sales_stream(line_stream(spark, source_dir, file_glob, max_files_per_trigger), out,
                              _join(work_dir, "checkpoint")))
    return read_current(spark, out)


def run_customer_summary(spark: SparkSession, source_dir: str, work_dir: str, file_glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    store_root = _join(work_dir, "store")
    _run(customer_summary_stream(line_stream(spark, source_dir, file_glob, max_files_per_trigger),
                                 store_root, _join(work_dir, "checkpoint")))
    return CustomerSummaryStore(spark, store_root).summary()


def run_rfm_summary(spark: SparkSession, source_dir: str, work_dir: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    store_root = _join(work_dir, "store")
    _run(rfm_summary_stream(line_stream(spark, source_dir, file_glob, max_files_per_trigger),
                            store_root, _join(work_dir, "checkpoint")))
    return RfmStore(spark, store_root).rfm()


def run_silent_household_alerts(spark: SparkSession, source_dir: str, work_dir: str, file_glob: str = "*.parquet",
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available file and return the open alerts."""
    store_root = _join(work_dir, "store")
    _run(purchase_gap_stream(line_stream(spark, source_dir, file_glob, max_files_per_trigger),
                             store_root, _join(work_dir, "checkpoint")))
    return PurchaseGapStore(spark, store_root).alerts()
