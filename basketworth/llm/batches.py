"""Helpers shared by the operators that read whole texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1_500_000


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 offsets of its texts; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about ``limit`` bytes.

    A row is never cut, so a single longer text makes a slice of its own.
    """
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def own_columns(docs: DataFrame, rest: bool = False) -> DataFrame:
    """The columns doc_id (as BIGINT) and text; with ``rest``, all others as one struct of that name.

    So an operator is free to name its own columns, whatever others the table has.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")] or [F.lit(True).alias("none")]
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       *([F.struct(*others).alias("rest")] if rest else []))


def with_rest(schema: str, docs: DataFrame, after: int | None = None) -> T.StructType:
    """``schema``, and the struct ``rest`` if ``docs`` has one: last, or after the first ``after`` columns."""
    fields = T.StructType.fromDDL(schema).fields
    after = len(fields) if after is None else after
    return T.StructType([*fields[:after], *(f for f in docs.schema.fields if f.name == "rest"), *fields[after:]])


def restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from doc_id, text and rest; ``n_chars`` follows the text."""
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return found.select(*[own.get(c, F.col("rest").getField(c)).alias(c) for c in docs.columns])


def least_of_each(rows: DataFrame, group: str, limit: int) -> DataFrame:
    """The ``limit`` rows of each ``group`` with the smallest ``hash`` (BIGINT, spread evenly and without repeats).

    A first count gives the hash below which each group has about twice as
    many rows as needed, so only those are ranked, however large the group.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("size"))
    # Hashes run from -2^63 to 2^63; 100 more than twice the limit leaves no real chance of too few.
    share = (F.col("hash").cast("double") / 2.0**64 + 0.5) * F.col("size")
    few = rows.join(F.broadcast(sizes), group).filter(share <= 2 * limit + 100).drop("size")
    place = F.row_number().over(Window.partitionBy(group).orderBy("hash"))
    return few.withColumn("place", place).filter(F.col("place") <= limit).drop("place")
