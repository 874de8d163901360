"""Headed CSV exports of line items, read with a fixed schema.

No schema inference (a full extra pass and a schema that drifts with the
data): the header is used for names, every column is read as text, then
selected by name and cast.  Text columns are kept verbatim (category text
is dirty on purpose and cleaned downstream); numbers and times are trimmed
before the cast.  Malformed values become NULL rather than failing the scan,
so the usual validity rule applies downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketworth.sources.lines import LINE_SCHEMA


def read_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Line items from headed CSV files; columns missing from the files are NULL."""
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    present = set(raw.columns)
    cols = []
    for field in LINE_SCHEMA.fields:
        if field.name in present:
            text = F.col(f"`{field.name}`")
            if not isinstance(field.dataType, T.StringType):
                text = F.trim(text)
            cols.append(text.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)
