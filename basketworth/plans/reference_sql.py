"""Shared pieces of the reference SQL used to check queries in DuckDB.

Each query module keeps its own SQL constants next to its code; this module
only holds the common line-validity step they all start from.  Tables are
expected as views named after the tables (``basket_lines``, ``products``,
``landing_lines``).
"""

# Valid, de-duplicated line items: household, time and a real amount present;
# rows equal in every column except loaded_at count once.
VALID_LINES_CTE = """valid AS (
    SELECT DISTINCT household_key, basket_id, "timestamp", sales_value, commodity_desc,
           product_id, quantity, store_id
    FROM basket_lines
    WHERE household_key IS NOT NULL AND "timestamp" IS NOT NULL
      AND sales_value IS NOT NULL AND NOT isnan(sales_value)
)"""

# Whole elapsed 24-hour days between two timestamps, truncated toward zero.
ELAPSED_DAYS_SQL = "CAST(trunc((epoch({b}) - epoch({a})) / 86400.0) AS BIGINT)"


def elapsed_days_sql(a: str, b: str) -> str:
    """DuckDB expression for whole days from ``a`` to ``b``."""
    return ELAPSED_DAYS_SQL.format(a=a, b=b)
