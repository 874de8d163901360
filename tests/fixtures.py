"""Small hand-built line tables with known answers."""

import datetime as dt

from basketworth.sources.lines import LINE_SCHEMA

# (household, basket, time, amount, category) -- a 17-line shop history built
# so every rule has a case: a basket exactly on the cutoff and one exactly on
# the 28-day edge, two items at one price and time, two baskets on one day,
# a zero-spend holdout, a holdout-only household and a frequent buyer.
EDGE_ROWS = [
    (1, 101, "2020-01-10 23:00:00", 10.0, "MILK"),
    (1, 101, "2020-01-10 23:00:00", 5.0, "BREAD"),
    (1, 102, "2020-01-12 01:00:00", 20.0, "MILK"),
    (1, 103, "2020-03-25 09:00:00", 3.0, "SODA"),
    (1, 103, "2020-03-25 09:00:00", 3.0, "CHIPS"),
    (1, 104, "2020-04-01 12:00:00", 7.0, "MILK"),
    (2, 201, "2020-01-20 08:00:00", 8.0, "MILK"),
    (2, 202, "2020-01-20 18:00:00", 2.0, "BREAD"),
    (3, 301, "2020-03-04 12:00:00", 4.0, "SODA"),
    (3, 302, "2020-05-01 10:00:00", 0.0, "SODA"),
    (4, 401, "2020-06-30 12:00:00", 9.0, "MILK"),
    (5, 501, "2020-01-01 10:00:00", 1.0, "BREAD"),
    (5, 502, "2020-01-02 10:00:00", 1.0, "BREAD"),
    (5, 503, "2020-01-03 10:00:00", 1.0, "BREAD"),
    (5, 504, "2020-01-04 10:00:00", 1.0, "BREAD"),
    (5, 505, "2020-01-05 10:00:00", 1.0, "BREAD"),
    (5, 506, "2020-01-06 10:00:00", 1.0, "BREAD"),
]

_PRODUCT = {"MILK": 11, "BREAD": 12, "SODA": 13, "CHIPS": 14}


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def edge_lines(spark, extra=()):
    """The edge rows as a full line table (one load time per row)."""
    loaded = dt.datetime(2020, 7, 1)
    rows = [(h, b, ts(t), v, c, _PRODUCT[c], 1, 7, loaded) for h, b, t, v, c in EDGE_ROWS]
    rows += list(extra)
    return spark.createDataFrame(rows, LINE_SCHEMA)
