"""Small hand-built tables covering the rating and timeline rules, odd rows included."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

from ratebook.sources.schemas import CUSTOM_PRICING, DEFAULT_PRICING, PAYMENTS


def d(s: str | None) -> date | None:
    return None if s is None else date.fromisoformat(s)


CUSTOM_ROWS = [
    (1, "A", "card", "2024-01-01", "2024-02-01", "0.10", "0.0100"),
    (2, "A", "card", "2024-03-01", None, "0.20", "0.0150"),
    (3, "B", "card", "2024-01-01", "2024-06-01", "0.15", "0.0200"),
    (4, "B", "card", "2024-03-01", "2024-04-01", "0.18", "0.0200"),
    (5, "C", "card", "2024-01-01", "2024-02-01", None, None),
    (6, "C", "card", "2024-02-01", "2024-03-01", "0.30", "0.0100"),
    (7, "C", "card", "2024-03-02", None, "0.30", "0.0100"),
]

DEFAULT_ROWS = [(100, "card", "2023-01-01", None, "0.25", "0.0290")]

# (payment_id, customer, method, date, volume, expected fixed, variable, total)
PAYMENT_CASES = [
    ("p1", "A", "card", "2024-01-15", "100.00", "0.10", "1.00", "1.10"),    # customer rule wins
    ("p2", "A", "card", "2024-02-15", "100.00", "0.25", "2.90", "3.15"),    # falls back to the default
    ("p3", "A", "card", "2024-02-01", "100.00", "0.25", "2.90", "3.15"),    # end is exclusive
    ("p4", "A", "card", "2024-03-01", "200.00", "0.20", "3.00", "3.20"),    # start inclusive, open end
    ("p5", "B", "card", "2024-03-15", "50.00", "0.18", "1.00", "1.18"),     # latest start wins
    ("p6", "B", "card", "2024-04-15", "50.00", "0.15", "1.00", "1.15"),     # newer rule expired
    ("p7", "C", "card", "2024-01-10", "100.00", "0", "0", "0"),             # null customer rates still win
    ("p8", "A", "wire", "2024-01-15", "100.00", "0", "0", "0"),             # unpriced
    ("p9", "A", "card", "2024-01-15", None, "0.10", None, None),            # null volume
    ("p10", "A", "card", "2024-01-15", "-100.00", "0.10", "-1.00", "-0.90"),  # refund
]


def _rate(x: str | None) -> D | None:
    return None if x is None else D(x).quantize(D("0.0001"))


def custom_df(spark, rows=CUSTOM_ROWS):
    data = [(pid, c, m, d(s), d(e), _rate(f), _rate(v)) for pid, c, m, s, e, f, v in rows]
    return spark.createDataFrame(data, CUSTOM_PRICING)


def default_df(spark, rows=DEFAULT_ROWS):
    data = [(pid, m, d(s), d(e), _rate(f), _rate(v)) for pid, m, s, e, f, v in rows]
    return spark.createDataFrame(data, DEFAULT_PRICING)


def payments_df(spark, cases=PAYMENT_CASES):
    data = []
    for i, (pid, c, m, day, vol, *_rest) in enumerate(cases):
        ts = None if day is None else datetime.fromisoformat(day + "T12:00:00")
        data.append((pid, c, m, d(day), ts, None if vol is None else D(vol), "EUR", None,
                     datetime(2024, 6, 1, 0, 0, i)))
    return spark.createDataFrame(data, PAYMENTS)
