"""Approximate summaries stay inside their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratebook.plans import reports
from tests.oracle import run_sql


def test_distinct_customers_within_five_percent(spark, sf001):
    got = {(r["month"], r["payment_method_id"]): (r["payments"], r["customers_approx"])
           for r in reports.approx_distinct_customers_by_method_month(spark, sf001).collect()}
    _, exact = run_sql("""SELECT CAST(date_trunc('month', payment_date) AS DATE), payment_method_id, count(*),
                                 count(DISTINCT customer_id) FROM payments GROUP BY 1, 2""", sf001)
    assert len(got) == len(exact)
    for month, method, n, distinct in exact:
        payments, approx = got[(month, method)]
        assert payments == n
        assert abs(approx - distinct) <= 0.05 * distinct


def test_fee_quantiles_within_rank_bounds(spark, sf001):
    rated = reports._rated(reports.PricingTables(spark, sf001)).where(F.col("total_fee").isNotNull())
    values = {}
    for r in rated.select("payment_method_id", F.col("total_fee").cast("double").alias("f")).collect():
        values.setdefault(r["payment_method_id"], []).append(r["f"])
    for row in reports.approx_fee_quantiles_by_method(spark, sf001).collect():
        vals = sorted(values[row["payment_method_id"]])
        n = len(vals)
        assert row["n"] == n
        for q, col in ((0.5, "fee_p50"), (0.9, "fee_p90"), (0.99, "fee_p99")):
            v = row[col]
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (row["payment_method_id"], q)


def test_heavy_hitters(spark, sf001):
    got = {r["customer_id"]: r["share_approx"] for r in reports.approx_top_customers_by_volume(spark, sf001).collect()}
    _, exact = run_sql("""SELECT customer_id, CAST(sum(total_volume) AS DOUBLE)
                          / (SELECT CAST(sum(total_volume) AS DOUBLE) FROM payments
                             WHERE total_volume > 0 AND customer_id IS NOT NULL)
                          FROM payments WHERE total_volume > 0 AND customer_id IS NOT NULL GROUP BY 1""", sf001)
    share = dict(exact)
    assert {c for c, s in share.items() if s >= 0.01} <= set(got)
    for c, s in got.items():
        assert share[c] >= 0.009 and abs(s - share[c]) <= 0.001
