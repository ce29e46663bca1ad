"""Physical plans: no nested-loop joins or Python evaluation, pruned and filtered scans, broadcasts."""

from __future__ import annotations

import pytest

from ratebook.plans import changes, ingest, quality, rating, reports

BANNED = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
          "MapInPandas", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    rating.rate_payments, rating.rate_payments_month_bucketed, rating.payment_fee_breakdown,
    changes.detect_pricing_changes, changes.fee_impact_of_changes, quality.qc_custom_overlaps,
    quality.qc_custom_gaps_strict, rating.ranked_pricing_candidates,
    reports.payment_volume_outliers_by_customer, quality.qc_unpriced_payments, reports.tiered_fees,
    reports.fees_in_base_currency, reports.monthly_fee_revenue, reports.reconcile_billing_ledger,
], ids=lambda f: f.__name__)
def test_no_nested_loops_or_python(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    for op in BANNED:
        assert op not in plan


def test_rating_scan_reads_only_needed_columns_and_broadcasts_defaults(spark, sf001):
    df = rating.rate_payments(spark, sf001)
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    scans = [line for line in plan.splitlines() if "payments.parquet" in line]
    assert scans
    for line in scans:
        assert "currency" not in line and "partner_id" not in line


def test_filters_reach_the_scan(spark, sf001):
    df = quality.qc_null_rates(spark, sf001)
    assert "PushedFilters: [IsNull(fixed_rate), IsNull(variable_rate)]" in _plan(df)


@pytest.mark.parametrize("fn", [ingest.rerate_payments_after_updates, rating.payment_pricing_trace], ids=lambda f: f.__name__)
def test_payments_of_a_large_customer_are_not_sorted_to_find_their_rules(spark, sf001, fn):
    """A hash join on the small side, the rules, streams the payments of a key."""
    plan = _plan(fn(spark, sf001))
    assert "ShuffledHashJoin [customer_id" in plan
