"""Every query with reference SQL returns the same multiset of rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from ratebook.plans import changes, ingest, quality, rating, reports
from tests.oracle import assert_same

QUERIES = [
    (rating, ["rate_payments", "custom_pricing_matches", "default_pricing_matches", "active_pricing",
              "payment_fee_breakdown", "payment_fees_from_timestamps", "rate_payments_with_partner_overrides",
              "payment_pricing_trace", "price_as_known_on"]),
    (changes, ["pricing_timeline", "detect_pricing_changes", "pricing_changes_tiebreak", "pricing_changes_as_of",
               "pricing_changes_fixed_only", "pricing_changes_null_safe", "qc_noop_changes",
               "pricing_change_features", "top_customers_by_yearly_changes", "changes_near_contract_anniversary",
               "unstable_pricing_customers", "rate_spike_alerts", "rate_change_outliers", "fee_impact_of_changes",
               "rate_change_volume_correlation", "change_size_near_renewal", "rate_change_effect_on_payments"]),
    (quality, ["qc_custom_overlaps", "qc_default_overlaps", "qc_custom_overlaps_strict",
               "qc_default_overlaps_strict", "qc_custom_duplicate_starts", "qc_default_duplicate_starts",
               "qc_inverted_ranges", "qc_custom_inverted_ranges", "qc_empty_spans", "qc_null_rates",
               "qc_negative_rates", "qc_rate_bounds", "qc_default_gaps", "qc_custom_gaps", "qc_custom_gaps_strict",
               "qc_default_gaps_strict", "qc_unpriced_payments", "qc_multi_match_payments",
               "qc_multi_match_per_source", "qc_negative_fees", "qc_payment_duplicates", "qc_unknown_methods",
               "audit_pricing_quality", "qc_partner_overlaps", "qc_partner_gaps", "qc_fee_limit_overlaps",
               "qc_tier_band_gaps", "qc_fx_missing_days", "qc_ledger_unknown_customers"]),
    (reports, ["tiered_fees", "graduated_tier_fees", "fees_with_min_and_cap", "latest_fx_rates", "fees_in_base_currency",
               "monthly_fee_revenue", "customer_fee_statement", "reconcile_billing_ledger",
               "pricing_coverage_by_method", "effective_rate_by_customer", "payment_volume_outliers_by_customer",
               "negotiated_discount_by_customer", "fee_revenue_by_signing_cohort", "monthly_payers", "fee_revenue_bridge"]),
    (ingest, ["load_payments", "upsert_custom_pricing_from_updates", "active_price_snapshot",
              "rerate_payments_after_updates", "pricing_audit_trail", "refresh_rated_payments", "incremental_fee_revenue"]),
]

CASES = [(module, name) for module, names in QUERIES for name in names]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, data_root, folder, module, name):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(module, name)(spark, data_dir), getattr(module, f"{name.upper()}_SQL"), data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_from_the_price_table_equals_plain_rating(spark, data_root, folder):
    assert_same(rating.rate_payments_normalised(spark, f"{data_root}/{folder}"), rating.RATE_PAYMENTS_SQL, f"{data_root}/{folder}")


def test_month_bucketed_rating_equals_plain_rating(spark, sf001):
    assert_same(rating.rate_payments_month_bucketed(spark, sf001), rating.RATE_PAYMENTS_SQL, sf001)
