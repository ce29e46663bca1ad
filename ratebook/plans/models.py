"""Model jobs: churn risk of merchant accounts and the next price change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import models
from ratebook.sources.tables import PricingTables


def account_closure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk that each open merchant account closes within a year, beside the labelled history."""
    t = PricingTables(spark, data_dir)
    return models.account_closure_risk(t.merchant_accounts, t.custom_pricing, t.payments)


def next_price_change_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a rate change in the next 90 days per pricing key, beside the labelled history."""
    return models.next_price_change_forecast(PricingTables(spark, data_dir).custom_pricing)
