"""Models answer for every key as of the last day and learn only from what was known before."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ratebook.operators import models
from ratebook.plans import models as jobs
from ratebook.sources.tables import PricingTables
from tests import fixtures as fx


def _auc(rows, score: str, label: str) -> float:
    pairs = rows.where("split = 'holdout'").select(F.col(label).cast("double").alias("l"),
                                                   F.col(score).cast("double").alias("p"))
    return BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="l").evaluate(pairs)


def test_forecast_has_one_row_per_key_as_of_the_last_day(spark, sf001):
    custom = PricingTables(spark, sf001).custom_pricing
    rows = jobs.next_price_change_forecast(spark, sf001).where("split = 'forecast'").collect()
    keyed = custom.where("customer_id is not null and payment_method_id is not null and starts_at is not null")
    keys = {tuple(r) for r in keyed.select("customer_id", "payment_method_id").distinct().collect()}
    assert len(rows) == len(keys) and {(r.customer_id, r.payment_method_id) for r in rows} == keys
    assert {r.observed_on for r in rows} == {keyed.agg(F.max("starts_at")).first()[0]}
    assert all(r.label is None and 0 <= r.change_probability <= 1 for r in rows)


def test_forecast_beats_counting_past_changes(spark):
    # Half the keys change every month; the others changed even more often, but stopped years ago.
    last, rows = date(2025, 1, 1), []
    for k in range(40):
        active = k % 2 == 0
        for i in range(30 if active else 40):
            day = last - timedelta(days=i * 30 + k % 7) if active else last - timedelta(days=1000 + i * 20)
            rows.append((len(rows), f"c{k}", "card", day.isoformat(), None, f"0.{10 + i}", "0.0100"))
    scored = models.next_price_change_forecast(fx.custom_df(spark, rows)).cache()
    assert _auc(scored, "change_probability", "label") > max(0.9, _auc(scored, "changes_to_date", "label"))


def test_labels_and_features_by_hand(spark):
    rows = [(1, "A", "card", "2024-01-01", None, "0.10", "0.0100"), (2, "A", "card", "2024-11-01", None, "0.20", "0.0100"),
            (3, "B", "card", "2024-12-31", None, "0.30", "0.0100"), (4, None, "card", "2024-12-31", None, "1", "0")]
    got = models.price_change_samples(fx.custom_df(spark, rows), observations=3)
    assert {(r.customer_id, r.split, r.versions, r.changes_to_date, r.days_since_change, r.fixed_rate, r.label)
            for r in got.collect()} == {
        ("A", "forecast", 2, 1, 60, 0.2, None), ("A", "holdout", 1, 0, -1, 0.1, 1), ("A", "train", 1, 0, -1, 0.1, 0),
        ("B", "forecast", 1, 0, -1, 0.3, None)}


def test_closure_features_ignore_what_came_later(spark, sf001):
    t = PricingTables(spark, sf001)

    def history(payments):
        rows = models.account_samples(t.merchant_accounts, t.custom_pricing, payments).where("split != 'forecast'")
        return sorted(str(r) for r in rows.withColumn("log_volume", F.round("log_volume", 6)).collect())

    last_signed = t.merchant_accounts.agg(F.max("signed_at")).first()[0]
    later = t.payments.withColumn("payment_date", F.lit(last_signed))
    before = history(t.payments)
    assert before and before == history(t.payments.unionByName(later))


def test_closure_risk_covers_every_open_account(spark, sf001):
    accounts = PricingTables(spark, sf001).merchant_accounts
    scored = jobs.account_closure_risk_model(spark, sf001)
    rows = scored.where("split = 'forecast'").collect()
    last = accounts.agg(F.max("signed_at")).first()[0]
    want = accounts.where(F.col("customer_id").isNotNull() & F.col("signed_at").isNotNull()
                          & (F.col("closed_at").isNull() | (F.col("closed_at") > F.lit(last)))).count()
    assert len(rows) == want
    assert all(r.closed is None and 0 <= r.closure_risk <= 1 for r in rows)
