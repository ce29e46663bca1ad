"""Predictive models on pricing history, trained with Spark ML.

Each key or account is observed on several days, one horizon apart. Features use only
what had happened by that day; the label is what happened in the horizon after it. Column
``split`` tells the observations apart: ``forecast`` is the last known day, whose outcome
is open, ``holdout`` the day one horizon before it, and ``train`` all earlier ones, whose
outcomes were complete by the holdout day. Training and scoring run in Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.temporal import day_number, zero_filled
from ratebook.operators.changes import CUSTOMER_KEYS, detect_changes, flag_changes


def _observed(rows: DataFrame, last_day: Column, horizon_days: int, observations: int) -> DataFrame:
    """Each row once per observation day: ``observation`` (0 is the last day) and ``_seen`` (day number)."""
    return (rows.withColumn("observation", F.explode(F.sequence(F.lit(0), F.lit(observations - 1))))
            .withColumn("_seen", last_day - F.col("observation") * horizon_days))


def _split() -> Column:
    return (F.when(F.col("observation") == 0, "forecast").when(F.col("observation") == 1, "holdout")
            .otherwise("train"))


def _fit_and_score(rows: DataFrame, features: list[str], label: str, train: Column, out: str) -> DataFrame:
    """Fit a logistic regression on ``train`` rows with a label and add probability column ``out``."""
    assembler = VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_prob",
                            maxIter=50, regParam=0.01)
    prepared = rows.withColumn("_label", F.col(label).cast("double"))
    model = Pipeline(stages=[assembler, scaler, lr]).fit(prepared.where(train & F.col(label).isNotNull()))
    scored = model.transform(prepared)
    return scored.withColumn(out, vector_to_array("_prob")[1]).drop(
        "_raw", "_features", "_label", "_prob", "rawPrediction", "prediction")


def price_change_samples(custom: DataFrame, horizon_days: int = 90, observations: int = 9) -> DataFrame:
    """One row per pricing key and observation day on which the key had a version.

    The last known day is the latest version start in the table. label = 1 when the key
    has a change event within ``horizon_days`` after the observation day; null on the last
    day. A version's stored end is no feature: it is usually written when the next version
    arrives and would leak the label. Rows with a null key or start are left out.
    """
    keyed = custom.where(F.col("customer_id").isNotNull() & F.col("payment_method_id").isNotNull()
                         & F.col("starts_at").isNotNull())
    last_day = keyed.select(F.max(day_number("starts_at"))).scalar()
    versions = flag_changes(keyed).select(*CUSTOMER_KEYS, "pricing_id", "is_change", day_number("starts_at").alias("_day"),
                                          zero_filled("fixed_rate").cast("double").alias("fixed_rate"),
                                          zero_filled("variable_rate").cast("double").alias("variable_rate"))
    seen = (_observed(versions, last_day, horizon_days, observations)
            .where(F.col("_day") <= F.col("_seen") + horizon_days))
    past, age = F.col("_day") <= F.col("_seen"), F.col("_seen") - F.col("_day")
    changed = past & F.col("is_change")
    per_key = seen.groupBy(*CUSTOMER_KEYS, "observation", "_seen").agg(
        F.count_if(past).cast("double").alias("versions"),
        F.count_if(changed & (age < 90)).cast("double").alias("changes_90d"),
        F.count_if(changed & (age < 365)).cast("double").alias("changes_365d"),
        F.count_if(changed).cast("double").alias("changes_to_date"),
        F.coalesce(F.min(F.when(changed, age)).cast("double"), F.lit(-1.0)).alias("days_since_change"),
        F.max(F.when(past, age)).cast("double").alias("key_age_days"),
        F.max(F.when(past, F.struct("_day", "pricing_id", "fixed_rate", "variable_rate"))).alias("_now"),
        F.count_if(~past & F.col("is_change")).alias("_next"))
    return per_key.where(F.col("versions") > 0).select(
        *CUSTOMER_KEYS, F.date_from_unix_date("_seen").alias("observed_on"),
        "versions", "changes_90d", "changes_365d", "changes_to_date", "days_since_change",
        (F.col("changes_to_date") == 0).cast("double").alias("never_changed"), "key_age_days",
        F.when(F.col("changes_to_date") > 1, F.col("key_age_days") / F.col("changes_to_date")).otherwise(-1.0)
        .alias("mean_days_between_changes"),
        F.col("_now.fixed_rate").alias("fixed_rate"), F.col("_now.variable_rate").alias("variable_rate"),
        F.when(F.col("observation") > 0, (F.col("_next") > 0).cast("int")).alias("label"),
        _split().alias("split"))


PRICE_CHANGE_FEATURES = ["versions", "changes_90d", "changes_365d", "changes_to_date", "days_since_change",
                         "never_changed", "key_age_days", "mean_days_between_changes", "fixed_rate",
                         "variable_rate"]


def next_price_change_forecast(custom: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Probability that each pricing key's rates change within the horizon.

    The rows with split ``forecast`` are the answer, one per key as of the last known
    day; the others are the labelled history that the model learned from or is judged on.
    """
    samples = price_change_samples(custom, horizon_days)
    return _fit_and_score(samples, PRICE_CHANGE_FEATURES, "label", F.col("split") == "train", "change_probability")


def account_samples(accounts: DataFrame, custom: DataFrame, payments: DataFrame, horizon_days: int = 365,
                    observations: int = 4) -> DataFrame:
    """One row per merchant account and observation day on which its contract was open.

    The last known day is the latest signing day. Features are the account's price changes
    and payments up to the observation day; closed = 1 when the account closes within
    ``horizon_days`` after it, null on the last day. Accounts with a null id or signing day
    are left out.
    """
    last_day = accounts.select(F.max(day_number("signed_at"))).scalar()

    def known(rows: DataFrame, day: str) -> DataFrame:
        """Rows of a customer, once for each observation day they were known on."""
        dated = rows.where(F.col("customer_id").isNotNull()).withColumn("_day", day_number(day))
        return _observed(dated, last_day, horizon_days, observations).where(F.col("_day") <= F.col("_seen"))

    step = (zero_filled("new_variable_rate") - zero_filled("old_variable_rate")).cast("double")
    fixed_step = zero_filled("new_fixed_rate") - zero_filled("old_fixed_rate")
    changes = (known(detect_changes(custom, sort=False), "pricing_updated_at").groupBy("customer_id", "observation")
               .agg(F.count(F.lit(1)).cast("double").alias("change_events"),
                    F.count_if((step > 0) | (fixed_step > 0)).cast("double").alias("rate_increases"),
                    F.max(step).alias("max_variable_step"), F.avg(step).alias("mean_variable_step")))
    # Days first: a customer with very many payments is reduced before observations repeat its rows.
    days = (payments.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "payment_date")
              .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_volume").alias("_volume"),
                   F.count_if(F.col("total_volume") < 0).alias("_refunds")))
    recent = F.col("_seen") - F.col("_day") < 90
    paid = (known(days, "payment_date").groupBy("customer_id", "observation")
            .agg(F.sum("_n").cast("double").alias("payments"),
                 F.coalesce(F.sum(F.when(recent, F.col("_n"))), F.lit(0)).cast("double").alias("recent_payments"),
                 F.log1p(F.greatest(F.sum("_volume").cast("double"), F.lit(0.0))).alias("log_volume"),
                 (F.sum("_refunds") / F.sum("_n")).alias("refund_share"),
                 F.count_distinct(F.trunc("payment_date", "month")).cast("double").alias("active_months")))
    closing = day_number("closed_at")
    is_open = closing.isNull() | (closing > F.col("_seen"))
    features = [c for c in ACCOUNT_FEATURES if c not in ("renewal_months_d", "contract_days")]
    return (known(accounts, "signed_at").where(is_open)
            .join(changes, ["customer_id", "observation"], "left").join(paid, ["customer_id", "observation"], "left")
            .fillna(0.0, subset=features)
            .select("customer_id", "segment", F.date_from_unix_date("_seen").alias("observed_on"), *features,
                    F.coalesce(F.col("renewal_months").cast("double"), F.lit(0.0)).alias("renewal_months_d"),
                    (F.col("_seen") - F.col("_day")).cast("double").alias("contract_days"),
                    F.when(F.col("observation") > 0,
                           F.coalesce(closing <= F.col("_seen") + horizon_days, F.lit(False)).cast("int"))
                    .alias("closed"),
                    _split().alias("split")))


ACCOUNT_FEATURES = ["change_events", "rate_increases", "max_variable_step", "mean_variable_step", "payments",
                    "recent_payments", "log_volume", "refund_share", "active_months", "renewal_months_d",
                    "contract_days"]


def account_closure_risk(accounts: DataFrame, custom: DataFrame, payments: DataFrame) -> DataFrame:
    """Risk that each open merchant account closes within a year.

    The rows with split ``forecast`` are the answer, one per account open on the last
    known day; the others are the labelled history.
    """
    samples = account_samples(accounts, custom, payments)
    return _fit_and_score(samples, ACCOUNT_FEATURES, "closed", F.col("split") == "train", "closure_risk")
