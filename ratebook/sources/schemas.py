"""Declared schemas of the pricing tables.

Every column is nullable and no key is enforced on read: integrity is audited by the
quality checks, not assumed. Reading with these schemas ignores extra columns and
fails when a stored column has an incompatible type.
"""

from __future__ import annotations

from pyspark.sql import types as T

RATE = T.DecimalType(10, 4)
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PAYMENTS = _schema(
    ("payment_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("payment_method_id", T.StringType()),
    ("payment_date", T.DateType()),
    ("payment_ts", T.TimestampNTZType()),
    ("total_volume", MONEY),
    ("currency", T.StringType()),
    ("partner_id", T.StringType()),
    ("ingested_at", T.TimestampType()),
)

CUSTOM_PRICING = _schema(
    ("pricing_id", T.LongType()),
    ("customer_id", T.StringType()),
    ("payment_method_id", T.StringType()),
    ("starts_at", T.DateType()),
    ("ends_at", T.DateType()),
    ("fixed_rate", RATE),
    ("variable_rate", RATE),
)

DEFAULT_PRICING = _schema(
    ("pricing_id", T.LongType()),
    ("payment_method_id", T.StringType()),
    ("starts_at", T.DateType()),
    ("ends_at", T.DateType()),
    ("fixed_rate", RATE),
    ("variable_rate", RATE),
)

PARTNER_PRICING = _schema(
    ("pricing_id", T.LongType()),
    ("partner_id", T.StringType()),
    ("payment_method_id", T.StringType()),
    ("starts_at", T.DateType()),
    ("ends_at", T.DateType()),
    ("fixed_rate", RATE),
    ("variable_rate", RATE),
)

VOLUME_TIERS = _schema(
    ("payment_method_id", T.StringType()),
    ("tier_no", T.IntegerType()),
    ("volume_from", MONEY),
    ("volume_to", MONEY),
    ("variable_rate", RATE),
    ("starts_at", T.DateType()),
    ("ends_at", T.DateType()),
)

FEE_LIMITS = _schema(
    ("payment_method_id", T.StringType()),
    ("starts_at", T.DateType()),
    ("ends_at", T.DateType()),
    ("min_fee", RATE),
    ("max_fee", RATE),
)

FX_RATES = _schema(
    ("currency", T.StringType()),
    ("rate_date", T.DateType()),
    ("eur_per_unit", T.DecimalType(18, 8)),
    ("published_at", T.TimestampType()),
)

MERCHANT_ACCOUNTS = _schema(
    ("customer_id", T.StringType()),
    ("legal_name", T.StringType()),
    ("country_code", T.StringType()),
    ("segment", T.StringType()),
    ("signed_at", T.DateType()),
    ("closed_at", T.DateType()),
    ("renewal_months", T.IntegerType()),
    ("partner_id", T.StringType()),
)

PRICING_UPDATES = _schema(
    ("update_id", T.LongType()),
    ("pricing_id", T.LongType()),
    ("op", T.StringType()),
    ("customer_id", T.StringType()),
    ("payment_method_id", T.StringType()),
    ("starts_at", T.DateType()),
    ("ends_at", T.DateType()),
    ("fixed_rate", RATE),
    ("variable_rate", RATE),
    ("changed_at", T.TimestampType()),
    ("source", T.StringType()),
)

FEE_LEDGER = _schema(
    ("ledger_id", T.LongType()),
    ("payment_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("invoice_id", T.StringType()),
    ("billed_fee", MONEY),
    ("currency", T.StringType()),
    ("billed_at", T.TimestampType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "payments": PAYMENTS,
    "custom_pricing": CUSTOM_PRICING,
    "default_pricing": DEFAULT_PRICING,
    "partner_pricing": PARTNER_PRICING,
    "volume_tiers": VOLUME_TIERS,
    "fee_limits": FEE_LIMITS,
    "fx_rates": FX_RATES,
    "merchant_accounts": MERCHANT_ACCOUNTS,
    "pricing_updates": PRICING_UPDATES,
    "fee_ledger": FEE_LEDGER,
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of a pricing table."""
    return SCHEMAS[name]
