"""Change detection over versioned customer rules.

Versions of one (customer_id, payment_method_id) key are put in time order (start,
then end, fixed and variable rate, nulls last; or start and a surrogate key) and
each version is compared with the one before it. By default the comparison reads
null rates as zero and skips versions whose predecessor has a null fixed rate;
``null_safe`` treats null as a value of its own and reports every non-first
version whose rates differ.

All steps share one window partitioned by the key, so the versions are shuffled
once; the lag of several rate columns is computed in the same window pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.precedence import timeline_order
from ratebook.functions.temporal import day_number, open_end, zero_filled

CUSTOMER_KEYS = ("customer_id", "payment_method_id")
RATES = ("fixed_rate", "variable_rate")


def _short(rate: str) -> str:
    return rate.removesuffix("_rate")


def with_previous(versions: DataFrame, keys: Sequence[str] = CUSTOMER_KEYS,
                  rates: Sequence[str] = RATES, tiebreak: str | None = None) -> DataFrame:
    """Each version with ``prev_<rate>`` columns and ``has_prev`` (not first of its key).

    A window per key orders its versions. A pricing key has a few versions a year, so
    the work of one task does not grow with the table.
    """
    w = timeline_order(tuple(keys), tiebreak)
    lags = [F.lag(rate).over(w).alias(f"prev_{rate}") for rate in rates]
    # One projection holds every lag, so they share a single sort and Window operator.
    return versions.select("*", *lags, F.lag(F.lit(True)).over(w).isNotNull().alias("has_prev"))


def _all_present(cols: Sequence[str]) -> Column:
    test = F.lit(True)
    for c in cols:
        test = test & F.col(c).isNotNull()
    return test


def pricing_timeline(versions: DataFrame, keys: Sequence[str] = CUSTOMER_KEYS,
                     tiebreak: str | None = None) -> DataFrame:
    """Every version beside the stored rates of the version before it."""
    prev = with_previous(versions, keys, tiebreak=tiebreak)
    return prev.select(
        *keys, "starts_at", "ends_at",
        F.col("fixed_rate").alias("new_fixed_rate"), F.col("variable_rate").alias("new_variable_rate"),
        F.col("prev_fixed_rate").alias("old_fixed_rate"),
        F.col("prev_variable_rate").alias("old_variable_rate"))


def _changed(rates: Sequence[str], null_safe: bool) -> Column:
    if null_safe:
        tests = [~F.col(r).eqNullSafe(F.col(f"prev_{r}")) for r in rates]
        guard = F.col("has_prev")
    else:
        tests = [zero_filled(r) != zero_filled(f"prev_{r}") for r in rates]
        guard = F.col("prev_fixed_rate").isNotNull()
    any_change = tests[0]
    for t in tests[1:]:
        any_change = any_change | t
    return guard & any_change


def flag_changes(versions: DataFrame, keys: Sequence[str] = CUSTOMER_KEYS,
                 rates: Sequence[str] = RATES, tiebreak: str | None = None,
                 null_safe: bool = False) -> DataFrame:
    """All versions with their previous rates and a boolean ``is_change``.

    The faithful rule (default) needs the previous fixed rate to be present and a
    zero-filled rate to differ: first versions and versions right after a null
    fixed rate are never changes, and null to 0 is no change.
    """
    lag_rates = list(dict.fromkeys([*rates, "fixed_rate"])) if not null_safe else list(rates)
    prev = with_previous(versions, keys, lag_rates, tiebreak)
    return prev.withColumn("is_change", _changed(rates, null_safe))


def detect_changes(versions: DataFrame, keys: Sequence[str] = CUSTOMER_KEYS,
                   rates: Sequence[str] = RATES, tiebreak: str | None = None,
                   as_of: date | str | None = None, null_safe: bool = False,
                   keep: Sequence[str] = (), sort: bool = True) -> DataFrame:
    """Change events: versions whose rates differ from the previous version's.

    Output: ``keep`` columns, the keys, ``pricing_updated_at`` (the version's
    start), then ``new_<rate>`` for every tracked rate followed by ``old_<rate>``.
    ``as_of`` drops versions starting after that day before comparing, so the
    events are those known on that day.
    """
    src = versions
    if as_of is not None:
        src = src.where(F.col("starts_at") <= F.lit(as_of).cast("date"))
    flagged = flag_changes(src, keys, rates, tiebreak, null_safe).where("is_change")
    cols = [*keep, *keys, F.col("starts_at").alias("pricing_updated_at")]
    cols += [F.col(r).alias(f"new_{r}") for r in rates]
    cols += [F.col(f"prev_{r}").alias(f"old_{r}") for r in rates]
    out = flagged.select(*cols)
    return out.orderBy(*keys, "pricing_updated_at") if sort else out


def noop_versions(versions: DataFrame, keys: Sequence[str] = CUSTOMER_KEYS,
                  tiebreak: str | None = None) -> DataFrame:
    """Versions repeating the previous version's zero-filled rates (not real changes)."""
    prev = with_previous(versions, keys, tiebreak=tiebreak)
    same = ((zero_filled("fixed_rate") == zero_filled("prev_fixed_rate"))
            & (zero_filled("variable_rate") == zero_filled("prev_variable_rate")))
    return (prev.where(F.col("prev_fixed_rate").isNotNull() & same)
            .select(*keys, "starts_at", "fixed_rate", "variable_rate",
                    F.col("prev_fixed_rate").alias("prev_fixed"),
                    F.col("prev_variable_rate").alias("prev_variable"))
            .orderBy(*keys, "starts_at"))


def change_features(versions: DataFrame, keys: Sequence[str] = CUSTOMER_KEYS,
                    window_days: int = 90) -> DataFrame:
    """Per version: days since the key's last change before it, and changes in the last N days.

    Changes are the faithful change events, dated at their start. A second
    window over the same key partitioning (ordered by day number) counts events
    in ``[start - (N-1), start]`` and finds the latest event strictly before the
    start, so no join between versions and events is needed.
    """
    flagged = flag_changes(versions, keys).withColumn("_day", day_number("starts_at"))
    by_day = Window.partitionBy(*keys).orderBy("_day")
    event_day = F.when(F.col("is_change"), F.col("_day"))
    return (flagged
            .withColumn("_last", F.max(event_day).over(by_day.rangeBetween(Window.unboundedPreceding, -1)))
            .withColumn("changes_last_90d",
                        F.count(event_day).over(by_day.rangeBetween(-(window_days - 1), 0)))
            .where(_all_present(["starts_at", *keys]))
            .select("pricing_id", *keys, "starts_at",
                    (F.col("_day") - F.col("_last")).cast("int").alias("days_since_last_change"),
                    F.col("changes_last_90d").cast("bigint").alias("changes_last_90d")))
