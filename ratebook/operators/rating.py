"""Rating: the one rule in force for each payment, and its fees.

Sources are ranked by priority (customer rules before partner rules before method
defaults); within a source the latest start wins, then the latest end, the higher
fixed rate and the higher variable rate, nulls last. Payment rows sharing a
payment_id share the winner chosen over all their candidates, and the winning row
supplies both rates: a null customer rate is read as zero, never filled from the
default.

Plan shape: each source is matched on its keys (method defaults and partner
rules are small enough for the planner to broadcast; customer rules use a hash or
sort-merge join), the candidates are reduced to one winner per payment_id with a ``max``
aggregate that combines map-side, and the winners are joined back to the
payments on payment_id so every payment row, priced or not, is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.precedence import rule_precedence
from ratebook.functions.temporal import in_force, open_end, zero_filled
from ratebook.operators.matching import PAYMENT_FIELDS, RuleSource, match_rules, with_rules_in_force
from ratebook.operators.ranking import identity_columns, number_within_groups, sort_spread, with_row_identity

CUSTOMER_KEYS = ("customer_id", "payment_method_id")
METHOD_KEYS = ("payment_method_id",)
PARTNER_KEYS = ("partner_id", "payment_method_id")

# Source names and priorities of the rating (lower priority id wins).
CUSTOM = "custom_pricing"
PARTNER = "partner_pricing"
DEFAULT = "default_pricing"

FEE_COLUMNS = ("payment_id", "total_volume", "total_fixed_fee", "total_variable_fee", "total_fee")


def custom_source(custom: DataFrame, priority_id: int = 1) -> RuleSource:
    return RuleSource(custom, CUSTOMER_KEYS, priority_id, CUSTOM)


def partner_source(partner: DataFrame, priority_id: int = 2) -> RuleSource:
    return RuleSource(partner, PARTNER_KEYS, priority_id, PARTNER, fixed_size=True)


def default_source(default: DataFrame, priority_id: int = 2) -> RuleSource:
    return RuleSource(default, METHOD_KEYS, priority_id, DEFAULT, fixed_size=True)


def standard_sources(custom: DataFrame, default: DataFrame) -> list[RuleSource]:
    """Customer rules (priority 1) before method defaults (priority 2)."""
    return [custom_source(custom), default_source(default)]


def candidates(payments: DataFrame, sources: Sequence[RuleSource], point: str = "payment_date",
               keep: Sequence[str] = PAYMENT_FIELDS, bucket: str | None = None,
               bucket_fixed_size: bool = False, rule_id: str | None = None) -> DataFrame:
    """All matches of all sources stacked (union of the per-source matches)."""
    parts = [match_rules(payments, s, point=point, keep=tuple(keep),
                         bucket=bucket if (bucket and (bucket_fixed_size or not s.fixed_size)) else None,
                         rule_id=rule_id)
             for s in sources]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def candidate_order(tiebreak: str | None = None) -> list:
    """Priority, then latest start, latest end, higher fixed and variable rate, nulls last.

    With ``tiebreak``, the highest value of that column decides between equal starts instead.
    """
    latest = [F.col("priority_id").asc(), F.col("starts_at").desc_nulls_last()]
    if tiebreak:
        return [*latest, F.col(tiebreak).desc_nulls_last()]
    return [*latest, open_end("ends_at").desc_nulls_last(), F.col("fixed_rate").desc_nulls_last(),
            F.col("variable_rate").desc_nulls_last()]


def rank_candidates(matches: DataFrame) -> DataFrame:
    """Number each payment_id's candidates with a window (one task per payment_id)."""
    w = Window.partitionBy("payment_id").orderBy(*candidate_order())
    return matches.withColumn("rn", F.row_number().over(w))


def ranked_candidates(payments: DataFrame, sources: Sequence[RuleSource], tiebreak: str | None = None) -> DataFrame:
    """All candidates numbered per payment_id (null ids one group) by priority, then latest start.

    ``tiebreak`` names a column of the rules, such as their surrogate key, whose highest value
    comes first among equal starts.

    Numbering is spread over range partitions (``ranking.number_within_groups``),
    so a payment_id with a huge number of candidate rows, or the group of all
    null ids, is numbered by many tasks.
    """
    keyed = with_row_identity(payments)
    ident = identity_columns(keyed)
    matches = candidates(keyed, sources, keep=(*PAYMENT_FIELDS, *ident), rule_id=tiebreak or "pricing_id")
    rest = ["_rule_id", "customer_id", "payment_method_id", "payment_date", "total_volume"]
    numbered = number_within_groups(matches, "payment_id", candidate_order(tiebreak and "_rule_id"), rest)
    return numbered.select(*PAYMENT_FIELDS, "starts_at", "ends_at", "fixed_rate", "variable_rate",
                           "priority_id", "priority_name", "rn")


def winners(payments: DataFrame, sources: Sequence[RuleSource], point: str = "payment_date",
            bucket: str | None = None, by: Sequence[str] = ("payment_id",),
            null_keys: bool = False) -> DataFrame:
    """One row per value of ``by`` with a candidate: the ``by`` columns and the winning rule struct ``w``.

    By default rows with a null payment_id match nothing; with ``null_keys`` a
    null is a key value of its own (used when ``by`` identifies single rows).
    The candidates of all sources are stacked and reduced by ``max``, which
    combines map-side before the shuffle on ``by``.
    """
    keyed = payments
    if not null_keys:
        for k in by:
            keyed = keyed.where(F.col(k).isNotNull())
    return best_candidates(candidates(keyed, sources, point=point, keep=tuple(by), bucket=bucket), by)


def best_candidates(matches: DataFrame, by: Sequence[str] = ("payment_id",)) -> DataFrame:
    """The winning rule struct ``w`` of each value of ``by`` among its candidates."""
    return matches.groupBy(*by).agg(F.max(rule_precedence()).alias("w"))


def price_payments(payments: DataFrame, sources: Sequence[RuleSource], point: str = "payment_date",
                   bucket: str | None = None, by: Sequence[str] = ("payment_id",),
                   null_keys: bool = False) -> DataFrame:
    """Payments with the winner's priority_name, fixed_rate, variable_rate, starts_at, ends_at.

    Every payments row is kept with its own columns; the rule columns are null
    when nothing matches (also for a null payment_id). Rows sharing the ``by``
    values share the winner chosen over all their candidates.
    """
    return with_winners(payments, winners(payments, sources, point=point, bucket=bucket, by=by, null_keys=null_keys),
                        by, null_keys)


def with_winners(payments: DataFrame, win: DataFrame, by: Sequence[str] = ("payment_id",),
                 null_keys: bool = False) -> DataFrame:
    """Every payments row beside the rule that ``win`` holds for its ``by`` values, if any."""
    p, x = payments.alias("p"), win.alias("x")
    cond = [F.col(f"p.{k}").eqNullSafe(F.col(f"x.{k}")) if null_keys else F.col(f"p.{k}") == F.col(f"x.{k}")
            for k in by]
    joined = p.join(x, cond, "left")
    return joined.select(
        "p.*",
        F.col("x.w.priority_name").alias("priority_name"),
        F.col("x.w.fixed_rate").alias("fixed_rate"),
        F.col("x.w.variable_rate").alias("variable_rate"),
        F.col("x.w.starts_at").alias("rule_starts_at"),
        F.col("x.w.ends_at").alias("rule_ends_at"),
    )


def price_rows(payments: DataFrame, sources: Sequence[RuleSource]) -> DataFrame:
    """Each row with the fixed_rate and variable_rate of the best rule that matches the row itself.

    Equal to ``price_payments`` where no two rows share a payment_id. ``sources`` come in order of priority.
    """
    rows = payments
    for i, source in enumerate(sources):
        rows = with_rules_in_force(rows, source, f"_rules{i}").withColumn(f"_rules{i}", F.array_max(f"_rules{i}"))
    best = F.coalesce(*[F.col(f"_rules{i}") for i in range(len(sources))])
    return rows.select(*payments.columns, best.alias("_best")).select(*payments.columns, "_best.fixed_rate", "_best.variable_rate")


def add_fees(priced: DataFrame) -> DataFrame:
    """Exact fees from the winner's rates: fixed, variable = rate x volume, and total.

    The variable rate is a fraction of the volume; nothing is rounded. Types are
    decimal(10,4), decimal(29,6) and decimal(30,6); a null volume gives null
    variable and total fees.
    """
    fixed_fee = zero_filled("fixed_rate")
    variable_fee = zero_filled("variable_rate") * F.col("total_volume")
    return (priced
            .withColumn("total_fixed_fee", fixed_fee)
            .withColumn("total_variable_fee", variable_fee)
            .withColumn("total_fee", F.col("total_fixed_fee") + F.col("total_variable_fee")))


def active_pricing(payments: DataFrame, custom: DataFrame, default: DataFrame) -> DataFrame:
    """The winning rule per payments row, unpriced rows kept with null source and rates."""
    return (price_payments(payments, standard_sources(custom, default))
            .select("payment_id", "total_volume", "priority_name", "fixed_rate", "variable_rate"))


def fee_breakdown(payments: DataFrame, sources: Sequence[RuleSource], point: str = "payment_date",
                  bucket: str | None = None) -> DataFrame:
    """Fees per payments row with the pricing source that produced them."""
    return (add_fees(price_payments(payments, sources, point=point, bucket=bucket))
            .select("payment_id", "total_volume", "priority_name",
                    "total_fixed_fee", "total_variable_fee", "total_fee"))


def rate_payments(payments: DataFrame, custom: DataFrame, default: DataFrame,
                  bucket: str | None = None, sort: bool = True) -> DataFrame:
    """Fees of every payments row, repeats kept, optionally sorted by payment_id.

    ``bucket`` ("month" or "year") matches customer rules within calendar buckets;
    the rows are the same, only the join shape changes. The sort breaks ties by
    each row's position in its source file, so a payment_id repeated on a huge
    number of rows still spreads over several range partitions.
    """
    if not sort:
        return (add_fees(price_payments(payments, standard_sources(custom, default), bucket=bucket))
                .select(*FEE_COLUMNS))
    keyed = with_row_identity(payments)
    out = (add_fees(price_payments(keyed, standard_sources(custom, default), bucket=bucket))
           .select(*FEE_COLUMNS, *identity_columns(keyed)))
    return sort_spread(out, [F.col("payment_id").asc()])


def pricing_trace(payments: DataFrame, custom: DataFrame, default: DataFrame) -> DataFrame:
    """The pricing row behind each payments row's fee, where the highest pricing_id settles equal starts.

    ``tied_rules`` counts the other rows of the winner's source that match the payment_id
    and start on the same day. Most payments have one row, which is traced by itself. Rows
    that share a payment_id are matched together first: each rule counts once for them.
    """
    keyed = payments.where(F.col("payment_id").isNotNull())
    sources = standard_sources(custom, default)
    repeated = keyed.groupBy("payment_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    rule = ["priority_id", "priority_name", "starts_at", "_rule_id", "fixed_rate", "variable_rate"]
    found = ["starts_at", "_rule_id", "priority_name", "fixed_rate", "variable_rate"]
    matches = candidates(keyed.join(repeated, "payment_id", "left_semi"), sources, keep=("payment_id",), rule_id="pricing_id")
    by_start = (matches.groupBy("payment_id", *rule).agg(F.lit(1).alias("_one"))
                .groupBy("payment_id", "priority_id", "starts_at")
                .agg(F.max(F.struct(*found)).alias("r"), (F.count(F.lit(1)) - 1).alias("ties")))
    shared = by_start.groupBy("payment_id").agg(
        F.max(F.struct((-F.col("priority_id")).alias("rank"), "starts_at", "r", "ties")).alias("_shared"))

    rows = payments.select("payment_id", "customer_id", "payment_method_id", "payment_date", "total_volume").join(shared, "payment_id", "left")
    own = []
    for i, source in enumerate(sources):
        name = f"_rules{i}"
        entry = F.struct("starts_at", F.col("pricing_id").alias("_rule_id"), F.lit(source.priority_name).alias("priority_name"),
                         "fixed_rate", "variable_rate", open_end("ends_at").alias("end_norm"))
        rows = with_rules_in_force(rows, source, name, entry).withColumn(f"_best{i}", F.array_max(name))
        ties = F.size(F.filter(name, lambda r: r["starts_at"] == F.col(f"_best{i}.starts_at"))) - 1
        own.append(F.when(F.col(f"_best{i}").isNotNull(), F.struct(
            F.struct(*[F.col(f"_best{i}.{c}") for c in found]).alias("r"), ties.cast("long").alias("ties"))))
    together = F.when(F.col("_shared").isNotNull(), F.struct("_shared.r", "_shared.ties"))
    traced = (rows.select("payment_id", "total_volume", F.when(F.col("payment_id").isNotNull(), F.coalesce(together, *own)).alias("w"))
              .select("payment_id", "total_volume", "w.r.priority_name", F.col("w.r._rule_id").alias("pricing_id"), "w.r.starts_at",
                      "w.r.fixed_rate", "w.r.variable_rate", F.coalesce("w.ties", F.lit(0)).cast("long").alias("tied_rules")))
    return add_fees(traced).select("payment_id", "total_volume", "priority_name", "pricing_id", "starts_at",
                                   "fixed_rate", "variable_rate", "total_fee", "tied_rules")


def rate_from_price_table(payments: DataFrame, prices: DataFrame, default: DataFrame) -> DataFrame:
    """Fees of every payments row, custom rules taken from a table of disjoint spans.

    ``prices`` comes from ``timelines.price_table``: at most one span holds a payment's date,
    and it names the start and end of the rule it was cut from. So rows that share a
    payment_id still share the winner over all their matches.
    """
    keyed = payments.where(F.col("payment_id").isNotNull())
    p, s = keyed.alias("p"), prices.alias("s")
    held = [F.col(f"p.{k}") == F.col(f"s.{k}") for k in CUSTOMER_KEYS]
    held.append(in_force("p.payment_date", "s.span_start", "s.span_end"))
    custom = p.join(s, held).select(
        "p.payment_id", "s.starts_at", "s.ends_at", "s.fixed_rate", "s.variable_rate",
        F.lit(1).alias("priority_id"), F.lit(CUSTOM).alias("priority_name"))
    matches = custom.unionByName(candidates(keyed, [default_source(default)], keep=("payment_id",)))
    return add_fees(with_winners(payments, best_candidates(matches))).select(*FEE_COLUMNS)


def rate_with_partner_overrides(payments: DataFrame, custom: DataFrame, partner: DataFrame,
                                default: DataFrame) -> DataFrame:
    """Rating with partner rules between customer rules and method defaults."""
    sources = [custom_source(custom, 1), partner_source(partner, 2), default_source(default, 3)]
    return fee_breakdown(payments, sources)
