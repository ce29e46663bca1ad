"""Data-quality checks on rule timelines and payments.

Each check returns its violating rows (usually expected to be empty). The
faithful checks reproduce the usual warehouse formulations, including their known
blind spots; the ``strict`` variants apply the half-open range semantics exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.precedence import rule_precedence, timeline_order
from ratebook.functions.temporal import open_end
from ratebook.operators.changes import with_previous
from ratebook.operators.matching import with_rules_in_force
from ratebook.operators.ranking import identity_columns, sort_spread, with_row_identity
from ratebook.operators.rating import add_fees, candidates, standard_sources

PRICING_COLUMNS = ("customer_id", "payment_method_id", "starts_at", "ends_at", "fixed_rate", "variable_rate")
PAYMENT_COLUMNS = ("payment_id", "customer_id", "payment_method_id", "payment_date", "total_volume")
MATCH_COLUMNS = ("custom_cnt", "default_cnt", "w")
# More candidate rules than these are reported.
MAX_MATCHES = 2
BUCKET_INTERVAL = {"month": "INTERVAL 1 MONTH", "year": "INTERVAL 1 YEAR"}


def _all_present(cols: Sequence[str]) -> Column:
    test = F.lit(True)
    for c in cols:
        test = test & F.col(c).isNotNull()
    return test


# --- timeline checks -------------------------------------------------------------

def overlaps(rules: DataFrame, keys: Sequence[str], strict: bool = False, bucket: str = "year") -> DataFrame:
    """Ordered pairs of different spans of one key that overlap (or touch, unless ``strict``).

    Span of a row: (starts_at, e) with e = coalesce(ends_at, far future). The
    faithful test is ``a.start <= b.e and b.start <= a.e``, so back-to-back
    versions are reported; ``strict`` uses ``<`` and skips empty or inverted
    spans. Identical spans never pair; each pair appears in both orders.

    Rather than comparing every pair of versions of a key, each span is
    repeated once per calendar bucket of the days it covers ([min, max] of its
    bounds, or [start, e - 1] when strict), clipped at the latest lower bound of
    the table; any qualifying pair shares the day max(lower bounds), so a pair is
    compared and emitted only in that day's bucket. Work per key is then the
    pairs within a bucket, not all pairs of the key.
    """
    base = rules.where(_all_present([*keys, "starts_at"])).select(
        *keys, F.col("starts_at").alias("s"), open_end("ends_at").alias("e"))
    if strict:
        base = base.where(F.col("e") > F.col("s"))
        lo, hi = F.col("s"), F.date_sub(F.col("e"), 1)
    else:
        lo, hi = F.least("s", "e"), F.greatest("s", "e")
    spans = base.withColumn("lo", lo).withColumn("hi", hi)
    clip = spans.select(F.max("lo")).scalar()
    spans = spans.withColumn("bucket", F.explode(F.sequence(
        F.trunc("lo", bucket), F.trunc(F.least(F.col("hi"), clip), bucket), F.expr(BUCKET_INTERVAL[bucket]))))
    a = spans.select(*keys, *[F.col(c).alias(f"a_{c}") for c in ("s", "e", "lo", "bucket")])
    b = spans.select(*keys, *[F.col(c).alias(f"b_{c}") for c in ("s", "e", "lo", "bucket")])
    cond = [a[k] == b[k] for k in keys] + [a["a_bucket"] == b["b_bucket"]]
    pairs = a.join(b, cond, "inner")
    if strict:
        meets = (F.col("a_s") < F.col("b_e")) & (F.col("b_s") < F.col("a_e"))
    else:
        meets = (F.col("a_s") <= F.col("b_e")) & (F.col("b_s") <= F.col("a_e"))
    differ = (F.col("a_s") != F.col("b_s")) | (F.col("a_e") != F.col("b_e"))
    home = F.trunc(F.greatest("a_lo", "b_lo"), bucket) == F.col("a_bucket")
    return (pairs.where(meets & differ & home)
            .select(*[a[k] for k in keys], F.col("a_s").alias("a_starts_at"), F.col("a_e").alias("a_ends_at"),
                    F.col("b_s").alias("b_starts_at"), F.col("b_e").alias("b_ends_at"))
            .orderBy(*keys, "a_starts_at"))


def duplicate_starts(rules: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with several versions starting on the same day, and how many."""
    return (rules.groupBy(*keys, "starts_at").agg(F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") > 1).orderBy(*keys, "starts_at"))


def gaps(rules: DataFrame, keys: Sequence[str], strict: bool = False, tiebreak: str | None = None) -> DataFrame:
    """Versions starting after the previous coverage of their key has ended.

    Faithful: compares with the previous row's end only and needs more than one
    day between them, so one-day holes are missed and a nested earlier span can
    cause a false gap. Strict: compares with the latest end of all earlier rows, and, ends
    being exclusive, any start after it is a hole. ``tiebreak`` orders
    versions starting on the same day by a surrogate key instead.
    """
    e = open_end("ends_at")
    if strict:
        src = rules.where(F.col("starts_at").isNotNull())
        w = timeline_order(tuple(keys), tiebreak)
        src = src.withColumn("prev_end", F.max(e).over(w.rowsBetween(Window.unboundedPreceding, -1)))
        is_gap = F.col("starts_at") > F.col("prev_end")
    else:
        src = (with_previous(rules.withColumn("_end", e), keys, rates=("_end",), tiebreak=tiebreak)
               .withColumnRenamed("prev__end", "prev_end"))
        is_gap = F.datediff("starts_at", "prev_end") > 1
    return (src
            .where(F.col("starts_at").isNotNull() & F.col("prev_end").isNotNull() & is_gap)
            .select(*keys, "starts_at", e.alias("ends_at_norm"), "prev_end")
            .orderBy(*keys, "starts_at"))


def _pricing_rows(df: DataFrame) -> DataFrame:
    cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in PRICING_COLUMNS]
    return df.select("pricing_id", *cols)


def tagged_rows(custom: DataFrame, default: DataFrame, test: Column) -> DataFrame:
    """Rows of both rule tables passing ``test``, tagged src 'custom' or 'default'."""
    c = _pricing_rows(custom.where(test)).select(F.lit("custom").alias("src"), "*")
    d = _pricing_rows(default.where(test)).select(F.lit("default").alias("src"), "*")
    return c.unionByName(d)


def _inverted() -> Column:
    return F.col("ends_at").isNotNull() & (F.col("ends_at") < F.col("starts_at"))


def inverted_ranges(custom: DataFrame, default: DataFrame) -> DataFrame:
    """Rows of both sources whose end lies before their start (empty spans excluded)."""
    return tagged_rows(custom, default, _inverted())


def custom_inverted_ranges(custom: DataFrame) -> DataFrame:
    """Customer rules whose end lies before their start."""
    return _pricing_rows(custom.where(_inverted()))


def empty_spans(custom: DataFrame, default: DataFrame) -> DataFrame:
    """Rows of both sources ending on the day they start, which never apply."""
    return tagged_rows(custom, default, F.col("ends_at") == F.col("starts_at"))


def null_rates(custom: DataFrame) -> DataFrame:
    """Customer rules with both rates missing."""
    return _pricing_rows(custom.where(F.col("fixed_rate").isNull() & F.col("variable_rate").isNull()))


def negative_rates(custom: DataFrame, default: DataFrame) -> DataFrame:
    """Rows of both sources with a negative rate (untagged)."""
    test = (F.col("fixed_rate") < 0) | (F.col("variable_rate") < 0)
    return _pricing_rows(custom.where(test)).unionByName(_pricing_rows(default.where(test)))


# Tunable rate bounds (inclusive); None means unbounded on that side.
DEFAULT_RATE_BOUNDS = {"fixed_rate": (Decimal("0"), Decimal("1.0000")),
                       "variable_rate": (Decimal("0"), Decimal("0.0500"))}


def rate_bounds(custom: DataFrame, default: DataFrame,
                bounds: Mapping[str, tuple[Decimal | None, Decimal | None]] = DEFAULT_RATE_BOUNDS) -> DataFrame:
    """Rows of both sources with a present rate outside its inclusive bounds."""
    test = F.lit(False)
    for column, (low, high) in bounds.items():
        c = F.col(column)
        if low is not None:
            test = test | F.coalesce(c < F.lit(low), F.lit(False))
        if high is not None:
            test = test | F.coalesce(c > F.lit(high), F.lit(False))
    return tagged_rows(custom, default, test)


# --- payment checks ----------------------------------------------------------------

def match_summary(payments: DataFrame, custom: DataFrame, default: DataFrame) -> DataFrame:
    """Per payment_id with a candidate rule: candidates of each source, and the winner ``w``.

    The checks on payments below all read this one result.
    """
    keyed = payments.where(F.col("payment_id").isNotNull())
    return (candidates(keyed, standard_sources(custom, default), keep=("payment_id",))
            .groupBy("payment_id")
            .agg(F.count_if(F.col("priority_id") == 1).alias("custom_cnt"),
                 F.count_if(F.col("priority_id") == 2).alias("default_cnt"),
                 F.max(rule_precedence()).alias("w")))


def matched_payments(payments: DataFrame, custom: DataFrame, default: DataFrame, distinct_ids: bool = False) -> DataFrame:
    """Every payments row beside the ``match_summary`` of its payment_id, null without a candidate rule.

    With ``distinct_ids`` each row has a payment_id that no other has. It is then matched by
    itself, and rows need not be brought together by id.
    """
    rows = payments.select(*PAYMENT_COLUMNS)
    if not distinct_ids:
        return rows.join(match_summary(payments, custom, default), "payment_id", "left")
    counts, best = [], []
    for source, count in zip(standard_sources(custom, default), MATCH_COLUMNS):
        name = f"_{count}"
        rows = with_rules_in_force(rows, source, name)
        counts.append(F.when(F.col(name).isNotNull(), F.size(name)).otherwise(0).cast("long").alias(count))
        best.append(F.array_max(name))
    return rows.select(*PAYMENT_COLUMNS, *counts, F.coalesce(*best).alias("w"))


def questionable(matched: DataFrame) -> DataFrame:
    """The rows of ``matched_payments`` that lack a rule, have too many, or have a fee below zero.

    The other payments pass the three checks below, which then need not read them.
    """
    fees = add_fees(matched.select("*", "w.fixed_rate", "w.variable_rate"))
    many = F.col("custom_cnt") + F.col("default_cnt") > MAX_MATCHES
    return fees.where(F.col("w").isNull() | many | _any_fee_negative()).select(*matched.columns)


def unpriced_payments(payments: DataFrame, matches: DataFrame) -> DataFrame:
    """Payments rows whose payment_id matched no rule of either source (null ids included)."""
    return payments.join(matches, "payment_id", "left_anti").select(*PAYMENT_COLUMNS)


def match_counts(payments: DataFrame, matches: DataFrame, max_matches: int = MAX_MATCHES, per_source: bool = False) -> DataFrame:
    """Payments rows with too many candidate rules before ranking.

    Counts are per payment_id over the candidates of all its rows. The default
    test is ``custom_cnt + default_cnt > max_matches``; ``per_source`` flags more
    than one candidate from the same source instead.
    """
    keyed = with_row_identity(payments).where(F.col("payment_id").isNotNull())
    counts = matches.drop("w").withColumn("total_matches", F.col("custom_cnt") + F.col("default_cnt"))
    if per_source:
        counts = counts.where((F.col("custom_cnt") > 1) | (F.col("default_cnt") > 1))
    else:
        counts = counts.where(F.col("total_matches") > max_matches)
    out = keyed.select("payment_id", *identity_columns(keyed)).join(counts, "payment_id", "inner")
    if per_source:
        return out.drop(*identity_columns(keyed))
    return sort_spread(out, [F.col("total_matches").desc()])


def _any_fee_negative() -> Column:
    return (F.col("total_fixed_fee") < 0) | (F.col("total_variable_fee") < 0) | (F.col("total_fee") < 0)


def negative_fees(rated: DataFrame) -> DataFrame:
    """Rated rows with any fee below zero (null fees are not negative)."""
    return rated.where(_any_fee_negative())


def payment_duplicates(payments: DataFrame) -> DataFrame:
    """Payment ids on more than one row, with their distinct rows and volumes.

    Exact copies are first collapsed by an aggregate over all columns, which
    combines map-side, so an id repeated on a huge number of identical rows
    reaches the shuffle as one row per task.
    """
    rows = (payments.where(F.col("payment_id").isNotNull())
            .groupBy(*payments.columns).agg(F.count(F.lit(1)).alias("_n")))
    return (rows.groupBy("payment_id")
            .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("total_volume").alias("distinct_volumes"))
            .where(F.col("row_count") > 1))


def ledger_customer_mismatches(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Ledger lines whose customer differs from that of the payment's latest-ingested row.

    Lines without a known payment are left out. A payment without a customer differs
    from every line.
    """
    owner = (payments.where(F.col("payment_id").isNotNull()).groupBy("payment_id")
             .agg(F.max(F.struct("ingested_at", "customer_id"))["customer_id"].alias("payment_customer_id")))
    return (ledger.join(owner, "payment_id")
            .where(~F.col("customer_id").eqNullSafe(F.col("payment_customer_id")))
            .select("ledger_id", "payment_id", "customer_id", "payment_customer_id", "invoice_id", "billed_fee"))


def unknown_methods(payments: DataFrame, default: DataFrame) -> DataFrame:
    """Payment method ids (exact text, null included) that no default rule knows."""
    known = default.select("payment_method_id").distinct()
    return (payments.groupBy("payment_method_id").agg(F.count(F.lit(1)).alias("payment_rows"))
            .join(known, "payment_method_id", "left_anti"))


# --- checks on the auxiliary rule tables ----------------------------------------------

# Stands for the top of a band that has none; above every volume.
NO_TOP = Decimal("9999999999999999.99")


def band_issues(tiers: DataFrame) -> DataFrame:
    """Volume bands of one method and validity range that leave a hole or overlap the next band.

    Bands are ordered by volume_from within (payment_method_id, starts_at, ends_at);
    the next band's volume_from is compared with the highest top so far: 'hole' (next
    starts above it), 'overlap' (next starts below it), or 'unbounded_not_last' where
    the band itself has no top but another band follows.
    """
    scope = ["payment_method_id", "starts_at", "ends_at"]
    w = Window.partitionBy(*scope).orderBy(F.col("volume_from").asc(), F.col("tier_no").asc())
    nxt = tiers.withColumn("next_tier_no", F.lead("tier_no").over(w)) \
        .withColumn("next_volume_from", F.lead("volume_from").over(w)) \
        .withColumn("_top", F.max(F.coalesce("volume_to", F.lit(NO_TOP).cast("decimal(18,2)")))
                    .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    issue = (F.when(F.col("volume_to").isNull(), F.lit("unbounded_not_last"))
             .when(F.col("next_volume_from") > F.col("_top"), F.lit("hole"))
             .when(F.col("next_volume_from") < F.col("_top"), F.lit("overlap")))
    return (nxt.where(F.col("next_volume_from").isNotNull())
            .withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select(*scope, "tier_no", "volume_to", "next_tier_no", "next_volume_from", "issue"))


def missing_rate_days(fx: DataFrame) -> DataFrame:
    """Business days (Monday to Friday) inside each currency's feed span that have no rate.

    The calendar per currency runs from its first to its last rate day, so its
    size depends on the span of the feed, not on the number of rate rows.
    """
    span = fx.groupBy("currency").agg(F.min("rate_date").alias("_first"), F.max("rate_date").alias("_last"))
    days = span.select("currency", F.explode(F.sequence("_first", "_last")).alias("rate_date"))
    business = days.where(F.dayofweek("rate_date").between(2, 6))
    present = fx.select("currency", "rate_date").distinct()
    return business.join(present, ["currency", "rate_date"], "left_anti").select(
        "currency", F.col("rate_date").alias("missing_day"))
