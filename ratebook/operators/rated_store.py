"""Stored rated payments and monthly revenue that runs only add to.

The payments are one Parquet table, partitioned by month. A run appends a row for each payment
whose stored row is no longer right, and a row that takes a payment out of a month it has left.
The latest row of a payment in a month counts, so a reader of one month reads that month's files
alone, and files without a change stay as they are.

Every row also holds the values that it replaces. The revenue totals add the new values of the
rows since their last update and take away the replaced ones, without reading older payments.

Each run compares what is stored with what should be. So a run that stopped midway, even while
its files were moved into place, is simply repeated.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratebook.operators.matching import RULE_FIELDS
from ratebook.operators.rating import CUSTOMER_KEYS, METHOD_KEYS, add_fees, price_rows, standard_sources
from ratebook.sources.sinks import checkpoint_root

INPUTS = ("payment_id", "customer_id", "payment_method_id", "payment_date", "total_volume", "ingested_at")
REPORTED = ("payment_date", "total_volume", "total_fixed_fee", "total_variable_fee", "total_fee")
STORED = T.StructType([
    T.StructField("payment_id", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("payment_method_id", T.StringType()), T.StructField("payment_date", T.DateType()),
    T.StructField("total_volume", T.DecimalType(18, 2)), T.StructField("ingested_at", T.TimestampType()),
    T.StructField("total_fixed_fee", T.DecimalType(10, 4)), T.StructField("total_variable_fee", T.DecimalType(29, 6)),
    T.StructField("total_fee", T.DecimalType(30, 6))])
COUNTED = T.StructType([f for f in STORED if f.name in ("payment_method_id", "total_volume", "total_fee")])
LOG = T.StructType([*STORED, T.StructField("present", T.BooleanType()), T.StructField("replaced", COUNTED),
                    T.StructField("refresh_status", T.StringType()), T.StructField("run", T.IntegerType()), T.StructField("month", T.StringType())])
UNDATED = "undated"
TOTALS = ("month date, payment_method_id string, payments long, volume decimal(38,2), fees decimal(38,6), "
          "volumes long, fee_values long, run int")


def month_name(day: Column | str) -> Column:
    """Name of a day's month in the stored table; payments without a date share one."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit(UNDATED))


def _read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stored table, or an empty one before its first row.

    The planner sees that the filter leaves nothing, and drops all joins with the table.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema).where(F.lit(False))


def _last_run(table: DataFrame) -> int:
    return table.agg(F.max("run")).first()[0] or 0


def _held(log: DataFrame, columns: Sequence[str] = tuple(STORED.fieldNames())) -> DataFrame:
    """The latest row of each payment in each month that it has not left.

    The few rows of a payment are brought together first, so what follows by payment_id needs no other shuffle.
    """
    others = [c for c in columns if c != "payment_id"]
    return (log.select("payment_id", "month", "run", "present", *others).repartition("payment_id")
            .groupBy("payment_id", "month").agg(F.max(F.struct("run", "present", *others)).alias("_row"))
            .select("payment_id", "month", "_row.*").where("present"))


def read_rated(spark: SparkSession, root: str, months: Collection[str] | None = None,
               columns: Sequence[str] = tuple(STORED.fieldNames())) -> DataFrame:
    """The stored payments, or only those of some months ("2024-05"), whose files alone are read."""
    log = _read(spark, f"{root}/payments", LOG)
    return _held(log if months is None else log.where(F.col("month").isin(*months)), columns).select(*columns)


def count_rated(spark: SparkSession, root: str) -> int:
    """The number of rows of ``read_rated``: those put in a month, less those that they replace or take out."""
    put, gone = F.col("present").cast("int"), F.col("replaced").isNotNull().cast("int")
    return _read(spark, f"{root}/payments", LOG).agg(F.sum(put - gone)).first()[0] or 0


def _latest(payments: DataFrame) -> DataFrame:
    """The row of each payment_id with the latest ingested_at."""
    others = [c for c in INPUTS if c not in ("payment_id", "ingested_at")]
    return (payments.where(F.col("payment_id").isNotNull()).groupBy("payment_id")
            .agg(F.max(F.struct("ingested_at", *others)).alias("r"))
            .select("payment_id", "r.*").select(*INPUTS))


def changed_keys(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose rules differ between two versions of a rule table."""
    columns = [*keys, *RULE_FIELDS]
    counted = (before.select(*columns, F.lit(1).alias("n")).unionByName(after.select(*columns, F.lit(-1).alias("n")))
               .groupBy(*columns).agg(F.sum("n").alias("n")))
    return counted.where(F.col("n") != 0).select(*keys).distinct()


def _log_rows(rated: DataFrame, run: int) -> DataFrame:
    """What to append: rated payments that differ from their stored rows, and months that a payment has left.

    ``rated`` has a payment's stored rows in ``_last`` and, one for each month, ``_months``.
    The result holds the rates in place of the fees, which are wider.
    """
    columns = STORED.fieldNames()
    both = rated.withColumn("_month", month_name("payment_date"))
    old = F.col("_last")
    reported = F.struct(*REPORTED).eqNullSafe(F.struct(*[old[c] for c in REPORTED]))
    status = F.when(old.isNull(), "new").when(~reported, "changed").otherwise("unchanged")
    replaced = F.get(F.filter("_months", lambda m: m["month"] == F.col("_month")), F.lit(0))
    left = F.transform(F.filter("_months", lambda m: m["month"] != F.col("_month")),
                       lambda m: F.struct(m["month"].alias("month"), F.lit(False).alias("present"), m.alias("old")))
    rows = F.concat(F.array(F.struct(F.col("_month").alias("month"), F.lit(True).alias("present"), replaced.alias("old"))),
                    F.coalesce(left, F.array().cast(_left_type(rated))))
    same = F.struct(*columns[1:]).eqNullSafe(F.struct(*[F.col(f"_r.old.{c}") for c in columns[1:]]))
    return (both.withColumn("refresh_status", status).withColumn("_r", F.explode(rows))
            .where(~F.col("_r.present") | F.col("_r.old").isNull() | ~same)
            .select(*INPUTS, "fixed_rate", "variable_rate", "_r.present", F.when(F.col("_r.old").isNotNull(), F.struct(*[F.col(f"_r.old.{c}") for c in COUNTED.names])).alias("replaced"),
                    "refresh_status", F.lit(run).alias("run"), "_r.month"))


def _left_type(rated: DataFrame) -> str:
    """Type of the list of months that a payment has left."""
    return f"array<struct<month: string, present: boolean, old: {rated.schema['_months'].dataType.elementType.simpleString()}>>"


def refresh(spark: SparkSession, root: str, arrivals: DataFrame, custom: DataFrame, default: DataFrame,
            distinct_ids: bool = False) -> DataFrame:
    """Bring the payments stored at ``root`` up to date; returns the rows it changed, with a refresh_status.

    Rated anew are payments that arrived later than their stored row, and stored payments
    whose customer and method, or method, have other rules than in the last run. The table
    then equals one built from nothing. Status is 'new', 'changed' (another date, volume or
    fee) or 'unchanged' (only other values differ). Without any difference nothing is written.
    With ``distinct_ids`` each arrival has a payment_id that no other has, so none is looked for.
    """
    checkpoint_root(spark)
    columns, log = STORED.fieldNames(), _read(spark, f"{root}/payments", LOG)
    stored = _held(log).groupBy("payment_id").agg(F.max(F.struct("run", *columns[1:])).alias("_last"),
                                                  F.collect_list(F.struct("month", *columns[1:])).alias("_months"))
    repriced = None
    renewed = []
    for name, rules, keys in (("custom", custom, CUSTOMER_KEYS), ("default", default, METHOD_KEYS)):
        rules, path = rules.select(*keys, *RULE_FIELDS), f"{root}/rules/{name}"
        known = _read(spark, path, T.StructType([*rules.schema, T.StructField("run", T.IntegerType())]))
        last = _last_run(known)
        touched = changed_keys(known.where(F.col("run") == last), rules, keys).checkpoint(eager=True)
        if not touched.isEmpty():
            renewed.append((rules.withColumn("run", F.lit(last + 1)), path))
            ids = _held(log, keys).join(touched, list(keys), "left_semi").select("payment_id")
            repriced = ids if repriced is None else repriced.unionByName(ids)

    # After a run that stopped midway a payment may still be in a month that it has left.
    again = F.size("_months") > 1
    if repriced is not None:
        stored = stored.join(repriced.distinct().withColumn("_repriced", F.lit(True)), "payment_id", "left")
        again = again | F.col("_repriced")
    # Each payment meets its stored rows once, and keeps them until it is compared with them.
    latest = arrivals if distinct_ids else _latest(arrivals)
    known = latest.select("payment_id", F.struct(*INPUTS[1:]).alias("_new")).join(stored, "payment_id", "full")
    newer = F.col("_new").isNotNull() & (F.col("_last").isNull() | (F.col("_new.ingested_at") > F.col("_last.ingested_at")))
    inputs = [F.when(newer, F.col(f"_new.{c}")).otherwise(F.col(f"_last.{c}")).alias(c) for c in INPUTS[1:]]
    rows = known.where(newer | again).select("payment_id", *inputs, "_last", "_months")
    run = _last_run(log) + 1
    changes = _log_rows(add_fees(price_rows(rows, standard_sources(custom, default))), run)
    # A month's rows come together in few files, but a large month is spread over several tasks.
    add_fees(changes.hint("rebalance", "month")).select(*LOG.names).write.mode("append").partitionBy("month").parquet(f"{root}/payments")
    for rules, path in renewed:  # last, so that a run that stopped before rates these payments again
        rules.write.mode("append").partitionBy("run").parquet(path)
    return _read(spark, f"{root}/payments", LOG).where((F.col("run") == run) & F.col("present")).select(*columns, "refresh_status")


def refresh_revenue(spark: SparkSession, root: str) -> None:
    """Correct the monthly revenue totals stored at ``root`` by the payments that changed since their last update.

    Only totals that change are written, together in one small file, so all of an update
    counts or nothing.
    """
    totals = _read(spark, f"{root}/revenue", TOTALS)
    log = _read(spark, f"{root}/payments", LOG).where(F.col("run") > _last_run(totals))
    added = F.when(F.col("present"), F.struct(F.lit(1).alias("sign"), *COUNTED.names))
    taken = F.when(F.col("replaced").isNotNull(), F.struct(F.lit(-1).alias("sign"), *[F.col(f"replaced.{c}") for c in COUNTED.names]))
    month = F.when(F.col("month") != UNDATED, F.to_date(F.concat("month", F.lit("-01"))))
    rows = log.select(month.alias("month"), "run", F.explode(F.array_compact(F.array(added, taken))).alias("r")).select("month", "run", "r.*")
    changes = (rows.groupBy("month", "payment_method_id").agg(
        F.sum("sign").alias("payments"), F.sum(F.col("sign") * F.col("total_volume")).alias("volume"),
        F.sum(F.col("sign") * F.col("total_fee")).cast("decimal(38,6)").alias("fees"),
        F.sum(F.when(F.col("total_volume").isNotNull(), F.col("sign")).otherwise(0)).alias("volumes"),
        F.sum(F.when(F.col("total_fee").isNotNull(), F.col("sign")).otherwise(0)).alias("fee_values"), F.max("run").alias("run"))
        .where("payments != 0 or volumes != 0 or fee_values != 0 or volume != 0 or fees != 0").withColumn("_changed", F.lit(True)))
    sums = [F.sum(F.coalesce(c, F.lit(0))).cast(t).alias(c) for c, t in (
        ("payments", "long"), ("volume", "decimal(38,2)"), ("fees", "decimal(38,6)"), ("volumes", "long"), ("fee_values", "long"))]
    corrected = (_current_totals(totals).withColumn("_changed", F.lit(False)).unionByName(changes).groupBy("month", "payment_method_id")
                 .agg(*sums, F.max("run").alias("run"), F.max("_changed").alias("_changed")).where("_changed").drop("_changed")
                 .checkpoint(eager=True))
    if not corrected.isEmpty():
        corrected.coalesce(1).write.mode("append").parquet(f"{root}/revenue")


def _current_totals(totals: DataFrame) -> DataFrame:
    values = [c for c in totals.columns if c not in ("month", "payment_method_id", "run")]
    return (totals.groupBy("month", "payment_method_id").agg(F.max(F.struct("run", *values)).alias("_row"))
            .select("month", "payment_method_id", "_row.*"))


def read_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Payments, volume and fees of each month and method; sums without any value are null."""
    return _current_totals(_read(spark, f"{root}/revenue", TOTALS)).where("payments > 0").select(
        "month", "payment_method_id", "payments", F.when(F.col("volumes") > 0, F.col("volume")).cast("decimal(28,2)").alias("volume"),
        F.when(F.col("fee_values") > 0, F.col("fees")).alias("fees"))
