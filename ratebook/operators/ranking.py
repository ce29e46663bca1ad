"""Row numbers within groups and global sorts that stay parallel when one group is huge.

A window ``row_number() OVER (PARTITION BY g ORDER BY ...)`` numbers each group in
one task. Here the rows are first range-partitioned on (group, order, a unique row
identity): a group larger than a partition spreads over several consecutive ones,
because the identity makes every sort key distinct. The rows are checkpointed so that
their partitions are fixed, a window numbers each group's rows per partition, and the
few groups that reach across a border add their rows in earlier partitions. Work per
task is bounded by the partition size, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.sources.sinks import checkpoint_root

SOURCE_FILE, SOURCE_ROW = "_src_file", "_src_row"


def with_row_identity(df: DataFrame) -> DataFrame:
    """Add a hash of the Parquet file path and the row index of each row, when ``df`` scans files.

    Exact copies of a row then differ in their identity, which lets a range
    partitioner split them. Other DataFrames are returned unchanged.
    """
    try:
        return df.select("*", F.xxhash64("_metadata.file_path").alias(SOURCE_FILE),
                         F.col("_metadata.row_index").alias(SOURCE_ROW))
    except AnalysisException:
        return df


def identity_columns(df: DataFrame) -> list[str]:
    return [c for c in (SOURCE_FILE, SOURCE_ROW) if c in df.columns]


def sort_spread(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df.orderBy(*order)`` with the row identity as final tie-breaker, then dropped."""
    ident = identity_columns(df)
    return df.orderBy(*order, *[F.col(c).asc() for c in ident]).drop(*ident)


def _group_starts(parts: DataFrame) -> DataFrame:
    """Per partition and group that began in an earlier one, the weight it has there.

    Only the first and last group of a range partition can reach across its borders, so
    this has at most two rows per partition.
    """
    edges = parts.groupBy("_part").agg(F.min("_g").alias("_first"), F.max("_g").alias("_last"))
    at_edge = (F.col("_g") == F.col("_first")) | (F.col("_g") == F.col("_last"))
    sizes = (parts.join(F.broadcast(edges), "_part").where(at_edge)
             .groupBy("_part", "_g").agg(F.sum("_w").alias("_weight")))
    earlier = Window.partitionBy("_g").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("_before", F.sum("_weight").over(earlier)).where(F.col("_before").isNotNull())
            .select("_part", "_g", "_before"))


def number_within_groups(df: DataFrame, group: str | Sequence[str], order: Sequence[Column],
                         tiebreak: Sequence[str], name: str = "rn", partitions: int | None = None,
                         weight: str | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row within its ``group`` value(s) in ``order``.

    Null group values form groups of their own. ``tiebreak`` columns, together with the row
    identity, must make the sort key unique, so a group can be split between
    partitions; rows equal in ``order`` take their positions in tiebreak order.
    With ``weight`` (a whole-number or decimal column) the result is instead the
    running total of the weights up to and including the row.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = [group] if isinstance(group, str) else list(group)
    within = [*order, *[F.col(c).asc_nulls_first() for c in tiebreak], *[F.col(c).asc() for c in identity_columns(df)]]
    ordered = (df.withColumn("_g", F.struct(*groups))
               .withColumn("_w", F.col(weight) if weight else F.lit(1).cast("long"))
               .repartitionByRange(n, F.col("_g").asc_nulls_first(), *within).checkpoint(eager=True))
    parts = ordered.withColumn("_part", F.spark_partition_id())
    so_far = Window.partitionBy("_part", "_g").orderBy(*within).rowsBetween(Window.unboundedPreceding, 0)
    numbered = (parts.withColumn("_here", F.sum("_w").over(so_far))
                .join(F.broadcast(_group_starts(parts)), ["_part", "_g"], "left")
                .withColumn(name, F.col("_here") + F.coalesce("_before", F.lit(0)))
                .drop("_g", "_w", "_part", "_here", "_before", *identity_columns(df)))
    return numbered if weight else numbered.withColumn(name, F.col(name).cast("int"))
