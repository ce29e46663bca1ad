"""Rule precedence and timeline order.

Candidate rules of a payment are compared by source priority (lower id wins),
then latest start, latest end, higher fixed rate and higher variable rate, null
rates losing. The comparison is packed into one struct so that the winner is a
plain ``max`` aggregate: it merges map-side before any shuffle, so one payment
with very many candidate rows never gathers them in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from ratebook.functions.temporal import open_end

# Fields of the packed winner struct, in comparison order, then its payload.
WINNER_FIELDS = ("neg_priority", "starts_at", "end_norm", "fixed_rate", "variable_rate",
                 "priority_id", "priority_name", "ends_at")


def rule_precedence(priority_id: Column | str = "priority_id",
                    priority_name: Column | str = "priority_name",
                    starts_at: str = "starts_at", ends_at: str = "ends_at",
                    fixed_rate: str = "fixed_rate", variable_rate: str = "variable_rate") -> Column:
    """Struct whose maximum is the winning candidate.

    Struct ordering compares fields left to right and ranks null below every
    value, so ``max`` prefers present rates: "nulls last" in descending order.
    """
    pid = F.col(priority_id) if isinstance(priority_id, str) else priority_id
    pname = F.col(priority_name) if isinstance(priority_name, str) else priority_name
    return F.struct(
        (-pid).alias("neg_priority"),
        F.col(starts_at).alias("starts_at"),
        open_end(ends_at).alias("end_norm"),
        F.col(fixed_rate).alias("fixed_rate"),
        F.col(variable_rate).alias("variable_rate"),
        pid.alias("priority_id"),
        pname.alias("priority_name"),
        F.col(ends_at).alias("ends_at"),
    )


def timeline_order(keys: list[str] | tuple[str, ...], tiebreak: str | None = None) -> WindowSpec:
    """Versions of one key in time order.

    Without a surrogate key, equal starts are ordered by end, fixed rate and
    variable rate (ascending, nulls last) so that the previous version is the
    same on every run. With ``tiebreak`` the order is start, then that column.
    """
    order = [F.col("starts_at").asc_nulls_last()]
    if tiebreak:
        order.append(F.col(tiebreak).asc_nulls_last())
    else:
        order += [open_end("ends_at").asc_nulls_last(), F.col("fixed_rate").asc_nulls_last(),
                  F.col("variable_rate").asc_nulls_last()]
    return Window.partitionBy(*keys).orderBy(*order)
