"""Column expressions shared by the operators."""

from ratebook.functions.temporal import (
    OPEN_END, day_number, in_force, month_start, open_end, zero_filled,
)
from ratebook.functions.precedence import (
    WINNER_FIELDS, rule_precedence, timeline_order,
)

__all__ = [
    "OPEN_END", "WINNER_FIELDS", "day_number", "in_force", "month_start", "open_end",
    "rule_precedence", "timeline_order", "zero_filled",
]
