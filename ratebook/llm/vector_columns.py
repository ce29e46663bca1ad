"""Vectors of a list column as NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def finite_vectors(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, values as doubles) of the usable vectors, one pair for each length.

    Vectors that are null or hold a null or non-finite entry are left out.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    numbers = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    unusable = np.append(0, np.cumsum(~np.isfinite(numbers)))
    good = column.is_valid().to_numpy(zero_copy_only=False) & (unusable[ends] == unusable[ends - lengths])
    for length in np.unique(lengths[good]):
        rows = np.flatnonzero(good & (lengths == length))
        yield rows, numbers[(ends[rows] - length)[:, None] + np.arange(length)]
