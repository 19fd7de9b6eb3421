"""Column expressions shared by the jobs. All are built-in Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other double, NULL included, is unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def cell_line_of(header: Column | str) -> Column:
    """Header text before the first '_' (the whole header when it has none)."""
    h = F.col(header) if isinstance(header, str) else header
    return F.substring_index(h, "_", 1)


def tissue_of(header: Column | str) -> Column:
    """Text between the first and second '_' (to the end with no second '_'; NULL with none)."""
    h = F.col(header) if isinstance(header, str) else header
    return F.get(F.split(h, "_", 3), 1)


def clamp_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin of `value` in [lo, hi]: hi goes to the last bin, a zero range to bin 0."""
    raw = F.floor(F.lit(bins) * (value - lo) / (hi - lo))
    return (
        F.when(hi == lo, F.lit(0))
        .when(value >= hi, F.lit(bins - 1))
        .otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))
        .cast("int")
    )
