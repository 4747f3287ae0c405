"""Reproducible per-row randomness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = 1 << 53


def unit_fraction(seed: int, *cols: Column | str) -> Column:
    """A number in [0, 1) fixed by the seed and the given values.

    Unlike ``rand(seed)``, which depends on partitioning and row order, equal
    rows always draw the same number, so a planted defect is reproducible on
    any cluster layout.
    """
    parts = [F.lit(int(seed))] + [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.pmod(F.xxhash64(*parts), F.lit(_SPAN)).cast("double") / float(_SPAN)
