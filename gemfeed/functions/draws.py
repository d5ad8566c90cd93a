"""Seeded pseudo-random draws that do not depend on partitioning.

A draw for field ``f`` of item ``i`` under salt ``s`` is the first eight hex
digits of ``md5('<s>:<f>:<i>')`` read as an unsigned 32-bit integer and
divided by 2^32, so it lies in ``[0, 1)`` and any engine with MD5 gives the
same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform_draw(salt: Column, field: str, item: Column) -> Column:
    key = F.concat_ws(":", salt.cast("string"), F.lit(field), item.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)


def check_probabilities(p_first: float, p_second: float, tolerance: float = 1e-9) -> None:
    """Fail unless both probabilities lie in [0, 1] and sum to 1 within ``tolerance``."""
    for p in (p_first, p_second):
        if p is None or not (0.0 <= p <= 1.0):
            raise ValueError(f"probability {p!r} is outside [0, 1]")
    if abs(p_first + p_second - 1.0) > tolerance:
        raise ValueError(f"probabilities {p_first} and {p_second} do not sum to 1")


def probabilities_ok(p_first: Column, p_second: Column, tolerance: float = 1e-9) -> Column:
    """Column form of :func:`check_probabilities`."""
    return (p_first.between(0.0, 1.0) & p_second.between(0.0, 1.0)
            & (F.abs(p_first + p_second - F.lit(1.0)) <= F.lit(tolerance)))
