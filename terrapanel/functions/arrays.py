"""Row-wise reductions across columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_argmax(values: dict[str, Column]) -> Column:
    """Struct ``(value, name)`` of the largest non-null value across columns.

    The first column wins ties. Returns null when every value is null.
    """
    items = [
        F.when(v.isNotNull(), F.struct(v.alias("value"), F.lit(-i).alias("order"), F.lit(name).alias("name")))
        for i, (name, v) in enumerate(values.items())
    ]
    best = F.array_max(F.array_compact(F.array(*items)))
    return F.struct(best["value"].alias("value"), best["name"].alias("name"))


def row_sum(values: list[Column]) -> Column:
    """Sum of the non-null values; 0 when all are null."""
    total = F.lit(0.0)
    for v in values:
        total = total + F.coalesce(v, F.lit(0.0))
    return total
