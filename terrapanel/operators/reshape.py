"""Wide-to-long and long-to-wide reshaping for yearly extracts and panels."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR_COLUMN = re.compile(r"^y(\d{4})$")


def year_columns(df: DataFrame) -> list[str]:
    """Columns named ``y`` and a year, in year order."""
    return sorted((c for c in df.columns if YEAR_COLUMN.match(c)), key=lambda c: int(c[1:]))


def year_of(col_name: str) -> int:
    return int(col_name[1:])


def unpivot_years(df: DataFrame, ids: list[str], years: list[str] | None = None, value: str = "raw") -> DataFrame:
    """Year columns become ``(year int, value)`` rows; missing values are kept."""
    cols = years or year_columns(df)
    items = F.array(*[F.struct(F.lit(year_of(c)).alias("year"), F.col(c).alias(value)) for c in cols])
    return df.select(*ids, F.inline(items))


def densify(df: DataFrame, entity: str, period: str, fill_cols: dict[str, object]) -> DataFrame:
    """Every entity with a row times every period from the global min to max; gaps get fills."""
    span = df.agg(F.min(period).alias("_lo"), F.max(period).alias("_hi"))
    periods = span.select(F.explode(F.sequence("_lo", "_hi")).alias(period))
    entities = df.select(entity).distinct()
    # The period list is bounded by the span of years; it is the broadcast side.
    grid = entities.crossJoin(F.broadcast(periods))
    out = grid.join(df, on=[entity, period], how="left")
    for c, v in fill_cols.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def one_hot(df: DataFrame, col: str, levels: list[str], prefix: str | None = None) -> DataFrame:
    """A 0/1 column per level, none dropped; unseen levels give all zeros."""
    p = prefix or col
    for lv in levels:
        safe = re.sub(r"[^0-9A-Za-z]+", "_", str(lv)).strip("_")
        df = df.withColumn(f"{p}_{safe}", F.when(F.col(col) == F.lit(lv), 1.0).otherwise(0.0))
    return df
