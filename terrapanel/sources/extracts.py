"""Wide area extracts: one text column per year, one row per area and line code.

Every reader cleans the raw key, drops keys that are not 8 digits, and keeps one
row per (table, cleaned key, line code). That single grouping is also where the
requested line codes are paired up per area, so each extract costs one shuffle,
keyed by area; later per-area aggregates reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapanel.catalog import require_columns
from terrapanel.functions.keys import clean_area_key, is_good_key, is_leaf, parent_of
from terrapanel.functions.numeric import to_number
from terrapanel.operators.reshape import year_columns, year_of

REQUIRED_COLUMNS = ["GeoFIPS", "GeoName", "TableName", "LineCode"]

SERIES_COLUMNS = ["source", "area_key", "parent_code", "line_code", "year", "value", "note"]


def check_extract(df: DataFrame, name: str = "extract") -> DataFrame:
    require_columns(df, REQUIRED_COLUMNS, name)
    if not year_columns(df):
        raise ValueError(f"{name} has no year columns (y1969, y1970, ...)")
    return df


def with_area_key(df: DataFrame, raw: str = "GeoFIPS") -> DataFrame:
    return df.withColumn("area_key", clean_area_key(raw))


def area_lines(
    df: DataFrame,
    lines: list[int],
    leaf_only: bool = True,
    key_filter: Column | None = None,
    years: list[str] | None = None,
) -> DataFrame:
    """One row per cleaned area key with a struct ``line_{n}`` per requested line.

    Each struct holds ``GeoName`` and the year columns. Exact copies and keys
    that clean to the same value collapse to the smallest struct, which is
    deterministic.
    """
    cols = years or year_columns(df)
    keyed = with_area_key(df.where(F.col("LineCode").isin(lines)))
    keyed = keyed.where(is_good_key("area_key"))
    if leaf_only:
        keyed = keyed.where(is_leaf("area_key"))
    if key_filter is not None:
        keyed = keyed.where(key_filter)
    body = F.struct("GeoName", *cols)
    aggs = [F.min(F.when(F.col("LineCode") == F.lit(n), body)).alias(f"line_{n}") for n in lines]
    return keyed.groupBy("area_key").agg(*aggs)


def line_years(lines_df: DataFrame, line: int, years: list[int], ids: list[Column | str] | None = None) -> DataFrame:
    """Long ``(area_key, [ids], year, raw)`` rows of one line struct."""
    s = f"line_{line}"
    items = F.array(*[F.struct(F.lit(y).alias("year"), F.col(s)[f"y{y}"].alias("raw")) for y in years])
    return lines_df.where(F.col(s).isNotNull()).select("area_key", *(ids or []), F.inline(items))


def national_series(df: DataFrame, line: int, name: str = "national") -> DataFrame:
    """``(year, national)`` numbers of the nation row ``00000000`` for one line.

    At most one row per year column of the extract, so joins may broadcast it.
    """
    years = year_columns(df)
    nat = area_lines(df, [line], leaf_only=False, key_filter=F.col("area_key") == "00000000", years=years)
    long = line_years(nat, line, [year_of(c) for c in years])
    return long.select("year", to_number("raw").alias(name))


def ingest_extract(df: DataFrame, name: str = "extract") -> tuple[DataFrame, DataFrame]:
    """The long typed series of one extract and its quarantined rows.

    Series: one row per source, good key, line code and year column, nulls
    kept; ``note`` keeps the raw text of cells that are not numbers.
    Quarantine: rows whose key is not 8 digits after cleaning, with the reason
    and the whole raw row as JSON.
    """
    check_extract(df, name)
    cols = year_columns(df)
    keyed = with_area_key(df)
    good = keyed.where(is_good_key("area_key"))
    bad = keyed.where(~is_good_key("area_key")).select(
        F.col("TableName").alias("source"),
        F.col("GeoFIPS").alias("raw_key"),
        F.col("area_key").alias("cleaned_key"),
        F.col("LineCode").alias("line_code"),
        F.col("GeoName").alias("area_name"),
        F.when(F.col("GeoFIPS").isNull(), F.lit("missing key"))
        .otherwise(F.lit("key is not 8 digits after removing quotes and spaces and padding"))
        .alias("reason"),
        F.to_json(F.struct(*df.columns)).alias("raw_row"),
    ).distinct()
    rows = good.groupBy("TableName", "area_key", "LineCode").agg(F.min(F.struct(*cols)).alias("r"))
    items = F.array(*[F.struct(F.lit(year_of(c)).alias("year"), F.col("r")[c].alias("raw")) for c in cols])
    long = rows.select(
        F.col("TableName").alias("source"),
        "area_key",
        parent_of("area_key").alias("parent_code"),
        F.col("LineCode").cast("int").alias("line_code"),
        F.inline(items),
    )
    value = to_number("raw")
    series = long.select(
        "source", "area_key", "parent_code", "line_code", "year",
        value.alias("value"), F.when(value.isNull(), F.col("raw")).alias("note"),
    )
    return series, bad
