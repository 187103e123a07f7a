"""Industry composition of area GDP: shares, group shares, engine and specialization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.functions.arrays import row_argmax, row_sum
from terrapanel.functions.numeric import to_number
from terrapanel.sources.extracts import area_lines, check_extract

TOTAL_LINE = 1
# Industry line codes of the extract, in line order.
INDUSTRY_LINES = [3, 6, 11, 12, 34, 35, 36, 45, 50, 59, 68, 75, 82, 83]
# Industry groups and their member lines, in tie-break order. Lines 11 and 82 are in no group.
GROUPS = {
    "knowledge_command": [45, 50, 59],
    "resource": [3, 6],
    "manufacturing": [12],
    "trade_logistics": [34, 35, 36],
    "education_health": [68],
    "leisure_amenity": [75],
    "government": [83],
}


def industry_composition(industry_extract: DataFrame, years: tuple[int, ...] = (2024, 2001)) -> DataFrame:
    """Per leaf area and year: industry and group shares of the total, engine and dominant industry.

    Areas need a positive all-industry total that year. A share is null when its
    cell is not a number; a group share sums its non-null members (0 if none).
    """
    check_extract(industry_extract, "industry_extract")
    lines = [TOTAL_LINE, *INDUSTRY_LINES]
    wide = area_lines(industry_extract, lines, years=[f"y{y}" for y in years if f"y{y}" in industry_extract.columns])
    present = [y for y in years if f"y{y}" in industry_extract.columns]
    items = F.array(
        *[
            F.struct(F.lit(y).alias("year"), *[F.col(f"line_{n}")[f"y{y}"].alias(f"_v{n}") for n in lines])
            for y in present
        ]
    )
    long = wide.select("area_key", F.inline(items))
    total = to_number("_v1")
    long = long.where(total > 0).select(
        "area_key", "year", total.alias("total_gdp_thousands"),
        *[(to_number(f"_v{n}") / total * 100.0).alias(f"share_{n}") for n in INDUSTRY_LINES],
    )
    groups = {g: row_sum([F.col(f"share_{n}") for n in members]) for g, members in GROUPS.items()}
    long = long.select("*", *[v.alias(f"group_{g}") for g, v in groups.items()])
    engine = row_argmax({g: F.col(f"group_{g}") for g in GROUPS})
    dominant = row_argmax({str(n): F.col(f"share_{n}") for n in INDUSTRY_LINES})
    return long.select(
        "*",
        engine["name"].alias("engine"),
        engine["value"].alias("engine_share"),
        dominant["name"].cast("int").alias("dominant_industry"),
        dominant["value"].alias("dominant_industry_share"),
    )


def specialization(composition: DataFrame, year: int = 2024) -> DataFrame:
    """Industry whose share most exceeds the benchmark share, and the gap in points.

    Without national rows the benchmark of an industry is the unweighted mean
    share over areas with a non-null share (one aggregate row, broadcast).
    """
    rows = composition.where(F.col("year") == year)
    bench = rows.agg(*[F.avg(f"share_{n}").alias(f"_b{n}") for n in INDUSTRY_LINES])
    joined = rows.crossJoin(F.broadcast(bench))
    gaps = {str(n): F.col(f"share_{n}") - F.col(f"_b{n}") for n in INDUSTRY_LINES}
    best = row_argmax(gaps)
    return joined.select(
        "area_key",
        best["name"].cast("int").alias("specialized_industry"),
        best["value"].alias("specialization_gap"),
    ).where(F.col("specialized_industry").isNotNull())
