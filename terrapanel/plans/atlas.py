"""Atlas records: the most and least mobile larger areas as JSON, with tags and sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapanel.functions.formatting import format_value
from terrapanel.operators.ranking import top_k

DEFAULT_TEXT = "n/a"
NO_TAGS = "no standout traits"


def extremes(df: DataFrame, col: str, key: str, n: int, top_label: str, bottom_label: str) -> DataFrame:
    """The ``n`` largest and ``n`` smallest rows by ``col``, labelled; an overlap keeps the top label."""
    top = top_k(df.where(F.col(col).isNotNull()), [F.col(col).desc(), F.col(key).asc()], n).withColumn("side", F.lit(top_label)).withColumn("_p", F.lit(0))
    bot = top_k(df.where(F.col(col).isNotNull()), [F.col(col).asc(), F.col(key).asc()], n).withColumn("side", F.lit(bottom_label)).withColumn("_p", F.lit(1))
    both = top.unionByName(bot)
    first = both.groupBy(key).agg(F.min("_p").alias("_p"))
    return both.join(first, [key, "_p"]).drop("_p")


def sentence(name: F.Column, mobility: F.Column, baseline: str, recent: str) -> F.Column:
    verb = F.when(mobility >= 0, F.lit("gained")).otherwise(F.lit("lost"))
    return F.concat(
        F.coalesce(name, F.lit("This area")), F.lit(" "), verb, F.lit(" "), format_value(F.abs(mobility)),
        F.lit(f" points against the national average between {baseline} and {recent}."),
    )


def rule_tags(limit: int = 3) -> F.Column:
    """The first ``limit`` matching descriptive tags joined by '; ', else a default."""
    rules = [
        (F.col("bachelors_or_higher_pct") >= 50, "degree share 50%+"),
        (F.col("gdp_per_head_2023") >= 150000, "very high output per head"),
        (F.col("population_growth_pct") >= 200, "population tripled"),
        (F.col("poverty_pct") >= 18, "high poverty"),
        (F.col("mobility") >= 60, "large gain"),
        (F.col("mobility") <= -35, "large loss"),
        (F.col("residual") >= 35, "gained more than its traits suggest"),
        (F.col("residual") <= -30, "gained less than its traits suggest"),
    ]
    items = [F.when(F.coalesce(c, F.lit(False)), F.lit(t)) for c, t in rules]
    items.append(F.lower(F.regexp_replace(F.col("engine"), "_", " ")))
    tags = F.array_join(F.slice(F.array_compact(F.array(*items)), 1, limit), "; ")
    return F.when(tags == "", F.lit(NO_TAGS)).otherwise(tags)


def export_records(mob: DataFrame, overrides: DataFrame | None = None, n: int = 18,
                   baseline: str = "1969-1973", recent: str = "2020-2024") -> DataFrame:
    """JSON records of the ``n`` most and least mobile areas, sorted by parent and name."""
    rows = extremes(mob, "mobility", "area_key", n, "top", "bottom")
    if overrides is not None:
        rows = rows.join(overrides.select("area_key", F.col("note").alias("_override")), "area_key", "left")
    else:
        rows = rows.withColumn("_override", F.lit(None).cast("string"))
    text = F.coalesce(F.col("_override"), sentence(F.col("area_name"), F.col("mobility"), baseline, recent))
    record = F.to_json(F.struct(
        F.col("area_key").alias("key"), F.coalesce(F.col("area_name"), F.lit(DEFAULT_TEXT)).alias("name"),
        F.coalesce(F.col("parent_name"), F.lit(DEFAULT_TEXT)).alias("parent"), F.col("side"),
        F.round("mobility", 1).alias("mobility"), F.round("start_index", 1).alias("start_index"),
        F.round("recent_index", 1).alias("recent_index"), format_value(F.col("population_last"), "grouped").alias("population"),
        text.alias("sentence"),
    ), {"ignoreNullFields": "false"})
    # At most 2 * n rows.
    order = F.row_number().over(Window.orderBy("parent_name", "area_name", "area_key"))
    return rows.select("area_key", "side", "parent_name", "area_name", record.alias("record")).withColumn("order", order.cast("int"))


def overlay(base: DataFrame, over: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """``base`` with the values of ``over`` where it has any, decided for each column by itself.

    ``columns`` maps columns of ``base`` to those of ``over`` that replace them; a name that ``base`` lacks is added.
    ``key`` must be unique in ``over``, whose other rows play no part.
    """
    above = over.select(key, *[F.col(c).alias(f"_over_{name}") for name, c in columns.items()])
    joined = base.join(above, key, "left")
    for name in columns:
        value = F.col(f"_over_{name}")
        joined = joined.withColumn(name, F.coalesce(value, F.col(name)) if name in base.columns else value)
    return joined.drop(*[f"_over_{name}" for name in columns])


#: Which values of the breakouts between long windows replace those of the features.
LONG_WINDOWS = {"start_index": "index_start", "recent_index": "index_end", "mobility": "change", "volatility": "volatility", "high_volatility": "high_volatility"}


def atlas_base(areas: DataFrame, survey: DataFrame, snapshot: DataFrame, breakouts: DataFrame) -> DataFrame:
    """Larger areas with the long-window indexes laid over their own, and what the atlas tells about them."""
    rows = overlay(areas, breakouts, "area_key", LONG_WINDOWS).join(survey.select("area_key", "bachelors_or_higher_pct"), "area_key", "left")
    return rows.join(snapshot.select("area_key", "gdp_per_resident"), "area_key", "left").select(
        "area_key", "area_name", "parent_name", "population_2024", "income_per_head_2024", "start_index", F.col("recent_index").alias("end_index"),
        "mobility", "volatility", "high_volatility", "bachelors_or_higher_pct", "gdp_per_resident",
    )


def outlier_atlas(features: DataFrame, residuals: DataFrame, n: int = 18) -> DataFrame:
    """Tagged records of the mobility tails and the tails of the model's ``residual`` by ``area_key``.

    Areas that the model could not use have no residual and appear by mobility only.
    """
    rows = features.join(residuals.select("area_key", "residual"), "area_key", "left")
    mob = extremes(rows, "mobility", "area_key", n, "mobility_top", "mobility_bottom")
    res = extremes(rows, "residual", "area_key", n, "residual_top", "residual_bottom")
    picked = mob.unionByName(res)
    record = F.to_json(F.struct(
        F.col("area_key").alias("key"), F.coalesce(F.col("area_name"), F.lit(DEFAULT_TEXT)).alias("name"),
        F.col("side").alias("list"), F.round("mobility", 1).alias("mobility"), F.round("residual", 1).alias("residual"),
        F.col("tags"),
    ), {"ignoreNullFields": "false"})
    picked = picked.withColumn("tags", rule_tags())
    return picked.select("area_key", F.col("side").alias("list"), "mobility", "residual", "tags", record.alias("record"))
