"""Finding areas by part of their name within a parent.

A caller names a parent and a piece of text ("Santa", " clara ") and wants the
first leaf area of that parent whose cleaned name contains it, ignoring case.
Testing every pattern against every area of its parent would pair all areas of
a large parent with all of its patterns. Instead each area name is cut into its
substrings of exactly the lengths the patterns of its parent have; the smallest
area key per (parent, substring) is kept with a map-side combined aggregate,
and patterns then meet those substrings in an equi-join on
(parent, lower-cased text). Work per area is bounded by its name length times
the number of distinct pattern lengths, whatever the size of the parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.functions.keys import clean_area_key, is_good_key, is_leaf, parent_of
from terrapanel.functions.text import clean_area_name


def leaf_area_names(extract: DataFrame) -> DataFrame:
    """One row per leaf area of a wide extract: ``area_key, parent_code, clean_name``.

    Copies of a row carry the same name; should one key carry several names the
    smallest is taken so reruns agree.
    """
    keyed = extract.select(clean_area_key("GeoFIPS").alias("area_key"), F.col("GeoName"))
    named = (
        keyed.where(is_good_key("area_key") & is_leaf("area_key") & F.col("GeoName").isNotNull())
        .groupBy("area_key")
        .agg(F.min("GeoName").alias("GeoName"))
    )
    return named.select("area_key", parent_of("area_key").alias("parent_code"), clean_area_name("GeoName").alias("clean_name"))


def match_area_names(areas: DataFrame, patterns: DataFrame) -> DataFrame:
    """For each ``(parent_code, pattern)``, the leaf area whose clean name contains it.

    ``areas`` has ``area_key, parent_code, clean_name`` (see ``leaf_area_names``);
    ``patterns`` has ``parent_code, pattern``. Leading and trailing spaces of a
    pattern are ignored and case is ignored (Unicode lower case). When several
    areas match, the smallest ``area_key`` wins; a pattern without a match gives
    no row. Returns ``parent_code, pattern, area_key, clean_name``.
    """
    needles = (
        patterns.select("parent_code", "pattern")
        .where(F.col("parent_code").isNotNull() & F.col("pattern").isNotNull())
        .dropDuplicates(["parent_code", "pattern"])
        .withColumn("needle", F.lower(F.regexp_replace("pattern", r"^\s+|\s+$", "")))
        .withColumn("needle_len", F.char_length("needle"))
    )
    lengths = needles.select("parent_code", "needle_len").distinct()
    named = areas.select("area_key", "parent_code", F.lower("clean_name").alias("lname")).where(F.col("lname").isNotNull())
    spans = named.join(lengths, "parent_code")
    last_start = F.char_length("lname") - F.col("needle_len") + 1
    starts = F.when(last_start >= 1, F.sequence(F.lit(1), last_start)).otherwise(F.array().cast("array<int>"))
    pieces = (
        spans.select("parent_code", "area_key", "needle_len", F.explode(starts).alias("_pos"), "lname")
        .select("parent_code", "needle_len", "area_key", F.col("lname").substr(F.col("_pos"), F.col("needle_len")).alias("needle"))
        .groupBy("parent_code", "needle_len", "needle")
        .agg(F.min("area_key").alias("area_key"))
    )
    hits = needles.join(pieces, ["parent_code", "needle_len", "needle"])
    return (
        hits.join(areas.select("area_key", "clean_name"), "area_key")
        .select("parent_code", "pattern", "area_key", "clean_name")
    )
