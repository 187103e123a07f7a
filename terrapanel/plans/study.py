"""Studies: related result tables, written together."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from terrapanel.plans.composition import specialization
from terrapanel.plans.mobility import engine_mobility_summary
from terrapanel.session import side_by_side


def write_study_tables(spark: SparkSession, steps: dict, out_dir: str) -> DataFrame:
    """Run the independent steps (name -> zero-argument builder), write each under ``out_dir``; return row counts."""
    def written(name: str, build: Callable[[], DataFrame]) -> tuple[str, int]:
        path = os.path.join(out_dir, name)
        build().write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()

    counts = side_by_side(spark, [partial(written, name, build) for name, build in steps.items()])
    schema = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
    return spark.createDataFrame(counts, schema)


def industry_study(spark: SparkSession, composition: DataFrame, mobility: DataFrame, out_dir: str) -> DataFrame:
    """The industries of all areas in the last and the first year with their speciality, and mobility by leading group."""
    def special(year: int) -> DataFrame:
        return composition.where(F.col("year") == year).join(specialization(composition, year), "area_key", "left")

    return write_study_tables(spark, {
        "industry_2024": lambda: special(2024),
        "industry_2001": lambda: special(2001),
        "engine_mobility": lambda: engine_mobility_summary(mobility, composition),
    }, out_dir)
