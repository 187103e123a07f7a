"""Landing the wide area extracts as one long, typed series table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from terrapanel.sources.extracts import ingest_extract

EXTRACTS = ("income_extract", "gdp_extract", "industry_extract", "jobs_extract")


def ingest_area_extracts(frames: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Union of the long series of every extract, and the union of their quarantined rows."""
    series, quarantine = None, None
    for name, df in frames.items():
        s, q = ingest_extract(df, name)
        series = s if series is None else series.unionByName(s)
        quarantine = q if quarantine is None else quarantine.unionByName(q)
    return series, quarantine


def land_series(spark: SparkSession, series: DataFrame, quarantine: DataFrame, out_dir: str) -> DataFrame:
    """Write the series partitioned by source and the quarantine beside it; return the written series."""
    series_path = os.path.join(out_dir, "series")
    quarantine_path = os.path.join(out_dir, "quarantine")
    series.write.mode("overwrite").partitionBy("source").parquet(series_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(series_path).select("source", "area_key", "parent_code", "line_code", "year", "value", "note")
