"""Reading the input tables with a check of the columns a job needs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


class MissingInputError(ValueError):
    """An input table or one of its required columns is absent."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, required: list[str] | None = None) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` and fail early on missing columns."""
    path = table_path(data_dir, name)
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(f"input table {name} not found at {path}") from exc
        raise
    require_columns(df, required or [], name)
    return df


def require_columns(df: DataFrame, required: list[str], name: str = "input") -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingInputError(f"{name} lacks required columns: {', '.join(missing)}")
    return df
