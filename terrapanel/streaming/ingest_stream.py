"""Streaming ingest of extract files as they arrive.

Each extract folder is read as a file stream. Rows are keyed and deduplicated
by (table, cleaned key, line code) in streaming state, so copies arriving in
different batches count once; the state and the source offsets live in the
checkpoint, so a restarted job resumes where it stopped. Each micro-batch is
written to its own folder, named by batch id, with overwrite: a batch replayed
after a failure replaces its earlier partial output instead of adding to it.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapanel.functions.keys import is_good_key, parent_of
from terrapanel.functions.numeric import to_number
from terrapanel.operators.reshape import year_columns, year_of
from terrapanel.sources.extracts import REQUIRED_COLUMNS, with_area_key
from terrapanel.catalog import require_columns

SERIES_COLUMNS = ["source", "area_key", "parent_code", "line_code", "year", "value", "note"]


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as it is, a single file as a one-file glob."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def _stream_rows(spark: SparkSession, path: str, name: str, max_files: int | None) -> tuple[DataFrame, list[int]]:
    """The rows of one extract, read once and still wide, and the years of their cells: good keys without repeats, and every row with a bad key.

    Good and bad rows pass the same deduplication. A bad row is told apart by its place in its file, so repeats of it stay.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.parquet(stream_path(path))
    require_columns(df, REQUIRED_COLUMNS, name)
    good = is_good_key("area_key")
    place = F.concat_ws("#", "_metadata.file_path", "_metadata.row_index")
    keyed = with_area_key(df).select(
        "TableName", "area_key", "LineCode", *year_columns(df),
        F.when(good, F.col("area_key")).otherwise(place).alias("_row"),
        F.when(~good, F.col("GeoFIPS")).alias("raw_key"),
        F.when(~good, F.to_json(F.struct(*df.columns))).alias("raw_row"),
    )
    rows = keyed.dropDuplicates(["TableName", "_row", "LineCode"]).select(
        F.lit(name).alias("_extract"), F.col("TableName").alias("source"), "area_key", F.col("LineCode").cast("int").alias("line_code"),
        F.array(*year_columns(df)).alias("cells"), "raw_key", "raw_row",
    )
    return rows, [year_of(c) for c in year_columns(df)]


def _long_series(rows: DataFrame, years: dict[str, list[int]]) -> DataFrame:
    """One row per wide row and cell; ``years`` has the years of each extract's cells."""
    own_years = F.coalesce(*[F.when(F.col("_extract") == name, F.lit(own)) for name, own in years.items()])
    items = F.arrays_zip(own_years.alias("year"), F.col("cells").alias("raw"))
    value = to_number("raw")
    return rows.select("source", "area_key", parent_of("area_key").alias("parent_code"), "line_code", F.inline(items)).select(
        "source", "area_key", "parent_code", "line_code", "year",
        value.alias("value"), F.when(value.isNull(), F.col("raw")).alias("note"),
    )


def start_ingest_stream(
    spark: SparkSession,
    sources: dict[str, str],
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
):
    """Start the streaming ingest of ``sources`` (name -> folder or file glob); returns the query.

    Runs with an ``availableNow`` trigger: it processes everything present,
    then stops. Call it again later to pick up new files. ``max_files_per_trigger``
    bounds the files of each source in a batch; without it a batch takes all.
    """
    streams, years = [], {}
    for name, path in sources.items():
        rows, years[name] = _stream_rows(spark, path, name, max_files_per_trigger)
        streams.append(rows)
    merged = reduce(DataFrame.unionByName, streams)

    series_root = os.path.join(out_dir, "series")
    quarantine_root = os.path.join(out_dir, "quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        part = f"batch_id={batch_id}"
        batch = batch.persist()
        good = is_good_key("area_key")
        _long_series(batch.where(good), years).write.mode("overwrite").partitionBy("source").parquet(os.path.join(series_root, part))
        batch.where(~good).select(
            "source", "raw_key", F.col("area_key").alias("cleaned_key"), "line_code",
            F.lit("key is not 8 digits after removing quotes and spaces and padding").alias("reason"), "raw_row",
        ).write.mode("overwrite").parquet(os.path.join(quarantine_root, part))
        batch.unpersist()

    return (
        merged.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_landed_series(spark: SparkSession, out_dir: str) -> DataFrame:
    """The long series written by every batch so far."""
    path = os.path.join(out_dir, "series")
    return spark.read.option("basePath", path).parquet(path).select(*SERIES_COLUMNS)


def ingest_stream_to_end(spark: SparkSession, sources: dict[str, str], out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Run the stream until all present input is processed and return the landed series."""
    q = start_ingest_stream(spark, sources, out_dir, checkpoint_dir)
    q.awaitTermination()
    return read_landed_series(spark, out_dir)
