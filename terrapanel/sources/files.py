"""Raw file formats the statistics arrive in, read and written as DataFrames.

- Survey API responses: a JSON array of arrays whose first inner array is the
  header (``[["NAME", "DP02_0068PE", "state"], ["Alabama", "27.8", "01"], ...]``).
- Header CSV files with text keys, in UTF-8 or Latin-1.
- Optional inputs: the first of several locations that exists, else an empty
  table with the expected columns.
- Result tables written as header CSV, replacing earlier output.

Every reader is a Spark scan: many files are read in parallel, one task per
file for the JSON responses (each response is one document).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from terrapanel.catalog import MissingInputError, require_columns


def read_header_json(spark: SparkSession, paths: str | list[str], columns: list[str] | None = None) -> DataFrame:
    """Survey responses as one text column per header name, one row per data row.

    Each file is parsed whole; its first inner array names the columns of the
    rows after it, so files with their columns in different orders line up by
    name. ``columns`` picks the output columns (absent ones are null); without
    it there is one for every name in any header, in the order of its first place
    and then by name.
    ``source_file`` tells which response a row came from.
    """
    docs = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("source_file"), F.from_json("value", "array<array<string>>").alias("_doc")
    )
    docs = docs.where(F.size("_doc") > 0).select("source_file", F.get("_doc", F.lit(0)).alias("_header"), "_doc")
    if columns is None:
        # One row per distinct name, however many files there are.
        names = docs.select(F.posexplode("_header").alias("_at", "_name")).groupBy("_name").agg(F.min("_at").alias("_at"))
        columns = [r["_name"] for r in names.where("_name IS NOT NULL").orderBy("_at", "_name").collect()]
    rows = docs.select("source_file", "_header", F.posexplode("_doc").alias("_pos", "_row")).where(F.col("_pos") > 0)
    named = rows.select("source_file", F.map_from_arrays("_header", F.slice("_row", 1, F.size("_header"))).alias("_m"))
    return named.select(*[F.col("_m")[c].alias(c) for c in columns], "source_file")


def read_csv_table(
    spark: SparkSession,
    path: str | list[str],
    columns: list[str] | None = None,
    schema: StructType | str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """A header CSV with every column read as text unless ``schema`` says otherwise.

    Keys such as area codes keep their leading zeros because nothing is inferred.
    ``columns`` selects a subset (and fails early when one is missing).
    """
    reader = spark.read.option("header", True).option("encoding", encoding).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    df = reader.csv(path)
    if columns:
        require_columns(df, columns, str(path))
        df = df.select(*columns)
    return df


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_optional(
    spark: SparkSession,
    paths: list[str],
    columns: list[str],
    required: list[str] | None = None,
    reader=None,
) -> DataFrame:
    """The first of ``paths`` that exists, else an empty table of text ``columns``.

    ``reader(spark, path)`` reads a found path (Parquet by default); a found
    table lacking one of ``required`` raises ``MissingInputError``. Columns
    the table lacks are added as nulls so callers see one shape.
    """
    read = reader or (lambda s, p: s.read.parquet(p))
    for path in paths:
        if _exists(spark, path):
            df = read(spark, path)
            require_columns(df, list(required or []), path)
            return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns],
                             *[c for c in df.columns if c not in columns])
    if required:
        raise MissingInputError(f"none of {', '.join(paths)} exists and {', '.join(required)} are required")
    return spark.createDataFrame([], StructType([StructField(c, StringType()) for c in columns]))


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV under ``path``, replacing earlier output.

    Missing values become empty fields. The rows stay split across the part
    files of the folder, one per task.
    """
    df.write.mode("overwrite").option("header", True).option("nullValue", "").option("emptyValue", "").csv(path)
