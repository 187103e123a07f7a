"""Prepares a corpus for training: toxic documents and near copies go, personal data is replaced, the rest is packed.

Each stage takes the session, the documents that the stage before kept and the
folder of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapanel.catalog import read_table
from terrapanel.llm.near_duplicates import checked_broadcast, near_duplicates
from terrapanel.llm.packing import cut_documents, pack
from terrapanel.llm.pseudonyms import pseudonymize, run_key
from terrapanel.llm.subwords import bound_batches, tokenizer_file
from terrapanel.llm.toxicity import learn_from_tables, toxicity
from terrapanel.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely toxic than not go. Null texts stay."""
    model = learn_from_tables(docs, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))
    return docs.filter(toxicity("text", model) < 0.5)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with nearly the same text the one with the smallest id stays.

    Rows are told apart by a written number, since ids may be null or repeated. A row without an id stays only if none of its class has one.
    """
    docs.withColumn("copy_row", F.monotonically_increasing_id()).write.parquet(path := run_folder(spark, "numbered"))
    numbered = spark.read.parquet(path)
    classes = near_duplicates(numbered.select(F.col("copy_row").alias("doc_id"), "text"))
    classes.filter("doc_id != class_id").selectExpr("doc_id AS copy_row", "class_id").write.parquet(path := run_folder(spark, "copies"))
    others = spark.read.parquet(path)
    members = others.unionByName(others.select(F.col("class_id").alias("copy_row"), "class_id").distinct())
    members = members.join(numbered.select("copy_row", "doc_id"), "copy_row")
    kept = members.groupBy("class_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "copy_row"))["copy_row"].alias("copy_row"))
    members.join(kept, "copy_row", "left_anti").select("copy_row").write.parquet(path := run_folder(spark, "dropped"))
    return numbered.join(checked_broadcast(spark.read.parquet(path)), "copy_row", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal numbers, dates and mail addresses become pseudonyms of the same format."""
    private = docs.withColumn("text", pseudonymize("text", run_key(spark))["text"])
    return private.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")) if "n_chars" in docs.columns else private


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every piece of every document, with its place in a training sequence.

    Only lengths are packed; the places then join the written pieces. ``training_sequences`` puts the pieces in a row.
    """
    bound_batches(spark)
    pieces = cut_documents(docs, tokenizer_file("word_bpe_49k.json")).withColumn("piece_row", F.monotonically_increasing_id())
    pieces.write.parquet(path := run_folder(spark, "pieces"))
    pieces = spark.read.parquet(path)
    pack(pieces.select("piece_row", "length")).select("piece_row", "sequence_id", "offset").write.parquet(path := run_folder(spark, "places"))
    return pieces.join(checked_broadcast(spark.read.parquet(path)), "piece_row").drop("piece_row")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_class),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents; each result is written and read again before the next stage."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(path := run_folder(spark, name))
        docs = spark.read.parquet(path)
    return docs
