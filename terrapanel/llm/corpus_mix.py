"""What each language and source adds to a corpus: tokens, near copies and toxic documents.

Whoever mixes a corpus weighs its parts by these figures: a source of many near
copies holds less text than it seems to, and a toxic one needs a filter first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapanel.catalog import read_table
from terrapanel.llm.near_duplicates import near_duplicates

#: The documents of each language and source in SQL for DuckDB, comparing all pairs of texts that share five words.
CORPUS_MIX_SQL = r"""
WITH words AS (
  SELECT doc_id, [w FOR w IN regexp_split_to_array(text, '[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') IF w <> ''] AS w
  FROM documents
), runs AS (
  SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(2, len(w) - 3))]) AS run
  FROM words WHERE len(w) > 0
), sizes AS (
  SELECT doc_id, count(*) AS n FROM runs GROUP BY doc_id
), pairs AS (
  SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
  FROM runs a JOIN runs b ON a.run = b.run AND a.doc_id <> b.doc_id GROUP BY ALL
), near AS (
  SELECT DISTINCT p.doc_id FROM pairs p JOIN sizes x ON x.doc_id = p.doc_id JOIN sizes y ON y.doc_id = p.other
  WHERE 10 * shared >= 8 * (x.n + y.n - shared)
)
SELECT lang, source, count(*) AS documents, CAST(coalesce(sum(len(w)), 0) AS BIGINT) AS tokens,
       count(near.doc_id) / count(*) AS near_copy_share, count(toxic) AS labelled,
       count(*) FILTER (toxic = 1) / nullif(count(toxic), 0) AS toxic_share
FROM documents JOIN words USING (doc_id) LEFT JOIN near USING (doc_id) LEFT JOIN labels USING (doc_id)
GROUP BY lang, source
"""


def tokens(text: Column | str) -> Column:
    """The longest runs of characters other than Unicode white space."""
    return F.filter(F.split(text, r"\p{IsWhite_Space}+"), lambda token: token != "")


def near_copies(docs: DataFrame) -> DataFrame:
    """The distinct ``doc_id`` of documents whose text is nearly that of another document.

    The search for near duplicates ignores case and cuts at ASCII white space only. Here both matter, so it gets
    every token as the hexadecimal digits of its bytes.
    """
    spelled = docs.select("doc_id", F.array_join(F.transform(tokens("text"), F.hex), " ").alias("text"))
    # Every member of a class is similar to another one of it.
    copies = near_duplicates(spelled).filter("doc_id != class_id")
    return copies.select(F.explode(F.array("doc_id", "class_id")).alias("doc_id")).distinct()


def corpus_mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``lang`` and ``source``: documents, tokens, share of near copies, labelled documents and the toxic share of these.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``, ``labels`` has ``doc_id`` and ``toxic``; other columns don't
    matter. A null language or source is a value of its own. A null or blank text has no tokens and is no near copy. Every
    row counts as a document, but rows of the same id are no copies of each other, and rows without an id are neither
    near copies nor labelled. If an id has several labels, one that says toxic wins.
    """
    near = near_copies(docs).withColumn("near", F.lit(1))
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counted = docs.select("doc_id", "lang", "source", F.coalesce(F.size(tokens("text")), F.lit(0)).alias("n_tokens"))
    rows = counted.join(near, "doc_id", "left").join(known, "doc_id", "left")
    return rows.groupBy("lang", "source").agg(
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
        (F.count("near") / F.count("*")).alias("near_copy_share"),
        F.count("toxic").alias("labelled"),
        F.try_divide(F.count_if(F.col("toxic") == 1), F.count("toxic")).alias("toxic_share"),
    )


def corpus_mix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang", "source"])
    return corpus_mix(docs, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))
