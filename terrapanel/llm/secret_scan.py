"""Incremental secret scans over every version of a text.

Each version is addressed by the digest of its content. A ledger remembers which
contents were scanned under which rules, and what was found there; a run scans
only pairs that the ledger lacks, each distinct content once, and joins the
findings back to every place where that content lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapanel.catalog import read_table
from terrapanel.llm.subwords import blocks
from terrapanel.session import run_folder

RULES_VERSION = "1"
#: Kind, pattern, the group whose length counts, and its least length. A shorter match is dropped but uses up its text.
RULES = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
#: Every text with a finding matches this; it is cheap to test.
HINT = r"(?i:passw(or)?d|secret|token|api_?key)|AKIA|[0-9a-f]{32}"
SPANS = "array<struct<kind:string,start:long,end:long>>"


def find_secrets(text: str) -> list[dict]:
    """All findings by start, then in the order of the rules; positions are code points, the end exclusive."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(RULES):
        if kind == "hex":  # a run of fewer characters can be passed over at once
            pattern = rf"(?<![0-9a-f])[0-9a-f]{{{least},}}"
        for m in re.finditer(pattern, text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, {"kind": kind, "start": m.start(), "end": m.end()}))
    return [span for *_, span in sorted(found, key=lambda f: f[:2])]


def secret_spans(text: Column | str) -> Column:
    """The findings in a text column as an array of ``kind``, ``start`` and ``end``."""
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found: list[list[dict]] = []
            for block in blocks(texts):
                hinted = pc.match_substring_regex(block, HINT).to_pylist()
                found += [find_secrets(block[i].as_py()) if hint else [] for i, hint in enumerate(hinted)]
            yield pa.array(found, spans)

    return scan(text)


def content_address(text: Column | str) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: str = RULES_VERSION) -> DataFrame:
    """New ledger rows (``blob``, ``rules``, ``spans``) for the contents of ``versions`` that ``ledger`` lacks under ``rules``.

    ``versions`` has a column ``text``; null is an empty text.
    """
    contents = versions.select(content_address("text").alias("blob"), "text")
    if ledger is not None:
        contents = contents.join(ledger.filter(F.col("rules") == rules).select("blob"), "blob", "left_anti")
    once = contents.groupBy("blob").agg(F.first("text").alias("text"))
    return once.select("blob", F.lit(rules).alias("rules"), secret_spans("text").alias("spans"))


def findings_by_path(versions: DataFrame, ledger: DataFrame, path: str, rules: str = RULES_VERSION) -> DataFrame:
    """``path`` and ``spans`` for every row of ``versions``, an empty array where nothing was found."""
    found = ledger.filter((F.col("rules") == rules) & (F.size("spans") > 0)).select("blob", "spans")
    places = versions.select(path, content_address("text").alias("blob"))
    return places.join(found, "blob", "left").select(path, F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def secret_digests(findings: DataFrame, path: str = "doc_id") -> DataFrame:
    """Counts by kind, and all spans as text (kind:start:end, comma-joined) with its digest."""

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spelled = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return findings.select(path, *(count(kind) for kind, *_ in RULES), F.sha2(spelled, 256).alias("base_sha256"), spelled.alias("spans"))


def document_secrets_table(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """The secrets of every document.

    ``ledger`` names a lasting folder: contents that it knows are not scanned again, new ones are added. Only one
    run at a time may use it. Without it all contents are scanned.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    known = None
    if ledger is None:
        ledger = run_folder(spark, "secret-ledger")
    else:
        spark.createDataFrame([], f"blob binary, rules string, spans {SPANS}").write.mode("append").parquet(ledger)  # so that it exists
        known = spark.read.parquet(ledger)
    scan_unseen(docs, known).write.mode("append").parquet(ledger)
    return secret_digests(findings_by_path(docs, spark.read.parquet(ledger), "doc_id"))
