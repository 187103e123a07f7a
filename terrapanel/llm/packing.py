"""Packing documents into training sequences by vector best fit.

Every sequence has three capacities: tokens, documents and attention cost (the
sum of squared piece lengths). A piece goes to the open sequence that it leaves
with the smallest weighted norm of relative residuals, among those that can hold
it under every capacity, and opens a new sequence if there is none. Pieces come
longest first.

Only piece lengths decide, so the ids stay out of the packing. Pieces are dealt
into groups of a bounded number by a hash, and each group is packed by itself; a
group leaves about one sequence partly filled, a share that does not grow with
the data.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapanel.catalog import read_table
from terrapanel.llm.subwords import Pool, blocks, bound_batches, encode_block, tokenizer_file, word_subwords
from terrapanel.session import run_folder

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 50_000


@dataclass(frozen=True)
class Capacities:
    """What a sequence holds at most, and how much each residual counts in the choice of a sequence."""

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS**2
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)


def token_pieces(text: Column | str, tokenizer: str, size: int, end_id: int) -> Column:
    """The ids of a text and ``end_id``, cut into pieces of ``size`` ids: an array of little-endian 32-bit ids."""

    @F.arrow_udf("array<binary>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pool = Pool(word_subwords(tokenizer))
        for texts in batches:
            pieces = []
            for block in blocks(texts):
                ids, offsets = encode_block(block, pool)
                for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    document = np.append(ids[start:end], np.uint32(end_id)).astype("<u4", copy=False).tobytes()
                    pieces.append([document[i : i + 4 * size] for i in range(0, len(document), 4 * size)])
            yield pa.array(pieces, pa.list_(pa.binary()))

    return cut(text)


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (binary).

    Documents are cut only where they have more than ``size`` tokens with the
    closing ``end_id``. A null text is empty and gives one piece of one token.
    """
    pieces = docs.select("doc_id", F.posexplode(token_pieces("text", tokenizer, size, end_id)).alias("piece", "ids"))
    return pieces.select("doc_id", "piece", (F.col("piece").cast("long") * size).alias("start"), (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def best_fit(lengths: np.ndarray, capacities: Capacities) -> np.ndarray:
    """The sequence of each piece; ``lengths`` must fall.

    Open sequences are kept by their residuals, alike ones together. The search
    starts at the smallest residual that holds the piece and ends where the tokens
    alone give a larger norm than the best sequence so far.
    """
    by_tokens, by_documents, by_attention = (w / c**2 for w, c in zip(capacities.weights, (capacities.tokens, capacities.documents, capacities.attention)))
    alike: dict[int, dict[tuple[int, int], list[int]]] = {}
    residuals: list[int] = []
    sequence = np.empty(len(lengths), np.int64)
    made = 0
    shortest = int(lengths[-1]) if len(lengths) else 0
    for i, length in enumerate(lengths.tolist()):
        cost = length * length
        least, chosen = float("inf"), None
        for tokens in islice(residuals, bisect_left(residuals, length), None):
            norm = by_tokens * (tokens - length) ** 2
            if norm >= least:
                break
            for documents, attention in alike[tokens]:
                if attention >= cost:
                    whole = norm + by_documents * (documents - 1) ** 2 + by_attention * (attention - cost) ** 2
                    if whole < least:
                        least, chosen = whole, (tokens, documents, attention)
        if chosen:
            tokens, documents, attention = chosen
            names = alike[tokens][documents, attention]
            name = names.pop()
            if not names:
                del alike[tokens][documents, attention]
                if not alike[tokens]:
                    del alike[tokens], residuals[bisect_left(residuals, tokens)]
        else:
            tokens, documents, attention = capacities.tokens, capacities.documents, capacities.attention
            if length > tokens or cost > attention or documents < 1:
                raise ValueError("a piece is larger than a sequence")
            name, made = made, made + 1
        sequence[i] = name
        tokens, documents, attention = tokens - length, documents - 1, attention - cost
        if tokens >= shortest and documents and attention >= shortest**2:
            if tokens not in alike:
                alike[tokens] = {}
                insort(residuals, tokens)
            alike[tokens].setdefault((documents, attention), []).append(name)
    return sequence


def pack(pieces: DataFrame, capacities: Capacities = Capacities(), group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a table with a ``length`` for each piece.

    ``pieces`` should be a written table: its rows are numbered by their place in
    it, so that repeated rows spread over the groups and a lost task finds the
    same rows again. Columns named ``sequence_id``, ``offset`` or ``pack_row`` are
    replaced. An empty table gives an empty one.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset", "pack_row", "pack_group")]
    groups = max(1, round(pieces.count() / group_pieces))
    rows = pieces.select(*kept, F.monotonically_increasing_id().alias("pack_row")).withColumn("pack_group", F.pmod(F.xxhash64("pack_row"), F.lit(groups)))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "pack_row"], ascending=[False, True], ignore_index=True)
        sequence = best_fit(group["length"].to_numpy(), capacities)
        offset = group["length"].groupby(sequence).cumsum() - group["length"]
        return group.assign(sequence_id=group["pack_group"] + sequence * groups, offset=offset)[[*kept, "sequence_id", "offset"]]

    schema = pieces.select(*kept).withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    return rows.groupBy("pack_group").applyInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacities: Capacities = Capacities()) -> DataFrame:
    """One row per piece with its checksum, sequence and place there; see ``cut_documents`` for the pieces."""
    spark = docs.sparkSession
    bound_batches(spark)
    pieces = cut_documents(docs, tokenizer, capacities.tokens)
    written = run_folder(spark, "pieces")
    pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).write.parquet(written)
    return pack(spark.read.parquet(written), capacities)


def training_sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``length`` and the ids of its pieces (``ids``, ``offset``) in a row."""
    placed = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(placed, F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def packed_documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), tokenizer_file("word_bpe_49k.json"))
