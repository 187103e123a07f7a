"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A text is the weighted set of its word shingles, the weight being how often a
shingle occurs. Its signature estimates the probability Jaccard similarity: each
register holds the shingle that arrives there first in a Poisson process whose
rates are the weights. A second signature gives all shingles the weight 1 and so
estimates the plain Jaccard similarity of the sets, however often a passage
repeats. Texts that agree in all registers of a band share a bucket. Within a
bucket the whole shingle sets are compared, and texts that are similar enough,
directly or through others, form a class.

Equal texts count once throughout. Buckets with the same members in several bands
are compared once. Large buckets are split into blocks that share a central text;
texts that this does not tie to the bucket's main class then meet all blocks, so
no link is lost and no group is held by one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapanel.catalog import read_table
from terrapanel.llm.subwords import blocks, bound_batches, distinct_words
from terrapanel.session import materialize, run_folder

WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8 a pair shares no bucket once in 20,000 times.
BANDS, ROWS = 25, 5
BLOCK_TEXTS = 512
#: Tables of so many ids at most may be broadcast; larger ones are shuffled.
BROADCAST_IDS = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread hash of unsigned 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return np.frombuffer(b"".join([blake2b(w.encode(), digest_size=8).digest() for w in words.to_pylist()]), np.uint64)


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text as (text number, hash, how often), sorted by text and hash.

    A text of fewer words than a shingle has one shingle of all its words, an empty text none.
    """
    words, codes, offsets = distinct_words(pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(texts))))
    hashes = word_hashes(words)[codes]
    counts = np.diff(offsets)
    blank = np.flatnonzero((counts == 1) & (pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy(zero_copy_only=False) == 0))
    padded = np.concatenate([hashes, np.zeros(WORDS, np.uint64)])
    text = np.repeat(np.arange(len(texts)), counts)
    last = np.repeat(offsets[1:], counts)
    whole = np.zeros(len(codes), np.uint64)
    place = np.arange(len(codes))
    for i in range(WORDS):
        inside = place + i < last
        whole = mix(whole * np.uint64(3) + np.where(inside, padded[i : i + len(codes)], np.uint64(0)) + np.uint64(i + 1))
    first = np.repeat(offsets[:-1], counts)
    kept = ((place + WORDS <= last) | (place == first)) & ~np.isin(text, blank)
    text, whole = text[kept], whole[kept]
    order = np.lexsort((whole, text))
    text, whole = text[order], whole[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    at = np.flatnonzero(new)
    return text[at], whole[at], np.diff(np.append(at, len(text)))


def signatures(n_texts: int, text: np.ndarray, element: np.ndarray, weight: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash signatures: for each text and register the element that arrives there first.

    Each element arrives again and again, after exponential waits whose rate is its
    weight, each time at a random register. An element is done once it comes later
    than every first arrival of its text.
    """
    first = np.full(n_texts * size, np.inf)
    winner = np.zeros(n_texts * size, np.uint64)
    time = np.zeros(len(element))
    turn = np.zeros(1, np.uint64)
    while len(element):
        turn = turn + np.uint64(1)
        drawn = mix(element ^ mix(turn))
        time = time - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weight
        register = text * size + (mix(drawn) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        winner[register[won]] = element[won]
        late = first.reshape(n_texts, size).max(1)
        going = time < late[text]
        text, element, weight, time = text[going], element[going], weight[going], time[going]
    return winner.reshape(n_texts, size)


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    bands = signature.reshape(len(signature), BANDS, ROWS)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signature), BANDS)).copy()
    for i in range(ROWS):
        out = mix(out * np.uint64(3) + bands[:, :, i])
    return out


def sketch(text: Column | str) -> Column:
    """The distinct band hashes of each text, by weighted and by plain shingles; an empty array for texts without words.

    Both signatures number their bands alike: they are the same for a text in which no shingle repeats.
    """

    @F.arrow_udf("array<long>")
    def bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for block in blocks(texts):
                number, shingle, count = weighted_shingles(block)
                filled, number = np.unique(number, return_inverse=True)
                plain = band_hashes(signatures(len(filled), number, shingle, np.ones(len(number))))
                again = np.isin(number, number[count > 1])
                repeating, place = np.unique(number[again], return_inverse=True)
                weighted = band_hashes(signatures(len(repeating), place, shingle[again], count[again].astype(float)))
                owner = np.repeat(np.concatenate([filled, filled[repeating]]), BANDS)
                hashes = np.concatenate([plain, weighted]).ravel().view(np.int64)[np.argsort(owner, kind="stable")]
                ends = np.cumsum(np.bincount(owner + 1, minlength=len(block) + 1))
                out.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes)))
            yield pa.concat_arrays(out or [pa.array([], pa.list_(pa.int64()))])

    return F.array_distinct(bands(text))


def shingle_set(text: Column | str) -> Column:
    """The sorted distinct shingles of each text as 32-bit hashes."""

    @F.arrow_udf("binary")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out: list[bytes] = []
            for block in blocks(texts):
                number, shingle, _ = weighted_shingles(block)
                ends = np.searchsorted(number, np.arange(len(block) + 1))
                short = (shingle >> np.uint64(32)).astype(np.uint32)
                out += [np.unique(short[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.array(out, pa.binary())

    return sets(text)


def connected(sets: list[np.ndarray], similarity: float) -> Iterator[tuple[int, int]]:
    """Ties the sets that are similar, directly or through others of the list, to the first of them."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = spread[element] > 1
    numbers, element = np.unique(element[shared], return_inverse=True)
    owner, order = owner[shared], np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(numbers), 4096):
        a, b = np.searchsorted(element, [start, start + 4096])
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[a:b], element[a:b] - start] = 1
        common += holds @ holds.T
    alike = common >= similarity * (sizes[:, None] + sizes - common) - 1e-4
    seen = np.zeros(len(sets), bool)
    for first in range(len(sets)):
        if not seen[first]:
            reached = np.zeros(len(sets), bool)
            edge = np.arange(len(sets)) == first
            while edge.any():
                reached |= edge
                edge = alike[edge].any(0) & ~reached
            seen |= reached
            yield from ((first, int(i)) for i in np.flatnonzero(reached) if i != first)


def ties(compared: DataFrame, similarity: float) -> DataFrame:
    """``a`` and ``b`` for texts of the same class within each (``bucket``, ``block``); rows have ``text_id`` and ``shingles``."""

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(group: pa.Table) -> pa.RecordBatch:
            ids = group["text_id"].to_numpy()
            sets = [np.frombuffer(s, np.uint32) for s in group["shingles"].to_pylist()]
            pairs = np.array([*connected(sets, similarity)], np.int64).reshape(-1, 2)
            return pa.record_batch({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

        rest: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest else rows
            keys = np.stack([rows["bucket"].to_numpy(), rows["block"].to_numpy()])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist()]
            for a, b in zip(cuts, cuts[1:]):
                yield found(rows.slice(a, b - a))
            rest = rows.slice(cuts[-1])
        if rest:
            yield found(rest)

    rows = compared.select("bucket", "block", "text_id", "shingles").repartition("bucket", "block").sortWithinPartitions("bucket", "block")
    return rows.mapInArrow(tie, "a long, b long").filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked to, for every node of ``links`` (``a``, ``b``).

    Alternates two steps that keep the components and end in stars: every node's
    larger neighbours, then its smaller ones, go to its smallest neighbour.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())

    def mark(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    before = None
    while (now := mark(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def checked_broadcast(ids: DataFrame, most: int = BROADCAST_IDS) -> DataFrame:
    """``ids`` marked for broadcast if they have at most ``most`` rows, else as they are, for a shuffled join."""
    return F.broadcast(ids) if ids.count() <= most else ids


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, block: int = BLOCK_TEXTS) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest ``doc_id`` of its class, for every row of ``docs``.

    Texts are alike if their sets of five-word shingles (in lower case, cut at
    white space) have a Jaccard similarity of at least ``similarity``; a shorter
    text is one shingle. Documents without words (null, empty, blank) are alone in
    their class. Repeated rows get the same class.
    """
    spark = docs.sparkSession
    bound_batches(spark)

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(path := run_folder(spark, name))
        return spark.read.parquet(path)

    text_id = F.xxhash64("text")
    sketched = written(docs.select("doc_id", text_id.alias("text_id"), sketch("text").alias("bands")), "near-sketches")
    texts = sketched.groupBy("text_id").agg(F.first("bands").alias("bands"))
    placed = texts.select("text_id", F.explode("bands").alias("bucket"))
    members_of = F.struct(F.bit_xor(F.xxhash64("text_id")), F.bit_xor(F.xxhash64("text_id", F.lit(1))))
    buckets = placed.groupBy("bucket").agg(F.count("*").alias("n"), members_of.alias("members")).filter("n > 1")
    buckets = written(buckets.groupBy("n", "members").agg(F.min("bucket").alias("bucket")).select("bucket", "n"), "near-buckets")
    placed = written(placed.join(checked_broadcast(buckets), "bucket"), "near-members")

    wanted = sketched.join(placed.select("text_id").distinct(), "text_id", "left_semi").groupBy("text_id").agg(F.min("doc_id").alias("doc_id"))
    wanted = checked_broadcast(materialize(wanted))
    wanted = wanted.select(F.col("text_id").alias("wanted_text"), F.col("doc_id").alias("wanted_doc"))
    once = (F.col("text_id") == F.col("wanted_text")) & F.col("doc_id").eqNullSafe(F.col("wanted_doc"))
    sets = docs.select("doc_id", "text", text_id.alias("text_id")).join(wanted, once).select("text_id", shingle_set("text").alias("shingles"))
    sets = written(sets.dropDuplicates(["text_id"]), "near-sets")

    blocks_of = F.ceil(F.col("n") / block)
    blocked = placed.withColumn("block", F.pmod(F.xxhash64("text_id", "bucket"), blocks_of))
    large = placed.filter(F.col("n") > block)
    central = large.groupBy("text_id").agg(F.sum("n").alias("central"))
    centre = large.join(central, "text_id").groupBy("bucket", "n").agg(F.max(F.struct("central", "text_id"))["text_id"].alias("text_id"))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), blocks_of - 1)).alias("block")
    compared = blocked.select("bucket", "block", "text_id").unionByName(centre.select("bucket", everywhere, "text_id")).distinct()
    found = materialize(ties(compared.join(sets, "text_id"), similarity))
    roots = components(found)

    if large.limit(1).count():
        rooted = large.join(roots, large["text_id"] == roots["node"], "left").select("bucket", "n", "text_id", F.coalesce("root", "text_id").alias("root"))
        main = rooted.groupBy("bucket", "root").count().groupBy("bucket").agg(F.max(F.struct("count", "root"))["root"].alias("main"))
        apart = materialize(rooted.join(main, "bucket").filter("root != main").select("bucket", "n", "text_id"))
        groups = apart.groupBy("bucket").agg(F.ceil(F.count("*") / block).alias("groups"))
        group = F.pmod(F.xxhash64("text_id", "bucket"), F.col("groups"))
        asked = apart.join(groups, "bucket").select("bucket", everywhere, group.alias("asked"), "text_id")
        there = blocked.join(groups, "bucket").select("bucket", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("asked"), "text_id")
        compared = asked.unionByName(there).distinct().withColumn("block", F.xxhash64("block", "asked"))
        roots = components(found.unionByName(ties(compared.join(sets, "text_id"), similarity)))

    blank = F.size("bands") == 0
    classed = sketched.join(roots, sketched["text_id"] == roots["node"], "left").select("doc_id", F.when(~blank, F.coalesce("root", "text_id")).alias("class"))
    first = classed.filter("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n")).filter("n > 1")
    return classed.join(first, "class", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def near_duplicates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
