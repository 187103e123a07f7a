"""Toxic passages by maximum-scoring segments.

Words score by their log-odds between toxic and other labelled documents, under
Dirichlet priors: a word's prior is the rate of the other words with the same
beginning, and so on down to all words, so that forms of a word that were never
labelled score as the known ones. Only significant beginnings score at all; every other word costs
a little. A linear scan finds all segments of a text that no extension or part
outscores. Their scores are judged against what a text of that length reaches by
chance (an extreme-value law), and a small logistic model turns that evidence
into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapanel.catalog import read_table
from terrapanel.llm.subwords import POOL_WORDS, blocks, bound_batches, distinct_words
from terrapanel.session import run_folder

#: At most about so many labelled documents train the model.
TRAINING_DOCUMENTS = 200_000
LONGEST_BEGINNING = 10
LEAST_COUNT = 8
PRIOR_WORDS = 10.0
SIGNIFICANT_Z = 4.0
WORD_COST = 0.05
WORDS = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of word beginnings, the extreme-value rate, and weights for the segment evidence."""

    scores: dict[str, float]
    rate: float
    weights: tuple[float, ...]


def segments(scores: list[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a text as (first word, last word + 1, score).

    ``scores`` has the places and scores of the words that score; each word
    between them costs ``cost``. Linear in ``scores``: each segment remembers the
    nearest one before it that starts from a lower sum, so those between are passed
    over once.
    """
    found: list[tuple[float, float, int, int, int]] = []  # sums before and through the segment, first and last word, the one remembered
    total, after = 0.0, 0
    for place, score in scores:
        before = total - cost * (place - after)
        total, after = before + score, place + 1
        if score <= 0:
            continue
        segment = (before, total, place, after)
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][0] >= segment[0]:
                lower = found[lower][4]
            if lower < 0 or found[lower][1] >= segment[1]:
                break
            segment = (found[lower][0], segment[1], found[lower][2], segment[3])
            del found[lower:]
        found.append((*segment, lower))
    return [(first, last, through - before) for before, through, first, last, _ in found]


class Scanner:
    """Finds the segments of texts, with the scores of all words that it has met."""

    def __init__(self, scores: dict[str, float]):
        self.scores, self.known = scores, {}

    def of_word(self, word: str) -> float:
        """The highest score of the words in a piece of text without white space; 0 for words that don't score."""
        score = self.known.get(word)
        if score is None:
            if len(self.known) >= POOL_WORDS:
                self.known.clear()
            best = 0.0
            for part in WORDS.findall(word.lower()):
                for n in (len(part), *range(min(len(part), LONGEST_BEGINNING), 0, -1)):
                    if (own := self.scores.get(part[:n])) is not None:
                        best = max(best, own)
                        break
            score = self.known[word] = best
        return score

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """The number of words and the segments of each text."""
        words, codes, offsets = distinct_words(pc.ascii_split_whitespace(texts))
        scores = np.fromiter(map(self.of_word, words.to_pylist()), float, len(words))[codes]
        places = np.flatnonzero(scores)
        ends = np.searchsorted(places, offsets)
        found = [
            segments([(int(p - start), float(scores[p])) for p in places[a:b]], WORD_COST) if b > a else []
            for a, b, start in zip(ends[:-1], ends[1:], offsets[:-1])
        ]
        return np.diff(offsets), found


def evidence(n_words: int, found: list[tuple[int, int, float]], rate: float) -> list[float]:
    """How far the best segment, and all significant ones together, exceed what ``n_words`` words give by chance."""
    chance = np.log(max(n_words, 1)) / rate
    scores = [score for *_, score in found]
    best, above = max(scores, default=0.0), sum(max(0.0, s - chance) for s in scores)
    return [1.0, best / (best + 3), np.log1p(sum(scores)), np.log1p(above), chance * rate / 10]


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``text``, ``toxic`` and ``part`` (0 to 3, by a hash of the id) of the labelled documents, about ``most`` at most.

    The labels are broadcast, which ``most`` bounds. Of several labels of a document the highest counts.
    """
    once = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most / max(1, once.count()))
    if share < 1:
        once = once.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(once), "doc_id").select("text", "toxic", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)).alias("part"))


def count_beginnings(labelled: DataFrame) -> DataFrame:
    """For each beginning of a word, up to ten letters or the whole word: in how many word and document pairs it stands, and how many of those are toxic."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in blocks(batch["text"]):
                words, codes, offsets = distinct_words(pc.ascii_split_whitespace(texts))
                toxic = np.repeat(batch["toxic"].to_numpy()[done : done + len(texts)], np.diff(offsets))
                pairs = np.unique(np.stack([np.repeat(np.arange(len(texts)), np.diff(offsets)), codes, toxic]), axis=1) if len(codes) else np.empty((3, 0), int)
                done += len(texts)
                yield pa.record_batch({"word": words.cast(pa.string()), "n": np.bincount(pairs[1], minlength=len(words)), "toxic": np.bincount(pairs[1], pairs[2], len(words)).astype(np.int64)})

    counted = labelled.select("text", F.col("toxic").cast("long").alias("toxic")).mapInArrow(count, "word string, n long, toxic long")
    words = counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    parts = words.select(F.explode(F.regexp_extract_all(F.lower("word"), F.lit(r"([\p{L}\p{N}]+)"))).alias("part"), "n", "toxic")
    upto = F.array_union(F.sequence(F.lit(0), F.least(F.length("part"), F.lit(LONGEST_BEGINNING))), F.array(F.length("part")))
    return parts.select(F.explode(F.transform(upto, lambda i: F.substring("part", F.lit(1), i))).alias("beginning"), "n", "toxic").groupBy("beginning").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).filter(F.col("n") >= LEAST_COUNT)


def log_odds(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Scores of significant beginnings from their (number, toxic number), and 0 for neutral ones that continue them."""
    n, toxic = counts.get("", (0, 0))
    if not 0 < toxic < n:
        return {}
    base = toxic / n
    priors, scores = {"": base}, {}
    for beginning in sorted(counts, key=len)[1:]:
        n, toxic = counts[beginning]
        # A longer whole word counts only itself, so no word continues it.
        shorter = range(min(len(beginning) - 1, LONGEST_BEGINNING), -1, -1)
        parent = next(beginning[:i] for i in shorter if beginning[:i] in priors)
        others, toxic_others = counts[parent][0] - n, counts[parent][1] - toxic
        priors[beginning] = (toxic_others + PRIOR_WORDS * priors[parent]) / (others + PRIOR_WORDS)
        rate = (toxic + PRIOR_WORDS * priors[beginning]) / (n + PRIOR_WORDS)
        score = np.log(rate / (1 - rate)) - np.log(base / (1 - base))
        z = (toxic - n * base) / np.sqrt(n * base * (1 - base))
        inherited = next((scores[beginning[:i]] for i in shorter if beginning[:i] in scores), 0.0)
        own = float(score) if score >= 1 and (inherited or z >= SIGNIFICANT_Z) else 0.0
        if own != inherited:
            scores[beginning] = own
    return scores


def chance_rate(scores: np.ndarray, n_words: int) -> float:
    """The rate at which high segment scores thin out in ordinary texts: where the mean of exp(rate * word score) is 1.

    ``scores`` are those of the words that score, among ``n_words`` words.
    """
    low, high = 1e-3, 20.0
    for _ in range(50):
        middle = (low + high) / 2
        mean = (np.exp(np.minimum(middle * scores, 500)).sum() + (n_words - len(scores)) * np.exp(-middle * WORD_COST)) / max(n_words, 1)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> tuple[float, ...]:
    """Weights by Newton's method; the penalty keeps them finite for a single class or none."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        step = np.linalg.solve(inputs.T * (p * (1 - p)) @ inputs + penalty * np.eye(len(weights)), inputs.T @ (labels - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(weights.tolist())


def scan(text: Column | str, scores: dict[str, float]) -> Column:
    """Words and maximal segments of a text: a struct of ``n_words`` and ``passages`` (``first``, ``last`` exclusive, ``score``)."""
    passages = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))

    @F.arrow_udf("struct<n_words:long,passages:array<struct<first:long,last:long,score:double>>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(scores)
        for texts in batches:
            counts, found = [], []
            for block in blocks(texts):
                n_words, own = scanner(block)
                counts += n_words.tolist()
                found += [[{"first": a, "last": b, "score": s} for a, b, s in x] for x in own]
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, passages)], ["n_words", "passages"])

    return find(text)


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learns from ``text``, ``toxic`` and ``part``: word scores from parts 0 to 2, their calibration from part 3.

    ``labelled`` must be bounded, as ``labelled_documents`` makes it: counts and
    segment evidence of these documents come to the driver.
    """
    counts = count_beginnings(labelled.filter("part < 3")).toArrow().to_pydict()
    scores = log_odds({b: (n, t) for b, n, t in zip(counts["beginning"], counts["n"], counts["toxic"])})
    held = labelled.filter("part = 3").select("toxic", scan("text", scores).alias("s")).select("toxic", "s.*").toArrow().to_pylist()
    found = [[(p["first"], p["last"], p["score"]) for p in row["passages"]] for row in held]
    ordinary = [(row["n_words"], own) for row, own in zip(held, found) if row["toxic"] == 0]
    rate = chance_rate(np.array([s for _, own in ordinary for *_, s in own]), sum(n for n, _ in ordinary))
    inputs = np.array([evidence(row["n_words"], own, rate) for row, own in zip(held, found)]).reshape(len(held), 5)
    return ToxicityModel(scores, rate, fit_logistic(inputs, np.array([row["toxic"] for row in held], float)))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """The probability that a text is toxic, 0 to 1; null counts as empty. Each row is scored by itself, repeated ones alike."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner, weights = Scanner(model.scores), np.array(model.weights)
        for texts in batches:
            found = [evidence(n, own, model.rate) for block in blocks(texts) for n, own in zip(*scanner(block))]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(found).reshape(len(found), 5) @ weights, -30, 30))), pa.float64())

    return score(text)


def held_out(doc_id: Column | str) -> Column:
    """A fifth of the documents, by a checksum of the id, never trains a model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def learn_from_tables(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Trains on the labelled documents that are not held out, written once for the passes over them."""
    bound_batches(docs.sparkSession)
    written = run_folder(docs.sparkSession, "toxicity-training")
    labelled_documents(docs, labels.filter(~held_out("doc_id"))).write.parquet(written)
    return train_toxicity(docs.sparkSession.read.parquet(written))


def document_toxicity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = learn_from_tables(docs, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
