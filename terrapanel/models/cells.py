"""Points cut into cells by a kd-tree, and queries that visit only the cells they need.

The cuts come from a bounded sample, so the tree is small enough to travel with the
tasks; every row is then placed in its cell. A query first looks into its own cell.
The distance to its k-th best match there tells which other cells could hold a
better one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.operators.ranking import top_k_per_group
from terrapanel.session import materialize

#: The cells are fitted on about so many rows at most, and there are so many cells at most; larger cells are searched in parts.
SAMPLE_ROWS = 50_000
MOST_CELLS = 1024
CELL_ROWS = 4_000
#: So many queries are compared with the rows of a cell in one product, whose rounding is far below this share of the squared lengths.
QUERIES_AT_ONCE = 16
ROUNDING = 1e-11


def split(points: np.ndarray, parts: int) -> tuple[np.ndarray, list[int], np.ndarray, np.ndarray]:
    """A kd-tree of ``parts`` leaves (a power of two): points by leaf, where leaves end, and the dimension and place of each cut.

    Each cut halves its points along their widest dimension. Cuts are numbered from the root, those below cut i being 2i + 1 and 2i + 2.
    """
    order, ends = np.arange(len(points)), [0, len(points)]
    dimension, place = [], []
    while len(ends) <= parts:
        halves = [0]
        for a, b in zip(ends, ends[1:]):
            own = points[order[a:b]]
            widest = int(np.ptp(own, axis=0).argmax()) if b > a else 0
            order[a:b] = order[a:b][np.argsort(own[:, widest], kind="stable")]
            middle = (a + b) // 2
            dimension.append(widest)
            place.append(points[order[min(middle, b - 1)], widest] if b > a else 0.0)
            halves += [middle, b]
        ends = halves
    return order, ends, np.array(dimension, np.int64), np.array(place)


class Cells:
    """The cuts of a kd-tree over a sample of points; a cell is a leaf of it."""

    def __init__(self, sample: np.ndarray, cells: int):
        *_, self.dimension, self.place = split(sample, cells)
        self.low, self.high = np.full((1, sample.shape[1]), -np.inf), np.full((1, sample.shape[1]), np.inf)
        while len(self.low) < cells:
            cut = np.arange(len(self.low)) + len(self.low) - 1
            self.low, self.high = self.low.repeat(2, axis=0), self.high.repeat(2, axis=0)
            self.high[2 * np.arange(len(cut)), self.dimension[cut]] = self.place[cut]
            self.low[2 * np.arange(len(cut)) + 1, self.dimension[cut]] = self.place[cut]

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        cut = np.zeros(len(points), np.int64)
        while len(self.dimension) and len(cut) and cut[0] < len(self.dimension):
            cut = 2 * cut + 1 + (points[np.arange(len(points)), self.dimension[cut]] > self.place[cut])
        return cut - len(self.dimension)

    def within(self, point: np.ndarray, reach: float) -> np.ndarray:
        """The cells that hold places at a squared distance of at most ``reach``."""
        return np.flatnonzero((np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(axis=1) <= reach)


def cell_count(rows: int, cell_rows: int) -> int:
    """The number of cells, a power of two, for cells of about ``cell_rows`` rows."""
    return min(MOST_CELLS, 1 << max(0, math.ceil(math.log2(max(1, rows) / cell_rows))))


def matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows."""
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def meet(there: DataFrame, asked: DataFrame, keys: list[str], build: Callable, answer: Callable, schema: str) -> DataFrame:
    """Streams the rows of ``asked`` past those of ``there`` that share their ``keys`` (integers).

    A task holds the ``there`` rows of one key, as ``build`` makes them from record batches, and hands each batch of
    queries to ``answer``, which returns a record batch of ``schema``. So ``there`` must be bounded for each key, but
    ``asked`` need not be, and nothing is copied for it.
    """
    rows = there.withColumn("_asks", F.lit(0)).unionByName(asked.withColumn("_asks", F.lit(1)), allowMissingColumns=True)
    rows = rows.repartition(*keys).sortWithinPartitions(*keys, "_asks")

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, gathered, built = None, [], None
        for batch in batches:
            names = np.stack([batch[key].to_numpy() for key in (*keys, "_asks")], axis=1)
            cuts = (np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if a == b:
                    continue
                if tuple(names[a, :-1]) != group:
                    group, gathered, built = tuple(names[a, :-1]), [], None
                part = batch.slice(a, b - a)
                if not names[a, -1]:
                    gathered.append(part)
                elif gathered:
                    built = built or build(gathered)
                    yield answer(built, part)

    return rows.mapInArrow(stream, schema)


def nearest_rows(df: DataFrame, key: str, columns: list[str], k: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """For each row its ``k`` nearest others: ``key``, ``peer``, ``distance`` (Euclidean) and ``position`` from 1.

    Exact; ties go to the smaller key. Rows with a null in ``columns`` take no part. ``key`` must be unique. Rows at the
    same place ask once together, and only the k + 1 of the smallest keys among them can be anyone's peers, so a place
    that many rows share costs no more than any other.
    """
    point = F.array(*[F.col(c).cast("double") for c in columns])
    rows = materialize(df.na.drop(subset=[key, *columns]).select(F.col(key).alias("key"), point.alias("point")))
    once = materialize(top_k_per_group(rows, ["point"], [F.col("key")], k + 1, "_place"))
    count = once.count()
    cells = cell_count(count, cell_rows)
    parts = max(1, math.ceil(count / (cells * cell_rows * 2)))
    share = min(1.0, SAMPLE_ROWS / max(1, count))
    sample = once.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000)).orderBy("key").select("point")
    tree = Cells(matrix(sample.toArrow()["point"]) if cells > 1 else np.zeros((1, len(columns))), cells)

    @F.arrow_udf("int")
    def place(points: pa.Array) -> pa.Array:
        return pa.array(tree.of(matrix(points)).astype(np.int32))

    @F.arrow_udf("array<int>")
    def others(points: pa.Array, own: pa.Array, reach: pa.Array) -> pa.Array:
        asked = zip(matrix(points), own.to_pylist(), reach.to_pylist())
        return pa.array([[int(c) for c in tree.within(p, r * r * (1 + 1e-12)) if c != cell] for p, cell, r in asked], pa.list_(pa.int32()))

    def build(batches: list[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(batches).sort_by("key")
        points = matrix(table["point"])
        return table["key"].combine_chunks(), points, (points**2).sum(axis=1)

    def answer(built: tuple[pa.Array, np.ndarray, np.ndarray], asked: pa.RecordBatch) -> pa.RecordBatch:
        keys, points, lengths = built
        queries, reaches = matrix(asked["point"]), asked["reach"].to_numpy()
        found = []
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            some, bound = queries[at : at + QUERIES_AT_ONCE], reaches[at : at + QUERIES_AT_ONCE] ** 2
            own = (some**2).sum(axis=1)
            # One product gives squared distances but for rounding; only rows that these leave in question are measured exactly.
            rough = some @ points.T
            rough *= -2
            rough += lengths
            rough += own[:, None]
            if len(points) > k + 1 and np.isinf(bound).any():
                bound = np.minimum(bound, np.partition(rough, k, axis=1)[:, k])
            beyond = rough > (bound + ROUNDING * (bound + own + lengths.max()))[:, None]
            for wanted, reach, far in zip(some, reaches[at:], beyond):
                near = np.flatnonzero(~far)
                distance = np.sqrt(((points[near] - wanted) ** 2).sum(axis=1))
                if len(near) > k + 1:
                    first = distance <= np.partition(distance, k)[k]
                    near, distance = near[first], distance[first]
                # Keys are sorted, so a stable order leaves ties to the smaller ones.
                order = np.argsort(distance, kind="stable")[: k + 1]
                order = order[~(distance[order] > reach)]
                found.append((near[order], distance[order]))
        counts = [len(near) for near, _ in found]
        return pa.record_batch({
            "key": asked["key"].take(pa.array(np.repeat(np.arange(len(found)), counts))),
            "peer": keys.take(pa.array(np.concatenate([near for near, _ in found]))),
            "distance": np.concatenate([d for _, d in found]),
        })

    kind = dict(rows.dtypes)["key"]
    schema = f"key {kind}, peer {kind}, distance double"
    best = [F.col("distance"), F.col("peer")]
    there = once.select("key", "point", place("point").alias("cell"), F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int").alias("part"))
    asked = once.where("_place = 1").select("key", "point", place("point").alias("cell"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    found = meet(there, asked.select("*", F.lit(float("inf")).alias("reach"), everywhere), ["cell", "part"], build, answer, schema)
    if cells > 1:
        found = materialize(top_k_per_group(found, ["key"], best, k + 1))
        known = found.where(F.col("position") == k + 1).select("key", F.col("distance").alias("reach"))
        further = asked.join(known, "key", "left").fillna(float("inf"), ["reach"]).withColumn("cell", F.explode(others("point", "cell", "reach")))
        found = found.drop("position").unionByName(meet(there, further.select("key", "point", "cell", "reach", everywhere), ["cell", "part"], build, answer, schema))
    found = top_k_per_group(found, ["key"], best, k + 1).drop("position")
    same = rows.select(F.col("key").alias("own"), "point").join(asked.select("point", "key"), "point").select("own", "key")
    shared = same.join(found, "key").where("peer != own").select(F.col("own").alias("key"), "peer", "distance")
    return top_k_per_group(shared, ["key"], best, k).withColumnRenamed("key", key)
