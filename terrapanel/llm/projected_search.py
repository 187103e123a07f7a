"""Nearest vectors by cosine through a few stable projections and kd-trees.

Unit vectors are projected on a few random normal directions. The squared distance
of two projections, divided by that of the vectors, then follows a chi-square law,
so near vectors tend to be near in the projection, where a kd-tree works. For a
query, projected neighbours are taken in order of their distance and compared in
full. The search stops where the law makes it unlikely that a vector as near as the
k-th best so far lies further out.

The projections are cut into cells by a small kd-tree over a sample. Every query
first searches its own cell; its k-th best match there bounds which other cells it
has to visit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapanel.catalog import read_table
from terrapanel.models.cells import MOST_CELLS, SAMPLE_ROWS, Cells, cell_count, matrix, split
from terrapanel.operators.ranking import top_k_per_group
from terrapanel.session import run_folder

DIRECTIONS = 12
#: A true neighbour lies beyond the point where the search stops with at most this probability.
MISSED = 0.03
LEAF_VECTORS = 32
CELL_VECTORS = 10_000
FOUND = "query_id long, vec_id long, score double"


def chi_square_reach(missed: float, freedoms: int) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom exceeds with probability ``missed``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        beyond = math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(freedoms // 2))
        low, high = (middle, high) if beyond > missed else (low, middle)
    return high


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def project(vectors: np.ndarray, directions: int = DIRECTIONS) -> np.ndarray:
    """The projections of the vectors, scaled to length 1, on random normal directions, the same for all vectors of a length."""
    return unit(vectors) @ np.random.default_rng(vectors.shape[1]).normal(size=(vectors.shape[1], directions))


class ProjectedTree:
    """Vectors with a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        points = project(vectors)
        order, self.ends, *_ = split(points, 1 << max(0, math.ceil(math.log2(max(1, len(ids)) / LEAF_VECTORS))))
        self.ids, self.vectors, self.points = ids[order], vectors[order], points[order]
        self.lengths = np.sqrt((self.vectors**2).sum(axis=1))
        filled = [(a, b) for a, b in zip(self.ends, self.ends[1:]) if b > a]
        self.leaves = np.array(filled)
        self.low = np.array([self.points[a:b].min(axis=0) for a, b in filled])
        self.high = np.array([self.points[a:b].max(axis=0) for a, b in filled])

    def nearest(self, vector: np.ndarray, point: np.ndarray, k: int, distance: float, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest vectors found; ``distance`` is the square of that to the k-th best known already."""
        gaps = (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(axis=1)
        order = np.argsort(gaps)
        length = np.sqrt((vector**2).sum())
        ids, scores = np.empty(0, np.int64), np.empty(0)
        at, upto = 0, 4
        while at < len(order) and gaps[order[at]] <= reach * distance + 1e-9:
            rows = np.concatenate([np.arange(*self.leaves[leaf]) for leaf in order[at:upto]])
            rows = rows[((self.points[rows] - point) ** 2).sum(axis=1) <= reach * distance + 1e-9]
            # Summed row by row, so that equal vectors get equal scores.
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, (self.vectors[rows] * vector).sum(axis=1) / (self.lengths[rows] * length)])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                distance = min(distance, max(0.0, 2 - 2 * scores[-1]))
            at, upto = upto, 2 * upto
        return ids, scores


def directed_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """``vec_id`` and ``values`` in double precision; vectors that are null, zero or hold a null or non-finite component go."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    usable = F.col("vec_id").isNotNull() & F.exists(column, lambda x: x != 0) & ~F.exists(column, lambda x: ~finite(x))
    return vectors.filter(usable).select("vec_id", F.transform(column, lambda x: x.cast("double")).alias("values"))


def place(vectors: DataFrame, cells: dict[int, Cells]) -> DataFrame:
    """Adds the ``cell`` of each vector; ``cells`` has those of each number of components."""

    @F.arrow_udf("int")
    def cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            dims = values.value_lengths().to_numpy()
            out = np.zeros(len(values), np.int32)
            for d in np.unique(dims).tolist():
                own = np.flatnonzero(dims == d)
                out[own] = cells[d].of(project(matrix(values.take(pa.array(own))))) if d in cells else 0
            yield pa.array(out)

    return vectors.withColumn("cell", cell("values"))


def search(vectors: DataFrame, asked: DataFrame, k: int, parts: int, reach: float) -> DataFrame:
    """The ``k`` best matches of each query in each cell it visits.

    ``vectors`` has ``vec_id``, ``values`` and ``cell``; ``asked`` also has ``distance``, the square of that to the k-th best
    match known. A cell is searched in ``parts``. A task holds the vectors of one part; queries stream past them.
    """
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    there = vectors.select("cell", part.alias("part"), F.lit(-1.0).alias("distance"), "vec_id", "values")
    visits = asked.select("cell", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "distance", "vec_id", "values")
    keys = ["dims", "cell", "part"]
    rows = there.unionByName(visits).withColumn("dims", F.size("values")).repartition(*keys).sortWithinPartitions(*keys, "distance")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, gathered, tree = None, [], None
        for batch in batches:
            names = np.stack([batch[key].to_numpy() for key in keys], axis=1)
            is_query = batch["distance"].to_numpy() >= 0
            cuts = np.flatnonzero((names[1:] != names[:-1]).any(axis=1) | (is_query[1:] != is_query[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if b == a:
                    continue
                if tuple(names[a]) != group:
                    group, gathered, tree = tuple(names[a]), [], None
                rows = batch.slice(a, b - a)
                if not is_query[a]:
                    gathered.append((rows["vec_id"].to_numpy(), matrix(rows["values"])))
                elif gathered:
                    tree = tree or ProjectedTree(*(np.concatenate(x) for x in zip(*gathered)))
                    wanted = matrix(rows["values"])
                    found = [tree.nearest(*query, k, distance, reach) for *query, distance in zip(wanted, project(wanted), rows["distance"].to_pylist())]
                    counts = [len(ids) for ids, _ in found]
                    yield pa.record_batch({
                        "query_id": np.repeat(rows["vec_id"].to_numpy(), counts),
                        "vec_id": np.concatenate([ids for ids, _ in found]),
                        "score": np.concatenate([scores for _, scores in found]),
                    })

    return rows.mapInArrow(find, FOUND)


def best_matches(found: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k, "rank")


def nearest_by_cosine(queries: DataFrame, candidates: DataFrame, k: int = 5, missed: float = MISSED) -> DataFrame:
    """Per query about the ``k`` candidates of largest cosine: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``values`` as ``directed_vectors`` gives them. Scores are exact; a true neighbour is
    missed with probability ``missed`` at most. Ties go to the smaller id. A query never finds its own id and meets only
    vectors of as many components. Of equal vectors only the k + 1 of the smallest ids can be found by anyone, so only
    they are searched, and equal queries are asked once; repeated rows change nothing.
    """
    spark = candidates.sparkSession
    reach = chi_square_reach(missed, DIRECTIONS)

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(path := run_folder(spark, name))
        return spark.read.parquet(path)

    once = top_k_per_group(candidates.select("vec_id", "values").distinct(), ["values"], [F.col("vec_id")], k + 1).select("vec_id", "values")
    once = written(once, "search-vectors")
    cells = {}
    for dims, count in once.groupBy(F.size("values")).count().collect():
        share = min(1.0, SAMPLE_ROWS / count)
        drawn = once.filter((F.size("values") == dims) & (F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)))
        sample = matrix(drawn.orderBy("vec_id").select("values").toArrow()["values"])
        cells[dims] = Cells(project(sample), cell_count(count, CELL_VECTORS))
    parts = max(1, math.ceil(once.count() / (CELL_VECTORS * MOST_CELLS)))
    vectors = written(place(once, cells), "search-cells")

    asked = top_k_per_group(queries.select("vec_id", "values"), ["values"], [F.col("vec_id")], 1).select("vec_id", "values")
    asked = written(place(asked, cells), "search-queries")
    near = written(best_matches(search(vectors, asked.withColumn("distance", F.lit(4.0)), k + 1, parts, reach), k + 1), "search-near")
    kth = near.filter(F.col("rank") == k + 1).select(F.col("query_id").alias("vec_id"), F.greatest(F.lit(0.0), 2 - 2 * F.col("score")).alias("distance"))

    @F.arrow_udf("array<int>")
    def visited(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for values, own, distances in batches:
            out = []
            for vector, cell, distance in zip(values, own.to_pylist(), distances.to_pylist()):
                wanted = np.array(vector.as_py())[None]
                tree = cells.get(wanted.shape[1])
                out.append([int(c) for c in tree.within(project(wanted)[0], reach * distance + 1e-9) if c != cell] if tree else [])
            yield pa.array(out, pa.list_(pa.int32()))

    further = asked.join(kth, "vec_id", "left").fillna(4.0, ["distance"])
    further = further.withColumn("cell", F.explode(visited("values", "cell", "distance")))
    found = best_matches(near.drop("rank").unionByName(search(vectors, further, k + 1, parts, reach)), k + 1).drop("rank")
    # Equal queries share their matches, but each leaves out its own id.
    same = queries.select(F.col("vec_id").alias("own"), "values").distinct().join(asked.select("vec_id", "values"), "values").select("own", F.col("vec_id").alias("query_id"))
    shared = same.join(found, "query_id").filter("vec_id != own").select(F.col("own").alias("query_id"), "vec_id", "score").distinct()
    return best_matches(shared, k).select("query_id", "rank", "vec_id", "score")


def projected_neighbours_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fiftieth vector's five nearest among all others."""
    vectors = directed_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), "embedding")
    return nearest_by_cosine(vectors.filter(F.col("vec_id") % 50 == 0), vectors)
