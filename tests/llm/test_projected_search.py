import numpy as np
import pytest

from terrapanel.llm import projected_search
from terrapanel.llm.projected_search import Cells, chi_square_reach, directed_vectors, nearest_by_cosine, project


def brute(queries, vectors, k):
    out = {}
    for q, a in queries.items():
        scores = [(-float(a @ b / np.sqrt(a @ a) / np.sqrt(b @ b)), v) for v, b in vectors.items() if v != q and len(b) == len(a)]
        out[q] = [(v, -s) for s, v in sorted((round(s, 12), v) for s, v in scores)[:k]]
    return out


def test_chi_square_reach():
    assert chi_square_reach(0.05, 2) == pytest.approx(5.991, abs=1e-3)
    assert chi_square_reach(0.1, 12) == pytest.approx(18.549, abs=1e-3)


def test_cells_hold_their_points():
    points = project(np.random.default_rng(1).normal(size=(4000, 20)))
    cells = Cells(points, 16)
    own = cells.of(points)
    assert np.bincount(own, minlength=16).min() > 200
    assert all(own[i] in cells.within(points[i], 0.0) for i in range(0, 4000, 97))


@pytest.mark.parametrize("cell", [100_000, 150])
def test_recall_and_exact_scores(spark, monkeypatch, cell):
    monkeypatch.setattr(projected_search, "CELL_VECTORS", cell)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 24))
    vectors = {i: (centres[i % 40] + 0.7 * rng.normal(size=24)).astype(np.float32).astype(float) for i in range(2000)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<float>")
    rows = directed_vectors(table, "embedding")
    got = {}
    for r in nearest_by_cosine(rows.filter("vec_id % 20 = 0"), rows).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = brute({i: vectors[i] for i in range(0, 2000, 20)}, vectors, 5)
    assert got.keys() == want.keys() and all(len(x) == 5 for x in got.values())
    assert np.mean([len({v for v, _ in got[q]} & {v for v, _ in want[q]}) / 5 for q in want]) >= 0.93
    for q, found in got.items():
        a = vectors[q]
        assert all(s == pytest.approx(a @ vectors[v] / np.sqrt(a @ a) / np.sqrt(vectors[v] @ vectors[v]), abs=1e-12) for v, s in found)


def test_odd_vectors_and_copies(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(30)] + [(40, [1.0, 0.0, 0.0]), (41, [0.0, 1.0, 0.0]), (42, [2.0, 1.0]), (43, [1.0, 1.0]), (44, [5.0])]
    odd = [(50, None), (51, [0.0] * 3), (52, [None, 1.0, 1.0]), (53, [float("nan")] * 3), (54, [float("inf"), 0.0, 0.0]), (55, []), (None, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:3]], "vec_id long, embedding array<float>, values string").repartition(5)
    vectors = directed_vectors(table, "embedding")
    got = {}
    for r in nearest_by_cosine(vectors, vectors).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = brute({i: np.array(v) for i, v in rows}, {i: np.array(v) for i, v in rows}, 5)
    assert got == {q: [v for v, _ in found] for q, found in want.items() if found}
    assert nearest_by_cosine(vectors.limit(0), vectors).count() == 0
    assert nearest_by_cosine(vectors.limit(0), vectors.limit(0)).count() == 0
