"""Hard negatives and whitening against direct numpy versions on random vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlift.llm import negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, anchor string"


def random_rows(n=240, size=6, seed=1):
    draw = np.random.Generator(np.random.PCG64(seed))
    # Few different values make many equal scores.
    vectors = draw.integers(-3, 6, (n, size)) / 16
    vectors[n // 2 : n // 2 + 40] = vectors[0]
    return [(i, [float(v) for v in vectors[i]], int(draw.integers(0, 3)), "x", "y") for i in range(n)]


ODD = [
    (1000, None, 1, "x", "y"), (1001, [], 1, "x", "y"), (1002, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "x", "y"),
    (1003, [float("nan")] * 6, 1, "x", "y"), (1004, [float("inf")] * 6, 1, "x", "y"), (1005, [9.0], 1, "x", "y"),
]


def whole(rows):
    return np.array([r[0] for r in rows]), np.floor(256 * np.array([r[1] for r in rows])).astype(int), np.array([r[2] for r in rows])


def direct_negatives(rows, every):
    ids, x, labels = whole(rows)
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            window = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out |= {(ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(window[:3])}
    return out


@pytest.mark.parametrize("block_values", [1 << 20, 60])
def test_hard_negatives_equal_a_direct_search(spark, block_values):
    rows = random_rows()
    table = spark.createDataFrame([*rows, *ODD, (1006, rows[0][1], None, "x", "y"), rows[10], rows[20]], SCHEMA).repartition(5)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, block_values=block_values).collect()
    want = direct_negatives(rows, 10)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_no_anchor_and_no_rows(spark):
    few = spark.createDataFrame(random_rows(5), SCHEMA)
    assert negatives.hard_negatives(few, F.lit(False)).count() == 0
    assert negatives.hard_negatives(few.limit(1), F.lit(True)).count() == 0
    assert negatives.hard_negatives(few.limit(0), F.lit(True)).count() == 0


def test_components_of_matrices_with_small_and_missing_directions():
    draw = np.random.Generator(np.random.PCG64(3))
    for size, rank in [(1, 1), (5, 5), (8, 3), (9, 9)]:
        half = draw.normal(size=(size, rank)) * 4.0 ** -np.arange(rank)
        values, vectors = whitening.principal_components(half @ half.T)
        assert vectors.shape == (size, rank)
        assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-12)
        assert np.allclose(values, np.linalg.svd(half)[1] ** 2, rtol=1e-5)


def test_whitening_equals_a_direct_computation(spark):
    rows = [(i, [v + 3000 for v in x], *rest) for i, x, *rest in random_rows()]  # far from the origin
    got = whitening.whiten(spark.createDataFrame([*rows, *ODD], SCHEMA).repartition(4)).collect()
    ids, x, _ = whole(rows)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x - sums / n) @ vectors / np.sqrt(values)
    assert len(got) == 4 * len(rows)
    signs = {r.component: np.sign(r.whitened * want[1, r.component - 1]) for r in got if r.vec_id == 1}
    for r in got:
        k = r.component - 1
        assert r.n == n and r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum()
        assert abs(r.whitened * signs[r.component] - want[r.vec_id, k]) < 1e-8
        assert abs(r.explained - values[k] / values.sum()) < 1e-9 and r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25], 0, "x", "y") for i in range(4)], SCHEMA)
    assert whitening.whiten(same).count() == 0 and whitening.whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], 0, "x", "y") for i in range(4)], SCHEMA)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
