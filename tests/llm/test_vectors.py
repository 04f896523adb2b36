import hashlib
import math

import numpy as np
import pytest

from armazem.llm import centroids, whitening

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, distance string, n string, vector string"


def table(spark, rows):
    """Vectors with columns whose names clash with those of the results."""
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x", "x", "x") for i, v in rows],
                                 SCHEMA)


@pytest.mark.parametrize("k, d, reach", [(16, 64, 30), (1, 3, 5), (7, 2, 3), (200, 2, 1000), (3, 1, 0)])
def test_outward_walk_finds_the_nearest_centroid(k, d, reach):
    rng = np.random.default_rng(k)
    c, x = rng.integers(-reach, reach + 1, (k, d)), rng.integers(-reach - 2, reach + 3, (500, d))
    label, distance, computed = centroids.SortedCentroids(c).nearest(x)
    full = np.square(x[:, None] - c).sum(2)
    assert (label == full.argmin(1)).all() and (distance == full.min(1)).all()
    if k == 200:  # in few dimensions, most centroids are never reached
        assert computed < full.size / 5


def lloyd(rows, k, rounds):
    """The same clustering in plain Python."""
    x = {i: [math.floor(64 * c) for c in v] for i, v in rows}
    first = sorted(x, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    middle = [x[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m, strict=True)), c) for c, m in enumerate(middle))

    for _ in range(rounds):
        own = {}
        for v in x.values():
            own.setdefault(nearest(v)[1], []).append(v)
        middle = [[sum(col) // len(own[c]) for col in zip(*own[c], strict=True)] if c in own else m for c, m in enumerate(middle)]
    return {i: nearest(v)[::-1] for i, v in x.items()}, [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middle]


def test_clusters_equal_plain_ones(spark):
    rng = np.random.default_rng(3)
    rows = [(i, np.float32(rng.normal(i % 3, 0.5, 4)).tolist()) for i in range(60)] + [(60 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(30)]
    odd = [(100, None), (101, []), (102, [1, 2, 3]), (103, [1, 2, 3, None]), (104, [NAN, 1, 1, 1]), (105, [1, 1, -INF, 1])]
    got = centroids.cluster(table(spark, rows + odd), dimensions=4, clusters=5).collect()
    expected, names = lloyd(rows, 5, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == expected
    assert {(r.cluster, r.centroid_sha256) for r in got} == {(c, names[c]) for c, _ in expected.values()}
    assert {r.inertia for r in got} == {sum(d for _, d in expected.values())}
    for r in got:
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)


def test_clusters_of_few_repeated_or_no_vectors(spark):
    few = centroids.cluster(table(spark, [(None, [1, 1]), (1, [0, 0]), (1, [0, 0])]), dimensions=2).collect()
    assert sorted((str(r.vec_id), r.distance) for r in few) == [("1", 0), ("1", 0), ("None", 0)]
    assert centroids.cluster(table(spark, []), dimensions=2).count() == 0
    with pytest.raises(Exception, match="beyond"):
        centroids.cluster(table(spark, [(1, [1e30])]), dimensions=1).collect()


def test_polynomial_has_the_planted_roots():
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)  # rows are perpendicular, of length 2
    matrix = turn.T @ np.diag(np.array([9, 4, 4, 0], object)) @ turn
    found = whitening.combine({p: whitening.polynomial_modulo(matrix, p).tolist() for p in whitening.primes_for(matrix)})
    assert found == [int(round(c)) for c in np.poly([36, 16, 16, 0])[::-1]]
    assert [whitening.roots_above(found, at) for at in (-1, 0, 15, 16, 35, 36)] == [4, 3, 3, 1, 1, 0]
    m, shift = whitening.root(found, 2)
    assert m < 16 << shift <= m + 1 and m.bit_length() >= whitening.ROOT_BITS
    with_zeros = np.array([[0, 0, 1], [0, 5, 0], [1, 0, 0]], object)  # the first pivot is not beside the diagonal
    assert whitening.polynomial_modulo(with_zeros, 101).tolist() == [5, 100, 96, 1]


def test_whitening_equals_eigenvectors(spark):
    rng = np.random.default_rng(5)
    x = np.float32(rng.normal(0, 1, (300, 6)) @ rng.normal(0, 1, (6, 6)) + 40)
    rows = list(enumerate(x.tolist())) + [(900, [0] * 5), (901, None), (902, [None] * 6), (903, [NAN] * 6), (904, [])]
    got = whitening.whiten(table(spark, rows), limit=4).collect()
    assert len(got) == 4 * 300 and {r.n for r in got} == {300} and got[0].identity_error < 1e-9
    y = np.floor(1024 * x.astype(float)).astype(int)
    values, axes = np.linalg.eigh(np.cov(y.T.astype(float), bias=True))
    for c in range(4):
        own = {r.vec_id: r for r in got if r.component == c + 1}
        w = np.array([own[i].whitened for i in range(300)])
        expected = (y - y.mean(0)) @ axes[:, -1 - c] / np.sqrt(values[-1 - c])
        assert np.allclose(w * np.sign(w @ expected), expected, atol=1e-8)
        assert abs(own[0].explained - values[-1 - c] / values.sum()) < 1e-9
    deviation = [sum((300 * int(a) - int(s)) ** 2 for a, s in zip(row, y.sum(0), strict=True)) for row in y]
    assert {r.vec_id: r.deviation for r in got} == dict(enumerate(deviation))


def test_whitening_of_degenerate_tables(spark):
    corners = [(i, [a, b, 0, 7]) for i, (a, b) in enumerate([(1, 0), (-1, 0), (0, 1), (0, -1)])]
    got = whitening.whiten(table(spark, corners + corners)).collect()  # one root twice, and two components without variance
    assert len(got) == 16 and {r.component for r in got} == {1, 2} and got[0].identity_error < 1e-12
    assert {r.explained for r in got} == {0.5}
    for rows in ([], [(1, [1, 2]), (None, [1, 2])], [(1, None)]):
        assert whitening.whiten(table(spark, rows)).count() == 0
    far = whitening.whiten(table(spark, [(1, [2.0**40, 1]), (2, [-(2.0**40), 2]), (3, [0, 0])])).collect()
    assert len(far) == 6 and far[0].identity_error < 1e-6 and {r.deviation for r in far if r.vec_id == 1} == {None}


def test_products_of_large_integers_are_exact():
    y = np.random.default_rng(0).integers(-(1 << 61), 1 << 61, (50, 3))
    assert (whitening.exact_products(y) == y.T.astype(object) @ y.astype(object)).all()
