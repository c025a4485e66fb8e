"""Vector codes and clusters against plain Python over all entries."""

import hashlib

import numpy as np
import pytest
from engagekit.llm import centroids, vector_codes, whole_means


def nearest(vector, entries):
    apart = [sum((int(a) - int(b)) ** 2 for a, b in zip(vector, e)) for e in entries]
    return apart.index(min(apart)), min(apart)


def means(vectors, entries, rounds):
    for _ in range(rounds):
        members = [[] for _ in entries]
        for v in vectors:
            members[nearest(v, entries)[0]].append(v)
        entries = [[sum(int(v[i]) for v in m) // len(m) for i in range(len(e))] if m else e for e, m in zip(entries, members)]
    return entries


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors of 64 components around a few centres, with ties, and rows that hold no usable vector."""
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(7, 64)) / 8
    rows = [(int(i), int(i % 3), (centres[i % 7] + draw.normal(size=64) / 40).astype(np.float32).tolist()) for i in draw.permutation(300)]
    rows += [(400, None, rows[0][2]), (401, None, rows[1][2]), (3, 5, rows[5][2]), (3, 5, rows[5][2])]
    odd = [(500, 0, None), (501, 1, [float("nan")] * 64), (502, 1, [float("inf")] + [0.0] * 63), (503, 1, [None] * 64),
           (504, 1, []), (505, 1, [1.0, 2.0, 3.0, 4.0]), (506, 1, [1e30] * 64)]
    return rows, odd


def table(spark, rows):
    return spark.createDataFrame([(i, k, v, "kept", 1) for i, k, v in rows],
                                 "vec_id bigint, label int, embedding array<float>, codes string, distance int")


@pytest.mark.parametrize("search", [vector_codes.nearest_by_average, centroids.nearest_by_tables])
@pytest.mark.parametrize("spread", [1, 3, 400, 1 << 24])
def test_searches_find_the_first_nearest_entry(search, spread):
    draw = np.random.default_rng(spread)
    points, entries = draw.integers(-spread, spread + 1, (500, 16)), draw.integers(-spread, spread + 1, (100, 16))
    entries[60:] = entries[:40]
    number, distance = search(points, entries)
    assert list(zip(number.tolist(), distance.tolist())) == [nearest(p, entries) for p in points]


def test_codes_match_plain_python(spark, vectors):
    rows, odd = vectors
    coded, books = vector_codes.compress(table(spark, rows + odd), entries=20, rounds=3)
    ints = [(i, k, np.floor(1024 * np.array(v)).astype(int).tolist()) for i, k, v in rows]
    first = [v for _, _, v in sorted(ints, key=lambda r: (r[0], r[2]))[:20]]
    want_books = [means([v[p:p + 16] for *_, v in ints], [f[p:p + 16] for f in first], 3) for p in range(0, 64, 16)]
    assert books.tolist() == want_books
    found = [[nearest(v[16 * p:16 * p + 16], want_books[p]) for p in range(4)] for *_, v in ints]
    want = [(i, k, [c for c, _ in f], sum(d for _, d in f)) for (i, k, _), f in zip(ints, found)]
    assert sorted(map(str, coded.collect())) == sorted(
        f"Row(vec_id={i}, label={k}, codes={c}, distance={d})" for i, k, c, d in want)


def test_clusters_match_plain_python(spark, vectors):
    rows, odd = vectors
    found, centres = centroids.cluster(table(spark, rows + odd + [(None, 1, rows[9][2])]), clusters=9)
    ints = [(i, np.floor(64 * np.array(v)).astype(int).tolist()) for i, _, v in rows + [(None, 1, rows[9][2])]]
    drawn = sorted((r for r in ints if r[0] is not None), key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    want = means([v for _, v in ints], [v for _, v in drawn[:9]], 3)
    assert centres.tolist() == want
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in found.collect()), key=str) == sorted(
        ((i, *nearest(v, want)) for i, v in ints), key=str)


def test_few_and_no_vectors(spark, vectors):
    rows, odd = vectors
    for chosen, n in ((rows[:3], 3), ([], 0), (odd[:5], 0)):
        assert centroids.cluster(table(spark, chosen))[0].count() == n
        coded, books = vector_codes.compress(table(spark, chosen))
        assert coded.count() == n and books.shape[:2] == (4, n) and {r.distance for r in coded.collect()} <= {0}


def test_digest_joins_decimals():
    assert whole_means.digest(np.array([[1, -2], [3, 40]])) == hashlib.sha256(b"1,-2,3,40").hexdigest()
