"""Vector codes, whitened components and quality scores against plain versions on small invented rows."""

import hashlib
import random

import numpy as np
import pytest

from tallyspark.llm import code_compression, quality_classifier, whitening

WORDS = "the of and river stone light quiet garden window market autumn silver paper bridge".split()


@pytest.fixture(scope="module")
def odd_vectors():
    """Tight groups, repeated rows and null keys among vectors that cannot be used."""
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((5, 20)) / 4
    rows = [(i, (centres[i % 5] + draw.standard_normal(20) * 0.02).tolist(), i % 3 or None) for i in range(300)]
    rows += [rows[7], rows[7], (None, rows[9][1], 1), (400, [1e30] * 20, 1)]
    bad = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [0.5] * 7]
    return rows + [(500 + i, v, 2) for i, v in enumerate(bad)]


def usable(rows):
    fine = [r for r in rows if r[1] and len(r[1]) == 20 and all(x is not None and np.isfinite(x) for x in r[1])]
    return sorted(fine, key=lambda r: (r[0] is None, r[0] or 0))


def test_vector_codes_equal_those_of_measuring_every_distance(spark, odd_vectors):
    df = spark.createDataFrame(odd_vectors, "vec_id long, embedding array<double>, label int").withColumnRenamed("label", "k")
    got = code_compression.compress_vectors(df.repartition(3), label="k").collect()
    rows = usable(odd_vectors)
    largest = int((2**60 / 20) ** 0.5)
    x = np.clip(np.floor(4096 * np.array([r[1] for r in rows])), -largest, largest).astype(np.int64)
    codes, books, errors = [], [], np.zeros(len(x), np.int64)
    for part in np.array_split(x, 8, axis=1):
        entries = part[:16].copy()
        for done in range(7):
            far = ((part[:, None] - entries) ** 2).sum(axis=2)
            own = far.argmin(axis=1)
            for e in range(16 if done < 6 else 0):
                if (own == e).any():
                    entries[e] = part[own == e].sum(axis=0) // (own == e).sum()
        codes.append(own)
        books += entries.ravel().tolist()
        errors += far.min(axis=1)
    want = [(r[0], r[2], "".join(f"{c[i]:02x}" for c in codes), int(errors[i])) for i, r in enumerate(rows)]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)[:4]) for r in got)
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()}


def test_bounds_settle_most_parts_without_measuring():
    draw = np.random.default_rng(1)
    entries = draw.integers(-2000, 2000, (16, 8))
    x = entries[draw.integers(0, 16, 4000)] + draw.integers(-60, 60, (4000, 8))
    near, bounds, _ = code_compression.assign(x, entries, None, None, None, 4)
    moved = entries + draw.integers(-9, 9, entries.shape)
    steps = np.sqrt(((moved - entries) ** 2).sum(axis=1))
    near, bounds, needed = code_compression.assign(x, moved, steps, near, bounds, 2)
    far = code_compression.squared_distances(x, moved)
    assert (near[:, 0] == far.argmin(axis=1)).all() and near.shape == (4000, 3)
    assert (needed == 0).mean() > 0.9


@pytest.mark.parametrize("seed", range(6))
def test_leading_components_are_those_of_the_whole_spectrum(seed):
    draw = np.random.default_rng(seed)
    size = int(draw.integers(1, 30))
    # Repeated and zero eigenvalues in every other matrix.
    values = draw.integers(0, 4, size).astype(float) if seed % 2 else draw.exponential(1, size)
    turn = np.linalg.qr(draw.standard_normal((size, size)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    got, vectors = whitening.leading_components(matrix)
    want = np.sort(values[values > 0])[::-1][:8]
    assert np.allclose(got, want, rtol=1e-10)
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-9)
    assert np.allclose(matrix @ vectors.T, vectors.T * got, atol=1e-9)
    for shift in (-0.5, 0.5, 1.5):
        assert whitening.eigenvalues_above(matrix, shift) == (values > shift).sum()


def test_whitened_components_are_the_centred_vectors_along_eigenvectors(spark, odd_vectors):
    given = [r for r in odd_vectors if r[0] != 400]
    df = spark.createDataFrame(given, "vec_id long, embedding array<double>, n int")
    got = whitening.whiten_vectors(df.repartition(3)).collect()
    x = np.floor(1024 * np.array([r[1] for r in usable(given)])).astype(np.int64) + 100000
    n = len(x)
    centred = x - x.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ turn / np.sqrt(values))[:, ::-1][:, :8]
    far = {r[0]: int(d) for r, d in zip(usable(given), ((n * x - x.sum(axis=0)) ** 2).sum(axis=1))}
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    assert all(int(r.deviation) == far[r.vec_id] for r in got)
    for c in range(8):
        mine = np.sort([r.whitened for r in got if r.component == c + 1])
        assert min(np.abs(mine - np.sort(s * want[:, c])).max() for s in (1, -1)) < 1e-9
        assert np.allclose([r.explained for r in got if r.component == c + 1], values[-1 - c] / values.sum(), rtol=1e-9)
    assert got[0].identity_error < 1e-9


def test_vectors_without_variance_have_codes_but_no_components(spark):
    schema = "vec_id long, embedding array<float>, label int"
    same = spark.createDataFrame([(i, [0.5, -1.0], 1) for i in range(3)], schema)
    assert whitening.whiten_vectors(same).collect() == []
    assert {(r.code, r.error) for r in code_compression.compress_vectors(same).collect()} == {("00" * 8, 0)}
    empty = spark.createDataFrame([], schema)
    assert whitening.whiten_vectors(empty).collect() == code_compression.compress_vectors(empty).collect() == []


def text(seed: int, good: bool) -> str:
    r = random.Random(seed)
    words = [r.choice(WORDS) for _ in range(r.randrange(20, 120))]
    return " ".join(words) if good else " | ".join(w.upper() for w in words[:9]) + " buy" * 40


def test_quality_scores_tell_held_out_texts_apart(spark):
    rows = [(i, text(i, i % 3 > 0), "x") for i in range(600)]
    odd = [(1000 + i, t, None) for i, t in enumerate([None, "", " \n ", "é" * 70000, "\0", "a" * 200000, text(1, True)])]
    docs = spark.createDataFrame(rows + odd + rows[:2], "doc_id long, text string, score string")
    labels = [(i, int(i % 3 > 0)) for i in range(400)] + [(1, 1), (None, 1), (5, None), (9999, 0)]
    model = quality_classifier.train_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    got = quality_classifier.score_quality(docs, model).collect()
    assert len(got) == len(rows) + len(odd) + 2 and all(0 <= r.score <= 1 for r in got)
    right = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in got if 400 <= r.doc_id < 600]
    assert sum(right) >= 0.97 * len(right)
    assert len({r.score for r in got if r.doc_id in (1000, 1001, 1002)}) == 1


def test_quality_without_labels_or_texts_is_undecided(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_classifier.train_quality(docs, labels)
    assert [r.score for r in quality_classifier.score_quality(docs, model).collect()] == [0.5]
    empty = quality_classifier.train_quality(docs.limit(0), labels)
    assert quality_classifier.score_quality(docs.limit(0), empty).collect() == []


def test_word_vectors_do_not_depend_on_how_texts_are_split(spark):
    docs = spark.createDataFrame([(t,) for t in (text(i, i % 2 == 0) for i in range(40))], "text string")
    one, many = (quality_classifier.context_vectors(docs.repartition(n)) for n in (1, 7))
    assert np.array_equal(one, many) and one.any()
