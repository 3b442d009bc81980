"""Vector codes against a plain version without a trie."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from gustline.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def brute(rows: list[tuple], parts: int, entries: int, rounds: int) -> list[tuple]:
    good = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    size = len(good[0][1]) // parts
    whole = [[math.floor(1024 * x) for x in r[1]] for r in good]
    cuts = [[tuple(w[p * size : (p + 1) * size]) for p in range(parts)] for w in whole]
    books = [[c[p] for c in cuts[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda p, part: min((away(part, e), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        held: dict = {}
        for c in cuts:
            for p in range(parts):
                held.setdefault((p, nearest(p, c[p])[1]), []).append(c[p])
        for (p, i), own in held.items():
            books[p][i] = tuple(sum(x) // len(own) for x in zip(*own, strict=True))
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = [[nearest(p, c[p]) for p in range(parts)] for c in cuts]
    errors = [sum(d for d, _ in f) for f in found]
    labels: dict = {}
    for r, e in zip(good, errors, strict=True):
        labels[r[2]] = labels.get(r[2], 0) + e
    return [(r[0], "".join(f"{i:02x}" for _, i in f), e, labels[r[2]], digest, r[2]) for r, f, e in zip(good, found, errors, strict=True)]


@pytest.fixture(scope="module")
def rows():
    # Vectors made up for the test: many begin alike, some are copies, some unusable.
    rng = random.Random(4)
    values = [-0.5, -0.001, 0.0, 0.25, 0.2505]
    vectors = [[rng.choice(values) if rng.random() < 0.7 else rng.uniform(-1, 1) for _ in range(8)] for _ in range(300)]
    vectors += vectors[:20] + [[float("nan")] * 8, [0.1] * 7 + [None], [float("inf")] + [0.0] * 7, None, [0.0] * 8, [900.0] * 8]
    exact = [None if v is None else [x if x is None else math.floor(x * 2**20) / 2**20 if math.isfinite(x) else x for x in v] for v in vectors]
    return [(i * 3 % 1009, v, rng.choice((1, 2, None)), "clash", "clash") for i, v in enumerate(exact)]


@pytest.mark.parametrize(("parts", "entries", "leaves"), [(4, 16, 1024), (2, 256, 7)])
def test_equals_a_plain_version(spark, rows, monkeypatch, parts, entries, leaves):
    monkeypatch.setattr(vector_codes, "LEAVES", leaves)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in vector_codes.compress_vectors(table, parts, entries, 3).collect())
    assert got == sorted(brute(rows, parts, entries, 3))


def test_odd_tables(spark, rows):
    assert vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    unusable = [r for r in rows if r[1] is None]
    assert vector_codes.compress_vectors(spark.createDataFrame(unusable, SCHEMA)).collect() == []
    mixed = [(1, [0.1, 0.2, 0.3], 1, "", ""), (2, [0.1, 0.2, 0.3], 1, "", ""), (3, [1.0], 1, "", ""), (4, [1e30, 0.0, 0.0], 1, "", ""), (4, [1e30, 0.0, 0.0], 1, "", "")]
    got = sorted(tuple(r)[:4] for r in vector_codes.compress_vectors(spark.createDataFrame(mixed, SCHEMA)).collect())
    assert got == [(1, "00000000", 0, 0), (2, "00000000", 0, 0), (4, "02020200", 0, 0), (4, "02020200", 0, 0)]
