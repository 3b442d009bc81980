"""Mixing sources to target weights."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gustline.llm import mixing

SCHEMA = "doc_id long, source string, size long, block int, target string"


def brute_targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Fill the sources by weight; whoever is full passes its excess on."""
    full: dict = {}
    while True:
        left = share * sum(sizes.values()) - sum(full.values())
        weight = sum(w for s, w in weights.items() if s not in full)
        over = {s: most * sizes[s] for s in sizes if s not in full and left * weights[s] / weight > most * sizes[s]}
        if not over:
            return full | {s: left * weights[s] / weight for s in sizes if s not in full}
        full |= over


def test_words_equal_a_plain_count(spark):
    texts = [None, "", " \t ", "a", " a\nb  c\x0b", "é x y", "x" * 5000, "\x1f a", "\n\n", "a " * 3000]
    counted = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string").select("i", mixing.word_count("text").alias("n"))
    want = [sum(map(bool, "".join("\t" if c in mixing.GAPS else c for c in t or "").split("\t"))) for t in texts]
    assert [r.n for r in counted.orderBy("i").collect()] == want


@pytest.mark.parametrize("partitions", [1, 7])
def test_sources_meet_their_targets(spark, partitions):
    rng = random.Random(1)
    weights = {"a": 5, "b": 2, "c": 1, None: 5, "empty": 2}
    rows = [(i, rng.choice(("a", "a", "a", "b", "b", "b", "b", "c", None)), rng.choice((0, 1, 7, rng.randint(1, 900))), 0, "clash") for i in range(3000)]
    rows += [(5000 + i, "a", 40, 0, "clash") for i in range(2000)] + [(9000, "empty", 0, 0, "clash")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    got = mixing.mix_copies(docs, table).collect()
    assert sorted((r.doc_id, r.source or "", r.size) for r in got) == sorted((i, s or "", n) for i, s, n, *_ in rows)

    sizes: dict = defaultdict(int)
    for _, source, size, *_ in rows:
        sizes[source] += size
    targets = brute_targets(sizes, weights, 1.5, 2.0)
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert all(abs(r.target - target) < 1e-6 * max(1, target) and r.source_size == sizes[source] for r in own)
        expected = target / sizes[source] if sizes[source] else 0
        assert all(int(expected) <= r.copies <= -int(-expected // 1) and r.copies <= 2 for r in own), source
        assert abs(sum(r.copies * r.size for r in own) - target) <= max(r.size for r in own)
    assert sorted(mixing.mix_copies(docs.repartition(5), table).collect()) == sorted(got)


def test_each_seed_takes_other_documents(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], 10, 0, "") for i in range(400)], SCHEMA)
    weights = spark.createDataFrame([("a", 1), ("b", 3)], "source string, weight int")
    taken = [{r.doc_id: r.copies for r in mixing.mix_copies(docs, weights, share=0.5, seed=s).collect()} for s in (0, 1)]
    assert taken[0] != taken[1]
    assert [sum(t.values()) for t in taken] == [200, 200]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_copies(docs, docs.select("source", F.lit(1).alias("weight"))).collect() == []
