"""Document operators against brute-force versions, with odd rows among plain ones."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from gustline.llm import decontaminate, line_dedup, near_duplicates, quality, repeated_text, sharding

SCHEMA = "doc_id long, text string, n_lines int, component_id string, score string, shard string"


def make_texts() -> list[str | None]:
    """Texts made up for the test: random words, copies, edits, shared passages, and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeéü", k=rng.randint(2, 7)))
    prose = lambda n: " ".join(word() + ("\n" if rng.random() < 0.1 else "") for _ in range(n))
    texts: list[str | None] = [prose(rng.randint(20, 200)) for _ in range(30)]
    passage = prose(60)
    for base in texts[:8]:
        words = base.split(" ")
        words[len(words) // 2] = "edited"
        texts += [base, " ".join(words), base.upper()]
    texts += [prose(30) + passage + prose(30) for _ in range(6)]
    return [*texts, None, "", "  \n ", "one two", "one two", "x" * 60, "x" * 60, "a b " * 3000, passage, "x" * 700, "-" * 400 + passage, "x" * 350 + "-" * 300]


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "clash", "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(5)


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_text_that_repeats_itself_is_cut_into_few_pieces():
    import pyarrow as pa

    from gustline.llm.words import text_runs

    batch = pa.record_batch([pa.array(["-" * 200_000, "ab" * 100_000])], ["text"])
    found = [repeated_text.anchored(run) for run in text_runs(batch, "text", repeated_text.RUN)]
    assert sum(int((f["last"] + repeated_text.LENGTH - f["start"]).sum()) for f in found) < 3 * 400_000


def test_repeated_bytes_equal_brute_force(docs, texts):
    got = {r.doc_id: r for r in repeated_text.remove_repeated_text(docs).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, string in enumerate(strings):
            if string in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(strings)
        assert bytes(got[i].kept) == bytes(c for c, g in zip(data, gone, strict=True) if not g), i
        assert sum(e - s for s, e in zip(got[i].starts, got[i].ends, strict=True)) == sum(gone)
    assert len(got) == len(texts)


def test_near_duplicate_components_equal_brute_force(docs, texts):
    for size, part in ((4, near_duplicates.PART), (5, near_duplicates.PART), (5, 300)):
        sets = [shingles(t, size) for t in texts]
        parent = list(range(len(texts)))
        for i, one in enumerate(sets):
            for j, two in enumerate(sets[:i]):
                if one and two and 100 * len(one & two) >= 80 * len(one | two):
                    low, high = sorted((parent[i], parent[j]))
                    parent = [low if p == high else p for p in parent]
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, size, part=part).collect()}
        assert got == {i: (len(sets[i]), parent[i]) for i in range(len(texts))}


def test_near_duplicates_of_a_cluster_in_many_parts(spark):
    # A chain made up for the test: each text is close to its neighbours only, and every row comes twice.
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[6 * i : 6 * i + 100])) for i in range(40)] + [(100, " ".join(words[::-1]))]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(docs, part=400).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == sorted([*((i, 0) for i in range(40)), (100, 100)] * 2)


def test_near_duplicates_meet_among_partly_similar_texts(spark):
    # Texts made up for the test: all hold passages from a common stock.
    rng = random.Random(1)
    passage = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(12))
    stock = [passage() for _ in range(10)]
    rows = [" ".join([*rng.sample(stock, 6), *(passage() for _ in range(5))]) for _ in range(400)]
    rows += [" ".join([*stock, passage()]) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, words=1).collect()}
    assert got[400] == got[401] == 400


def test_repeated_lines_go_from_later_documents(spark):
    # Lines made up for the test.
    rows = [
        (1, "a first line of some length\na second line of some length\nonly here"),
        (2, "new\na first line of some length\na second line of some length\nshort"),
        (3, "a second line of some length\nshort"),
        (4, None),
        (5, ""),
        (None, "a first line of some length"),
    ]
    # The same documents give the same texts among many others that hold a line of theirs.
    for more in (0, 150):
        others = [(10 + i, f"a first line of some length\n{i}") for i in range(more)]
        found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows + others, "doc_id long, text string"))
        got = {r.doc_id: (r.text, r.n_lines, r.removed_lines) for r in found.collect()}
        assert got[1] == (rows[0][1], 3, 0)
        assert got[2] == ("new\nshort", 4, 2)
        assert got[3][0] == "short"
        assert got[4] == (None, 0, 0) and got[5] == ("", 1, 0) and got[None][0] == rows[5][1]
        assert all(got[10 + i][0] == str(i) for i in range(more))


def test_lines_are_compared_with_every_earlier_holder(spark):
    # Lines made up for the test.
    a, b = "a line that is long enough", "another line of such a length"
    poem = "\n".join(f"verse {i}" for i in range(9))
    rows = [(1, f"{a}\n{b}"), (2, f"{b}\n{a}"), (3, f"{b}\n{a}"), (4, f"x\n{poem}"), (5, f"{poem}\ny")]
    for more in (0, 150):  # also if very many documents hold a line
        others = [(10 + i, a) for i in range(more)]
        found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows + others, "doc_id long, text string"))
        got = {r.doc_id: (r.text, r.removed_lines) for r in found.collect()}
        assert got[1][1] == 0 and got[2][1] == 1 and got[3] == ("", 2)
        assert got[4][1] == 0 and got[5] == ("y", 9)


def test_lines_of_a_long_copy_go_and_clashing_columns_stay(spark):
    # Lines made up for the test.
    text = "\n".join(f"line number {i} of a long text" for i in range(80_000))
    rows = [(1, text, "a", "b"), (2, f"{text}\nown", "c", "d"), (2, f"{text}\nown", "c", "d")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, gone string, own_id string"))
    got = sorted((r.doc_id, r.text, r.gone, r.own_id, r.removed_lines) for r in found.collect())
    assert got == [(1, text, "a", "b", 0), *[(2, "own", "c", "d", 80_000)] * 2]


def test_patience_blocks():
    assert line_dedup.common_blocks([1, 2, 3, 4], [9, 2, 3, 8, 4]) == [(1, 3), (4, 5)]
    assert line_dedup.common_blocks([1, 1], [1, 1, 1]) == [(0, 2)]
    assert line_dedup.common_blocks([1], [2]) == []
    # 5 occurs twice in both texts, but once on each side of 1.
    assert line_dedup.common_blocks([5, 2, 1, 3, 5], [5, 8, 1, 9, 5]) == [(0, 1), (2, 3), (4, 5)]


def test_benchmark_items_are_found_with_small_edits(spark, texts):
    long = [t for t in texts[:20] if len(t.split()) > 60]
    items = [(i, " ".join(t.split()[10:50])) for i, t in enumerate(long[:6])] + [(90, None), (91, "one two"), (92, ""), (93, "after"), (94, "edited before changed")]
    edited = items[0][1].split()
    edited[3] = "changed"
    rows = [(i, t) for i, t in enumerate(texts)] + [(500, "before " * 90 + " ".join(edited) + " after" * 40)]
    found = decontaminate.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    want = {(d, i) for d, t in rows for i, item in items if item and (size := min(5, len(item.split())))
            and len(shingles(item, size) & shingles(t, size)) >= 0.8 * len(shingles(item, size))}
    assert {(500, 0), (500, 93)} <= got and got == want


def test_benchmark_items_are_found_when_other_text_touches_them(spark):
    # Items and documents made up for the test.
    items = [(1, "Which river flows through Vienna? the Danube"), (2, "one two three four five"), (3, "name " * 3 + "the largest of all known moons Ganymede")]
    rows = [(10 * i + k, f"some text {before}{item}{after} and more") for i, item in items for k, (before, after) in enumerate([("", "%%%"), ("xy", ""), ("##", "next")])]
    rows.append((99, "one two three fourfive and which river flows through Vienna? the Rhine"))
    found = decontaminate.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(10 * i + k, i) for i, _ in items for k in range(3)}


def test_short_benchmark_items_are_found(spark):
    # Items and documents made up for the test.
    items = [(1, "the blue Danube"), (2, "Vienna"), (3, "river bed"), (4, "who wrote Faust? Goethe")]
    rows = [(1, "on THE blue danube we sail"), (2, "in##the blue Danube."), (3, "the Danube is blue"), (4, "viennas"), (5, "vienna"),
            (6, "a river bed"), (7, "a bed river"), (8, "Who wrote Faust? Schiller"), (9, "(who wrote Faust? Goethe)"), (10, None)]
    found = decontaminate.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 1), (5, 2), (6, 3), (9, 4)}


def test_benchmark_index_grows_with_its_items_only():
    # Items made up for the test.
    import numpy as np

    rng = random.Random(4)
    items = [" ".join(f"w{int(rng.paretovariate(0.5)) % 50_000}" for _ in range(30)) for _ in range(4_000)]
    index = decontaminate.build_index(np.arange(len(items)), items, 0.8)
    arrays = [v for v in vars(index).values() if isinstance(v, np.ndarray)]
    assert sum(a.nbytes for a in arrays) < 60 * 30 * len(items)


def test_shards_are_balanced_and_gapless(spark, docs):
    sized = docs.withColumn("size", F.length("text"))
    rows = sharding.assign_shards(sized, ["doc_id"], "size", 4).select("doc_id", "size", "shard", "slot").collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    many = spark.range(20_000).withColumn("size", F.lit(10))
    loads = [r["count"] for r in sharding.assign_shards(many, ["id"], "size", 8).groupBy("shard").count().collect()]
    assert len(loads) == 8 and max(loads) < 1.02 * min(loads)


def test_quality_on_held_out_texts(spark):
    # Good texts are prose, bad ones signs and shouting; both made up for the test.
    rng = random.Random(3)
    prose = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(60)) + "."
    junk = lambda: " ".join("".join(rng.choices("ABC#$%&", k=4)) for _ in range(60))
    rows = [(i, prose() if i % 4 else junk()) for i in range(1200)]
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 600)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    got = {r.doc_id: r.score for r in quality.score_quality(docs, model, ["doc_id"]).collect()}
    right = sum((got[i] >= quality.ACCEPTED) == (i % 4 > 0) for i in range(600, 1200))
    assert right >= 590
    assert all(0 <= s <= 1 for s in got.values()) and got[5000] == got[5001]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_text.remove_repeated_text(none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert decontaminate.benchmark_leaks(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert sharding.assign_shards(none, ["doc_id"], "doc_id", 3).count() == 0
    # Without good texts to learn from, the quality of every text is undecided.
    no_labels, labels = (spark.createDataFrame(rows, "doc_id long, quality int") for rows in ([], [(1, 1)]))
    docs = spark.createDataFrame([(1, "some text"), (2, None)], none.schema)
    assert quality.score_quality(none, quality.train_quality(none, labels)).count() == 0
    assert [r.score for r in quality.score_quality(docs, quality.train_quality(docs, no_labels)).collect()] == [0.5, 0.5]
