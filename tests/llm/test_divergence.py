"""Source divergence against a plain count of every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from gustline.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, share string"


def brute(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    uses, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", folded)
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
        groups[lang].add(source)
    found = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counts, kept=kept):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 1000000000 * (counts[t] + 2) // (size + 2 * len(kept)) for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        whole = shares(sum((uses[lang, s] for s in sources), Counter()))
        by_source = {s: shares(uses[lang, s]) for s in sources}
        for source in sources:
            own = by_source[source]
            pairs = [(-sum(apart(p, by_source[o][t]) for t, p in own.items()), o.encode(), o) for o in sources if o != source]
            terms = [(-apart(p, whole[t]), t.encode(), t) for t, p in own.items() if uses[lang, source][t] and p > whole[t]]
            found |= {(lang, source, "pair", item, -v, i) for i, (v, _, item) in enumerate(sorted(pairs), 1)}
            found |= {(lang, source, "term", item, -v, i) for i, (v, _, item) in enumerate(sorted(terms)[:top], 1)}
    return found


def test_equals_plain_counts(spark, monkeypatch):
    # Texts made up for the test.
    rng = random.Random(3)
    words = [c + v for c in "bcdfgklmnprstvzBCé" for v in ("a", "o", "ü", "x𐍈", "ae")]
    text = lambda: " ".join(rng.choice(words[: rng.choice((5, 40, 90))]) + rng.choice(("", ".", "1", "_")) for _ in range(rng.randint(0, 80)))
    rows = [(i, text(), rng.choice(("en", "de", None, "")), rng.choice(("a", "a", "b", "c", "é", None)), "clash", "clash") for i in range(300)]
    rows += [(900, None, "fr", "a", "x", "x"), (901, "", "fr", "b", "x", "x"), (902, "only here", "it", "a", "x", "x"), (903, "ba " * 5000, "en", "rare", "x", "x")]
    monkeypatch.setattr(divergence, "PART_ROWS", 100)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = divergence.source_divergence(docs, min_docs=4, top=3).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == brute(rows, 4, 3)


def test_many_terms_fill_several_bitmaps(spark):
    rows = [(i, " ".join("w" + "".join(chr(97 + int(d)) for d in str(k)) for k in range(i % 7, 3000, i % 5 + 1)), "en", f"s{i % 4}", "", "") for i in range(12)]
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), min_docs=2)
    assert {tuple(r) for r in got.collect()} == brute(rows, 2, 10)


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(divergence, "SLICE", 7)
    text = "Über-all  WORDS1stay whole, x" * 3
    assert [t for part in divergence.text_slices(text.encode()) for t in map(bytes.decode, part)] == re.findall(r"[a-zÜb]+", text.replace("WORDS", "words"))


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
