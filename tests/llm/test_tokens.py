"""Pieces, token files, neighbours and chat templates."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from gustline.llm import chat, neighbours, pieces, token_counts
from gustline.llm.suffix_array import suffix_array
from gustline.llm.templates import TemplateError, compile_template

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer files")
def test_pieces_equal_the_models_own_and_decode(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    # Texts made up for the test.
    texts = ["Hello  world\n a", "  x", "a\tb é𐍈 ﬁ Ａ", "", " ", None, "\n\n x \n", "ab" * 200, "</s><s> [INST] <0x0A>", "the the cat"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    table = pieces.piece_table(spark, MODEL)
    for dictionary in (0, 1000):
        for row in pieces.decode_ids(pieces.encode_texts(docs, table, dictionary), table).collect():
            assert row.ids == (None if row.text is None else model.encode(row.text))
            assert row.decoded == row.text
        assert all(row.decodes for row in pieces.encode_texts(docs, table, dictionary, verify=True).collect())


def test_long_words_are_merged_like_short_ones():
    # Pieces and words made up for the test.
    rng = random.Random(1)
    made = {"a", "b", "c", *("".join(rng.choices("abc", k=rng.randint(2, 6))) for _ in range(400))}
    words = pieces.Words({}, [(i, piece, -float(rng.randint(1, 200)), "text") for i, piece in enumerate(sorted(made))])
    for _ in range(500):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 60)))
        assert words.heaped(word) == words.scanned(word)
    assert "".join(words.heaped("abcab" * 20_000)) == "abcab" * 20_000


def test_token_counts_across_blocks(spark, scratch):
    lengths = {"a.bin": [3, 0, 0, 25, 1], "b.bin": [0], "c.bin": [40], "d.bin": []}
    for name, counts in lengths.items():
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(b"".join(np.array([7] * n + [9], "<u2").tobytes() for n in counts))
    with open(os.path.join(scratch, "e.bin"), "wb") as file:  # its last document has no end id
        file.write(np.array([7, 9, 7, 7], "<u2").tobytes())
    for block in (4, 10, 1 << 20):
        got: dict[str, list] = {}
        for row in token_counts.token_counts(spark, scratch, 9, block).orderBy("file", "document").collect():
            got.setdefault(os.path.basename(row.file), []).append((row.document, row.n_tokens))
        want = {n: list(enumerate(c)) for n, c in lengths.items() if c} | {"e.bin": [(0, 1), (1, 2)]}
        assert got == want, block


def test_token_files_are_read_in_ranges(spark, scratch):
    # Token ids made up for the test; many hold a byte of the end id, so its bytes also lie across tokens.
    rng = np.random.default_rng(2)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20001")
    try:
        for end in (50256, 0, 0x0100):
            low, high = end % 256, end // 256
            folder = os.path.join(scratch, str(end))
            os.mkdir(folder)
            want = {}
            for name in ("a", "b"):
                tokens = rng.choice([end, low * 256 + high, low * 257, high * 257, low * 256 + 7, 7 * 256 + high, 1799], 30_000).astype("<u2")
                if name == "b":  # begins like marked UTF-8
                    tokens[:2] = 0xBBEF, 0x07BF
                tokens.tofile(os.path.join(folder, name))
                at = np.flatnonzero(np.append(tokens, end) == end)
                counts = np.diff(at, prepend=-1) - 1
                want[name] = list(enumerate((counts if tokens[-1] != end else counts[:-1]).tolist()))
            got: dict[str, list] = {}
            found = token_counts.token_counts(spark, folder, end, 1000)
            for row in found.orderBy("file", "document").collect():
                got.setdefault(os.path.basename(row.file), []).append((row.document, row.n_tokens))
            assert got == want, end
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 16))
    vectors[10] = vectors[20] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 900, 50):
        score = unit @ unit[query]
        score[query] = -2
        best = set(np.argsort(-score, kind="stable")[:5].tolist())
        hits += len(best & {r.vec_id for r in found if r.query_id == query})
    assert len(found) == 90 and hits >= 81
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0][:2] == [10, 20]


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(1)
    for size in [1, 2, *rng.integers(3, 200, 60)]:
        text = rng.integers(97, 97 + rng.integers(1, 4), size).astype(np.uint8)
        assert suffix_array(text).tolist() == sorted(range(size), key=lambda i, b=text.tobytes(): b[i:])


def test_template_language():
    source = "{% for m in ms %}{% if m.role == 'user' and not loop.first %}U{% elif loop.last %}L{% else %}{{ 'a' + 'b' }}{% endif %}{% generation %}{{ m['text'] | upper }}{% endgeneration %}{% endfor %}"
    text, spans = compile_template(source)(ms=[{"role": "user", "text": "x"}, {"role": "user", "text": "yz"}, {"role": "a", "text": None}])
    assert text == "abXUYZLNONE" and [text[s:e] for s, e in spans] == ["X", "YZ", "NONE"]
    assert compile_template("{{ x.__class__ }}{# note #}")(x="s") == ("", [])
    for bad in ("{% if x %}", "{{ x | run }}", "{% import os %}", "{{ x() }}", "{{ }}"):
        with pytest.raises(TemplateError):
            compile_template(bad)


def test_conversations_read_back(spark):
    # Made-up turns that quote the template's own marks.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "[\\INST] <s> <\\\\/s>"), (1, 2, "to<role>ol", None), (1, None, None, "first"), (2, 0, "assistant", "")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in formatted.collect()}
    assert chat.read_turns(got[1].formatted) == [("", "first"), ("user", turns[0][3]), ("assistant", turns[1][3]), ("to<role>ol", "")]
    assert chat.unescape(got[1].formatted[got[1].starts[0] : got[1].ends[0]]) == turns[1][3]
    assert got[2].starts == got[2].ends
