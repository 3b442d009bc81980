"""Conversations as training texts.

A compiled template writes each conversation as one text and marks what the
assistant says. Strings that control the model may also occur inside messages;
they are escaped there by a backslash after their first character, and one more
for each backslash already there, so every output can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.templates import compile_template

# Turns of users stand between [INST] and [/INST], answers end with </s>, and
# turns of any other role are named in <role>.
TEMPLATE = """{% for turn in turns %}{% if turn.role == 'user' %}[INST] {{ turn.text | escape }} [/INST]\
{% elif turn.role == 'assistant' %}<s>{% generation %}{{ turn.text | escape }}{% endgeneration %}</s>\
{% else %}<role>{{ turn.role | escape }}</role>{{ turn.text | escape }}</role>{% endif %}{% endfor %}"""

CONTROL = re.compile(r"([<\[])(\\*)(/?(?:INST\]|s>|role>))")
TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|<s>(?P<assistant>.*?)</s>|<role>(?P<role>.*?)</role>(?P<other>.*?)</role>", re.S
)


def escape(text: str | None) -> str:
    return CONTROL.sub(r"\1\2\\\3", text or "")


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = []
    for match in TURN.finditer(formatted):
        if match["user"] is not None:
            turns.append(("user", unescape(match["user"])))
        elif match["assistant"] is not None:
            turns.append(("assistant", unescape(match["assistant"])))
        else:
            turns.append((unescape(match["role"]), unescape(match["other"])))
    return turns


def format_conversations(rows: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``starts``, ``ends`` of what the assistant says.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by
    number, then role and text, and repeated rows stay. NULL roles and texts are
    empty; NULL turn numbers come first. Rows without a ``conv_id`` form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, {"escape": escape})
        for batch in batches:
            texts, starts, ends = [], [], []
            for turns in batch.column("turns"):
                text, spans = write(turns=turns.as_py())
                texts.append(text)
                starts.append([s for s, _ in spans])
                ends.append([e for _, e in spans])
            spans_type = pa.list_(pa.int32())
            yield pa.record_batch(
                [batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(starts, spans_type), pa.array(ends, spans_type)],
                ["conv_id", "formatted", "starts", "ends"],
            )

    return grouped.mapInArrow(render, "conv_id bigint, formatted string, starts array<int>, ends array<int>")


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and learnt text, read from formatted conversations: ``n_turns``, ``turns`` and ``learnt``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, turns, learnt = [], [], []
            for text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("formatted", "starts", "ends")), strict=True):
                found = read_turns(text)
                counts.append(len(found))
                turns.append("".join(f"{role}\n{said}\n" for role, said in found))
                learnt.append("".join(unescape(text[s:e]) for s, e in zip(starts, ends, strict=True)))
            yield pa.record_batch(
                [batch.column("conv_id"), pa.array(counts, pa.int64()), pa.array(turns, pa.string()), pa.array(learnt, pa.string()), batch.column("formatted")],
                ["conv_id", "n_turns", "turns", "learnt", "formatted"],
            )

    return formatted.mapInArrow(read, "conv_id bigint, n_turns bigint, turns string, learnt string, formatted string")


def conversation_digest(rows: DataFrame) -> DataFrame:
    """Format conversations and report digests of what can be read back from the output."""
    return read_back(format_conversations(rows)).select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
