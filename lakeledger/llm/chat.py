"""Conversations formatted for fine-tuning, and read back from that format."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.chat_template import ChatTemplate, unescape

TURN, TEXT, END = "### ", ": ", "</turn>"
TEMPLATE = (
    "{% for turn in turns %}" + TURN + "{{ turn.role }}" + TEXT
    + '{% if turn.role == "assistant" %}{% generation %}{{ turn.text }}{% end %}{% else %}{{ turn.text }}{% end %}'
    + END + "\n{% end %}"
)
MARKS = re.compile("|".join([r"\\.", *map(re.escape, (TURN, TEXT, END))]), re.S)


@lru_cache(maxsize=8)
def template(source: str, controls: tuple[str, ...]) -> ChatTemplate:
    """Compiled once in each Python worker."""
    return ChatTemplate(source, controls)


def format_conversations(turns: DataFrame, source: str = TEMPLATE, controls: tuple[str, ...] = (TURN, TEXT, END)) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` has conv_id, turn, role and text. Turns are taken by number (null
    first; equal numbers by role, then text); repeated rows are turns of their own;
    a null role or text is empty; rows without a conv_id form one conversation.
    ``loss_spans`` are the stretches of ``formatted``, in code points, under the
    template's generation marks. A conversation is one value of the result, so its
    turns meet in one task; many conversations share the work by their ids.
    """

    def rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [template(source, controls).render([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"]]
            yield pd.DataFrame({
                "conv_id": batch["conv_id"],
                "formatted": [text for text, _ in done],
                "loss_spans": [[{"start": a, "end": b} for a, b in spans] for _, spans in done],
            })

    empty = [F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")]
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", *empty))).alias("turns"))
    return grouped.mapInPandas(rendered, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation in the default format."""
    turns: list[tuple[str, str]] = []
    start, role = 0, None
    for mark in MARKS.finditer(formatted):
        if mark[0] == TURN:
            start, role = mark.end(), None
        elif mark[0] == TEXT and role is None:
            role, start = unescape(formatted[start : mark.start()]), mark.end()
        elif mark[0] == END:
            turns.append((role or "", unescape(formatted[start : mark.start()])))
    return turns


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Check sums of what a trainer reads back from formatted conversations.

    ``turns_sha256`` covers each turn's role and text, a line feed after both;
    ``loss_chars`` and ``loss_sha256`` cover the text under the loss spans, unescaped.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(batch["conv_id"], batch["formatted"], batch["loss_spans"], strict=True):
                turns = read_turns(text)
                learned = "".join(unescape(text[span["start"] : span["end"]]) for span in spans)
                read = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((conv_id, len(turns), sha256(read.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return conversations.mapInPandas(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
