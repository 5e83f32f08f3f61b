"""Renders conversations as training text that reads back exactly.

A turn is written as ``<s>[INST] role``, a line break, its text, ``[/INST]``
and ``</s>``. The reader accepts these control strings nowhere else, and takes
one backslash out of each that has backslashes after its first character. What
it doesn't read back unchanged is written again with such backslashes added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>[INST] ", "[/INST]</s>"
CONTROL = re.compile(r"</?s>|\[/?INST\]")
WITH_SLASHES = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
LEARNED_ROLE = "assistant"


def escaped(text: str) -> str:
    """The text with one more backslash in every control string."""
    return WITH_SLASHES.sub(r"\1\\\2\3", text)


def unescaped(text: str) -> str:
    """The text with one backslash less in every control string that has any."""
    return WITH_SLASHES.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def parse(rendered: str) -> list[tuple[str, str, int, int]]:
    """Role, text, and the start and end of the written text, of every turn.

    Fails if anything but whole turns is found.
    """
    turns, at = [], 0
    while at < len(rendered):
        if not rendered.startswith(OPEN, at):
            raise ValueError(f"no turn begins at {at}")
        begin = rendered.find("\n", at) + 1
        control = CONTROL.search(rendered, at + len(OPEN))
        if not begin or not control or control.start() < begin or not rendered.startswith(CLOSE, control.start()):
            raise ValueError(f"the turn at {at} has no proper end")
        end = control.start()
        turns.append((unquote(rendered[at + len(OPEN) : begin - 1]), unescaped(rendered[begin:end]), begin, end))
        at = end + len(CLOSE)
    return turns


def render_turn(role: str, text: str) -> str:
    """One turn, with its role or text escaped if it would not be read back as it is."""
    for name in (role, quote(role)):
        for content in (text, escaped(text)):
            rendered = f"{OPEN}{name}\n{content}{CLOSE}"
            try:
                if [turn[:2] for turn in parse(rendered)] == [(role, text)]:
                    return rendered
            except ValueError:
                continue
    raise ValueError("a turn can't be written reversibly")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id, formatted text and loss_spans, the assistant texts' places in it.

    ``conversations`` has conv_id, turn, role and text, one row for each turn;
    other columns are ignored. Turns stand in the order of turn, null first,
    and of role and text where it ties; repeated rows are repeated turns, and
    null roles and texts are empty. Rows without conv_id form one
    conversation. Spans count code points from 0, the end excluded. An empty
    table gives none.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts, learned = [], []
            for turns in batch.column(1):
                texts.append("".join(render_turn(t["role"], t["text"]) for t in turns.as_py()))
                learned.append([{"start": a, "end": b} for role, _, a, b in parse(texts[-1]) if role == LEARNED_ROLE])
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(learned, spans)], ["conv_id", "formatted", "loss_spans"])

    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    gathered = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return gathered.mapInArrow(render, f"conv_id {kind}, formatted string, loss_spans array<struct<start: long, end: long>>")


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when they are read back.

    Takes the columns of ``format_conversations`` and returns conv_id, n_turns,
    turns_sha256 (of role and text of each turn, a line break after either),
    loss_chars and loss_sha256 (of the text under the loss spans, unescaped)
    and formatted_chars.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = parse(text)
                loss = "".join(unescaped(text[s["start"] : s["end"]]) for s in spans)
                rows.append((len(turns), "".join(f"{role}\n{said}\n" for role, said, _, _ in turns), len(loss), loss, len(text)))
            columns = zip(*rows) if rows else ([],) * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    names = ["conv_id", "n_turns", "turns", "loss_chars", "loss", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    found = formatted.mapInArrow(read, f"conv_id {kind}, n_turns long, turns string, loss_chars long, loss string, formatted_chars long")
    return found.select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), "loss_chars", F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"
    )
