"""Conversations as training text with a loss mask, and the way back.

Rows are sorted by conversation and turn and rendered as they arrive, so a task
holds a few turns at a time, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.templates import compiled

TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | line | escape }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
PART_CHARS = 1_000_000
_FORMATTED = "conv_id long, part int, text string, loss array<struct<start:int,stop:int>>"
_READ = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """No ``<|`` is left: a backslash is put in, one more if some are there already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def one_line(text: str) -> str:
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def _lines_again(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


def _arrow(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [f.split(" ", 1) for f in schema.split(", ")]
    spans = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds.get(kind, spans)) for column, (_, kind) in zip(zip(*rows), fields)], [name for name, _ in fields]
    )


def _in_batches(rows: Iterator[tuple], schema: str, size) -> Iterator[pa.RecordBatch]:
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total > PART_CHARS:
            yield _arrow(held, schema)
            held, total = [], 0
    if held:
        yield _arrow(held, schema)


def formatted(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id, part, text, loss`` from rows of ``conv_id, turn, role, text``.

    The parts of a conversation, in order, are its text; all but very long ones have
    a single part. ``loss`` lists the stretches of the part that a model should learn
    to write. Turns that share a number are ordered by role and text; null roles and
    texts are empty. A template finds a turn's text under ``text`` and ``content``. ``escape`` keeps control strings inside a text apart from real
    ones, and :func:`read_back` undoes it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compiled(template, {"escape": escape, "line": one_line, "trim": str.strip})

        def parts() -> Iterator[tuple]:
            rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
            for conversation, own in groupby(rows, lambda r: r[0]):
                part, size, pieces, loss = 0, 0, [], []
                for text, generated in render({"role": r[1], "text": r[2], "content": r[2]} for r in own):
                    if size > PART_CHARS:
                        yield conversation, part, "".join(pieces), loss
                        part, size, pieces, loss = part + 1, 0, [], []
                    if generated:
                        loss.append({"start": size, "stop": size + len(text)})
                    pieces.append(text)
                    size += len(text)
                yield conversation, part, "".join(pieces), loss

        yield from _in_batches(parts(), _FORMATTED, lambda row: len(row[2]))

    said = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long"), "turn", *said).repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(run, _FORMATTED)


def read_back(texts: DataFrame, in_order: bool = False) -> DataFrame:
    """Digests of the turns and of the learned text, read from :func:`formatted` output.

    ``turns_sha256`` covers role, line end, text and line end of every turn,
    ``loss_sha256`` all text under the loss mask, both unescaped. ``texts`` may have been stored
    meanwhile, in any order. ``in_order`` saves sorting them again; it is meant for texts
    straight from :func:`formatted`, whose tasks keep a conversation's parts in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
            for conversation, own in groupby(rows, lambda r: r[0]):
                turns, learned = hashlib.sha256(), hashlib.sha256()
                n_turns = n_learned = n_chars = 0
                rest = ""
                for _, _, text, loss in own:
                    n_chars += len(text)
                    for span in loss:
                        own_text = unescape(text[span["start"] : span["stop"]])
                        n_learned += len(own_text)
                        learned.update(own_text.encode())
                    rest, at = rest + text, 0
                    for turn in _TURN.finditer(rest):
                        turns.update(f"{_lines_again(unescape(turn[1]))}\n{unescape(turn[2])}\n".encode())
                        n_turns, at = n_turns + 1, turn.end()
                    rest = rest[at:]
                if rest:
                    raise ValueError(f"conversation {conversation} ends within a turn")
                yield conversation, n_turns, turns.hexdigest(), n_learned, learned.hexdigest(), n_chars

        yield from _in_batches(conversations(), _READ, lambda row: 200)

    parts = texts.select("conv_id", "part", "text", "loss")
    if not in_order:
        parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return parts.mapInArrow(run, _READ)
