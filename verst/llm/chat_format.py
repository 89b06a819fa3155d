"""Chat conversations as training text, checked by reading the text back.

Grammar of the rendered text, with roles and texts free of control strings::

    text = { "<|im_start|>" role "\\n" content "<|im_end|>" "\\n" }

A small deterministic parser follows that grammar. Every turn is rendered as it
is, parsed, and compared with its source; what comes back differently is escaped
until it comes back identical. So a control string inside a turn, or text that
looks like an escape, never changes who said what, and all other text stays
untouched. Escaped content has one more backslash between ``<`` and ``|``;
an escaped role writes ``\\b``, ``\\n`` and ``\\l`` for backslash, line break and ``<``.

The result marks which characters a model learns from: the contents of one role.

Turns are grouped by conversation and stretch of ``STRETCH`` turn numbers, so an
endless conversation spreads over tasks, and a row ends after ``ROW_CHARS``
characters. Defined results: a null text is empty and a null role is the empty
role; turns without a number come last; turns with the same number are ordered
by role and text, and none is dropped; rows without a conversation id form one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that tokenizers turn into control ids.
CONTROLS = (START, END, "<|endoftext|>")
STRETCH = 1024
ROW_CHARS = 1 << 22
LEARNT_ROLE = "assistant"
#: Stands for the stretch of turns without a number.
LAST = (1 << 63) - 1

CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))
CONTENT_ESCAPE = re.compile(r"<\\(\\*)\|")
ROLE_NAMES = {"\\": "\\b", "\n": "\\n", "<": "\\l"}
ROLE_ESCAPE = {name: char for char, name in ROLE_NAMES.items()}


def escape_content(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def escape_role(role: str) -> str:
    return re.sub(r"[\\\n<]", lambda m: ROLE_NAMES[m[0]], role)


def render(role: str, content: str) -> str:
    return f"{START}{role}\n{content}{END}\n"


def parse(text: str) -> Iterator[tuple[str, str, int, int]]:
    """Role and content of each turn, unescaped, and where the content lies in the text.

    Raises ValueError where the text leaves the grammar.
    """
    at = 0
    while at < len(text):
        line = text.find("\n", at)
        first = CONTROL.search(text, at)
        if line < 0 or first is None or first.span() != (at, at + len(START)) or first[0] != START:
            raise ValueError(f"no turn starts at character {at}")
        role, end = text[first.end() : line], CONTROL.search(text, first.end())
        if end is None or end[0] != END or end.start() <= line or text[end.end() : end.end() + 1] != "\n":
            raise ValueError(f"the turn at character {at} does not end")
        yield (
            re.sub(r"\\[bnl]", lambda m: ROLE_ESCAPE[m[0]], role),
            CONTENT_ESCAPE.sub(r"<\1|", text[line + 1 : end.start()]),
            line + 1,
            end.start(),
        )
        at = end.end() + 1


def comes_back(role: str, content: str, source: tuple[str, str]) -> bool:
    try:
        return [turn[:2] for turn in parse(render(role, content))] == [source]
    except ValueError:
        return False


def format_turn(role: str, content: str) -> tuple[str, str]:
    """Role and content, escaped where they would not come back as they are."""
    source = role, content
    attempts = [source, (role, escape_content(content)), (escape_role(role), content), (escape_role(role), escape_content(content))]
    for attempt in attempts:
        if comes_back(*attempt, source):
            return attempt
    raise AssertionError("escaped turns always come back")


def format_conversations(turns: DataFrame, learnt_role: str = LEARNT_ROLE) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` to rows of conv_id, stretch, part, text and
    learnt: start and end of every content of ``learnt_role`` in the text. Ordinary
    conversations are one row; the rows of long ones follow each other by stretch and part."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        key, part, pieces, learnt, size = None, 0, [], [], 0

        def close() -> None:
            if pieces:
                rows.append((*key, part, "".join(pieces), learnt))

        def batch_of_rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], NAMES)

        held = 0
        for batch in batches:
            for conv_id, stretch, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "stretch", "role", "text"))):
                if key != (conv_id, stretch) or size >= ROW_CHARS:
                    close()
                    key, part = (conv_id, stretch), part + 1 if key == (conv_id, stretch) else 0
                    pieces, learnt, size = [], [], 0
                    if held >= ROW_CHARS:
                        yield batch_of_rows()
                        rows, held = [], 0
                shown, content = format_turn(role, text)
                piece = render(shown, content)
                if role == learnt_role:
                    start = size + len(START) + len(shown) + 1
                    learnt.append({"start": start, "end": start + len(content)})
                pieces.append(piece)
                size += len(piece)
                held += len(piece)
        close()
        if rows:
            yield batch_of_rows()

    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH).cast("long"), F.lit(LAST))
    keyed = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), stretch.alias("stretch"), "turn",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )
    ordered = keyed.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "turn", "role", "text")
    return ordered.mapInArrow(write, "conv_id long, stretch long, part long, text string, learnt array<struct<start: long, end: long>>")


NAMES = ["conv_id", "stretch", "part", "text", "learnt"]
TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: per conversation its number of turns, a
    digest of all roles and contents, and length and digest of the learnt text,
    each as they were before formatting, and the length of the formatted text."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, started = None, None, False

        def result() -> pa.RecordBatch:
            turns, learnt_chars, chars, all_turns, learnt_text = state
            values = [current, turns, all_turns.hexdigest(), learnt_chars, learnt_text.hexdigest(), chars]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for v in values],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

        for batch in batches:
            for conv_id, text, learnt in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "learnt"))):
                if not started or conv_id != current:
                    if started:
                        yield result()
                    current, started, state = conv_id, True, [0, 0, 0, hashlib.sha256(), hashlib.sha256()]
                state[2] += len(text)
                for role, content, _, _ in parse(text):
                    state[0] += 1
                    state[3].update(f"{role}\n{content}\n".encode())
                for span in learnt:
                    plain = CONTENT_ESCAPE.sub(r"<\1|", text[span["start"] : span["end"]])
                    state[1] += len(plain)
                    state[4].update(plain.encode())
        if started:
            yield result()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "part")
    return ordered.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
