"""Chat formatting from an event log.

A conversation is logged as events: rows with conv_id, turn, role and text, and if the log has
them seq (order within a turn) and kind:

- ``message`` (also null) starts a message;
- ``delta`` adds streamed text to the message;
- ``edit`` replaces the text so far;
- ``regenerate`` discards the text so far; deltas that follow fill it again.

Events are dealt out by conversation, sorted by turn and seq, and folded as they stream past;
only the current message is held in memory. Equal positions are ordered by role, then text, so
a result never depends on how rows were stored. An event other than ``message`` that has none
to act on starts one. Null roles and texts are empty.

The template writes ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts a backslash
splits every control string of this and other common templates, and a backslash itself is
doubled, so that no text can forge a turn and everything can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Control strings of common chat templates.
_CONTROL = re.compile(r"\\|<(?=\||/?s>|<SYS>>|</SYS>>)|\[(?=/?INST\])")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
_BATCH = 1024

FORMATTED = "conv_id long, message long, formatted string, loss_start long, loss_end long"


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, str, str]]:
    """Fold sorted events into conversation, message number, role and text."""
    conv = place = role = text = None
    number = 0
    for batch in batches:
        for c, turn, r, kind, t in zip(*(column.to_pylist() for column in batch.columns)):
            fresh = text is None or c != conv or turn != place or kind == "message"
            if fresh:
                if text is not None:
                    yield conv, number, role, "".join(text)
                number = number + 1 if text is not None and c == conv else 0
                conv, place, role, text = c, turn, r, []
            if kind in ("edit", "regenerate"):
                text.clear()
            text.append(t)
    if text is not None:
        yield conv, number, role, "".join(text)


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per final message, in order within its conversation.

    ``formatted`` strings of a conversation, joined in the order of ``message``, are its
    training text. ``loss_start`` and ``loss_end`` bound the code points of ``formatted`` to
    learn from; they are equal where the role isn't assistant.
    """
    seq = F.col("seq") if "seq" in events.columns else F.lit(0)
    kind = F.coalesce("kind", F.lit("message")) if "kind" in events.columns else F.lit("message")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    events = events.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), kind.alias("kind"), text.alias("text"), seq.alias("seq"))
    events = events.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq", "role", "text").drop("seq")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for conv, number, role, text in _messages(batches):
            head, body = f"<|turn|>{escape(role)}<|text|>", escape(text)
            start = len(head)
            rows.append((conv, number, f"{head}{body}<|end|>", start, start + len(body) * (role == "assistant")))
            if len(rows) == _BATCH:
                yield _batch(rows, ("conv_id", "message", "formatted", "loss_start", "loss_end"))
                rows = []
        if rows:
            yield _batch(rows, ("conv_id", "message", "formatted", "loss_start", "loss_end"))

    return events.mapInArrow(render, FORMATTED)


def _batch(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    kinds = {"formatted": pa.string(), "turns_sha256": pa.string(), "loss_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(x, kinds.get(n, pa.int64())) for n, x in zip(names, zip(*rows))], list(names))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was read, one row per conversation.

    The digests run over all turns, and over the texts inside the loss spans.
    """
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, begun, rows = None, False, []
        for batch in batches:
            for c, _, formatted, start, end in zip(*(column.to_pylist() for column in batch.columns)):
                if not begun or c != conv:
                    if begun:
                        rows.append((conv, turns, all_turns.hexdigest(), learnt, loss.hexdigest(), chars))
                    conv, begun = c, True
                    turns = learnt = chars = 0
                    all_turns, loss = hashlib.sha256(), hashlib.sha256()
                for role, text in parse(formatted):
                    turns += 1
                    all_turns.update(f"{role}\n{text}\n".encode())
                part = unescape(formatted[start:end])
                learnt += len(part)
                loss.update(part.encode())
                chars += len(formatted)
            if len(rows) >= _BATCH:
                yield _batch(rows, names)
                rows = []
        if begun:
            rows.append((conv, turns, all_turns.hexdigest(), learnt, loss.hexdigest(), chars))
            yield _batch(rows, names)

    # Formatting leaves each conversation whole and in order within one partition.
    return format_conversations(events).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
