"""Format conversations as training windows with a loss mask.

Each message is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>``. Control strings inside texts are escaped by one backslash after
``<``, which reading back removes, so no text can forge a message.

A conversation longer than the token budget becomes several windows. Running
sums of the messages' tokens choose where they end; no message is ever cut. Every
window opens with the conversation's system message, then repeats the latest
messages up to ``history`` tokens, then goes on with new ones. Loss is masked to
the texts of new assistant messages, so each is learned exactly once. A message
that is too long for the budget gets a window of its own.

Messages are ordered by turn, then by role and text; repeated rows are messages
of their own. Null roles and texts count as empty. Rows of a null conversation
form one conversation. Tasks stream through their conversations in order and
hold one window at a time, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUDGET = 1024
HISTORY = 256

_TOKEN = re.compile(r"\w+|[^\w\s]")
_MESSAGE = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
WINDOWS = ("conv_id {id}, window long, text string, repeated int, loss_starts array<int>, "
           "loss_ends array<int>, tokens long")


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def role_line(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(line))


class _Conversation:
    """Collects messages and hands out each window as soon as it is full."""

    def __init__(self, conv_id, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: list[tuple] = []
        self.kept: list[tuple] = []
        self.new: list[tuple] = []
        self.windows = 0

    def add(self, role: str, text: str) -> dict | None:
        message = (role, text, len(_TOKEN.findall(text)) + 3)
        if role == "system" and not (self.system or self.new or self.windows):
            self.system = [message]
            self.new = [message]
            return None
        full = None
        if self.new and self._tokens(self.kept + self.new) + message[2] > self.budget:
            full = self.close()
            while self.kept and self._tokens(self.system + self.kept) + message[2] > self.budget:
                self.kept.pop(0)
            self.kept = self.system + self.kept
        self.new.append(message)
        return full

    @staticmethod
    def _tokens(messages: list[tuple]) -> int:
        return sum(m[2] for m in messages)

    def close(self) -> dict:
        parts, starts, ends, at = [], [], [], 0
        for i, (role, text, _) in enumerate(self.kept + self.new):
            head, body = f"<|im_start|>{role_line(role)}\n", escaped(text)
            if role == "assistant" and i >= len(self.kept):
                starts.append(at + len(head))
                ends.append(at + len(head) + len(body))
            parts.append(f"{head}{body}<|im_end|>\n")
            at += len(parts[-1])
        row = {"conv_id": self.conv_id, "window": self.windows, "text": "".join(parts), "repeated": len(self.kept),
               "loss_starts": starts, "loss_ends": ends, "tokens": self._tokens(self.kept + self.new)}
        self.windows += 1
        # The longest run of latest messages whose tokens stay within the history.
        latest, total = [], 0
        first = len(self.system) if self.kept or self.new[:1] == self.system else 0
        for message in reversed((self.kept + self.new)[first:]):
            total += message[2]
            if total > self.history:
                break
            latest.insert(0, message)
        self.kept, self.new = latest, []
        return row


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def _batched(rows: Iterator[dict], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_pylist(waiting, schema)


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of all conversations in ``turns`` (``conv_id, turn, role, text``).

    ``repeated`` counts the messages at a window's start that earlier windows
    hold too; ``loss_starts`` and ``loss_ends`` are character positions.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        talk = None
        for conv_id, role, text in _rows(batches):
            if talk is None or talk.conv_id != conv_id:
                if talk:
                    yield talk.close()
                talk = _Conversation(conv_id, budget, history)
            if full := talk.add(role, text):
                yield full
        if talk:
            yield talk.close()

    kind = turns.schema["conv_id"].dataType
    arrow = pa.schema([("conv_id", pa.int64() if kind.simpleString() == "bigint" else pa.string()),
                       ("window", pa.int64()), ("text", pa.string()), ("repeated", pa.int32()),
                       ("loss_starts", pa.list_(pa.int32())), ("loss_ends", pa.list_(pa.int32())),
                       ("tokens", pa.int64())])
    conv_id = F.col("conv_id") if kind.simpleString() == "bigint" else F.col("conv_id").cast("string")
    ordered = (turns.select(conv_id.alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(
        lambda batches: _batched(windows(batches), arrow),
        WINDOWS.format(id="long" if kind.simpleString() == "bigint" else "string"))


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of the conversations that formatted windows hold.

    Texts are taken from the formatted text alone: every message once, and
    everything under the loss mask.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        row = None
        for conv_id, text, repeated, starts, ends in _rows(batches):
            if row is None or row["conv_id"] != conv_id:
                if row:
                    yield closed(row)
                row = {"conv_id": conv_id, "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                       "loss_sha256": hashlib.sha256(), "formatted_chars": 0, "windows": 0}
            row["formatted_chars"] += len(text)
            row["windows"] += 1
            for i, message in enumerate(_MESSAGE.finditer(text)):
                if i >= repeated:
                    row["n_turns"] += 1
                    row["turns_sha256"].update(f"{role_of(message[1])}\n{unescaped(message[2])}\n".encode())
            for start, end in zip(starts, ends):
                learned = unescaped(text[start:end])
                row["loss_chars"] += len(learned)
                row["loss_sha256"].update(learned.encode())
        if row:
            yield closed(row)

    def closed(row: dict) -> dict:
        return row | {k: row[k].hexdigest() for k in ("turns_sha256", "loss_sha256")}

    kind = windows.schema["conv_id"].dataType.simpleString()
    arrow = pa.schema([("conv_id", pa.int64() if kind == "bigint" else pa.string()), ("n_turns", pa.int64()),
                       ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                       ("formatted_chars", pa.int64()), ("windows", pa.int64())])
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.select("conv_id", "text", "repeated", "loss_starts", "loss_ends").mapInArrow(
        lambda batches: _batched(digests(batches), arrow),
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, windows long")
