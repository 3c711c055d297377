"""Format conversations as chat training texts of a bounded token budget.

The running sum of the turns' tokens decides where a window ends: always
between turns. Each later window starts with the system turn again and with
as many of the last turns as a history budget allows. Only new assistant
turns are targets of the loss, so each is learned once.

A turn reads ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``.
Inside texts and roles a backslash is put after the ``<`` of every ``<|``
(and one more where there are some already), so that marks cannot be forged
and reading takes exactly one backslash away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from vulnlake.llm.scratch import Scratch
from vulnlake.llm.tokens import ID_BYTES, word_tokens
from vulnlake.workers import ship_package

START, END = "<|im_start|>", "<|im_end|>\n"
TARGET, SYSTEM = "assistant", "system"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def written(role: str, text: str) -> tuple[str, str]:
    """A turn as it is formatted: up to its text, and the text."""
    return f"{START}{escape_role(role)}\n", escape(text)


@dataclass
class Turn:
    """A turn as it is formatted, with the tokens of all of it."""

    role: str
    head: str
    body: str
    tokens: int


@dataclass
class Windows:
    """The windows of one conversation, built turn by turn. It holds no more
    than the window at hand and the history."""

    conversation: object
    budget: int
    history: int
    system: Turn | None = None
    repeated: list[Turn] = field(default_factory=list)
    fresh: list[Turn] = field(default_factory=list)
    number: int = 0

    def add(self, turn: Turn) -> Iterator[dict]:
        if self.fresh and sum(t.tokens for t in self.repeated + self.fresh) + turn.tokens > self.budget:
            yield self.close()
            head = [self.system] if self.system else []
            room = min(self.history, self.budget - turn.tokens - sum(t.tokens for t in head))
            recent: list[Turn] = []
            for past in reversed([t for t in self.repeated + self.fresh if t is not self.system]):
                room -= past.tokens
                if room < 0:
                    break
                recent.insert(0, past)
            self.repeated, self.fresh = head + recent, []
        if not self.number and not self.fresh and turn.role == SYSTEM:
            self.system = turn
        self.fresh.append(turn)

    def close(self) -> dict:
        text, spans = [], []
        size = fresh_from = 0
        for i, turn in enumerate(self.repeated + self.fresh):
            if i == len(self.repeated):
                fresh_from = size
            head, body = turn.head, turn.body
            if i >= len(self.repeated) and turn.role == TARGET:
                spans += [size + len(head), size + len(head) + len(body)]
            text += [head, body, END]
            size += len(head) + len(body) + len(END)
        self.number += 1
        return {"conv_id": self.conversation, "window": self.number - 1, "text": "".join(text), "fresh_from": fresh_from,
                "loss_spans": spans}


def _batched(rows: Iterator[dict], schema: pa.Schema, limit: int = 500) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == limit:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(turns: DataFrame, tokenizer: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Training texts of ``turns`` (conv_id, turn, role, text): conv_id, window,
    text, fresh_from (where its new turns begin) and loss_spans (start and end
    of each target in turn). Offsets count code points.

    Null texts and roles are empty. Turns without a number come first, turns
    of equal number in the order of role and text. A turn that alone exceeds
    the budget has a window to itself and is not cut. Turns without conv_id
    are one conversation. An empty table gives no rows.
    """
    ship_package(turns.sparkSession)
    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, schema = word_tokens(tokenizer), None

        def rows(batch: pa.RecordBatch, state: list[Windows]) -> Iterator[dict]:
            roles, texts = ([value or "" for value in batch[name].to_pylist()] for name in ("role", "text"))
            parts = list(map(written, roles, texts))
            encoded = memo.encode([head + body + END for head, body in parts])
            for conversation, role, part, ids in zip(batch["conv_id"].to_pylist(), roles, parts, encoded):
                if not state or state[0].conversation != conversation:
                    if state:
                        yield state[0].close()
                    state[:] = [Windows(conversation, budget, history)]
                yield from state[0].add(Turn(role, *part, len(ids) // ID_BYTES))

        state: list[Windows] = []
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("conv_id"), ("window", pa.int64()), ("text", pa.string()),
                                          ("fresh_from", pa.int64()), ("loss_spans", pa.list_(pa.int64()))])
            yield from _batched(rows(batch, state), schema)
        if state:
            yield pa.RecordBatch.from_pylist([state[0].close()], schema)

    return ordered.mapInArrow(build, f"conv_id {kind}, window long, text string, fresh_from long, loss_spans array<long>")


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    at = 0
    while at < len(text):
        line = text.index("\n", at)
        end = text.index(END, line)
        yield unescape_role(text[at + len(START):line]), unescape(text[line + 1:end])
        at = end + len(END)


def read_back(windows: DataFrame) -> DataFrame:
    """What formatted conversations hold, per conv_id: n_turns, a digest of all
    turns in order, the length and digest of the text under the loss, and the
    length of the formatted text."""
    kind = windows.schema["conv_id"].dataType.simpleString()
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(row: dict) -> dict:
            return row | {name: row[name].hexdigest() for name in ("turns_sha256", "loss_sha256")}

        def rows(batch: pa.RecordBatch, state: list[dict]) -> Iterator[dict]:
            for window in batch.to_pylist():
                if not state or state[0]["conv_id"] != window["conv_id"]:
                    if state:
                        yield result(state[0])
                    state[:] = [{"conv_id": window["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                                 "loss_sha256": hashlib.sha256(), "formatted_chars": 0}]
                found, text, spans = state[0], window["text"], window["loss_spans"]
                for role, said in read_turns(text[window["fresh_from"]:]):
                    found["n_turns"] += 1
                    found["turns_sha256"].update(f"{role}\n{said}\n".encode())
                for start, end in zip(spans[::2], spans[1::2]):
                    target = unescape(text[start:end])
                    found["loss_chars"] += len(target)
                    found["loss_sha256"].update(target.encode())
                found["formatted_chars"] += len(text)

        state: list[dict] = []
        schema = None
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("conv_id"), *((name, pa.string() if "sha" in name else pa.int64())
                                          for name in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"))])
            yield from _batched(rows(batch, state), schema)
        if state:
            yield pa.RecordBatch.from_pylist([result(state[0])], schema)

    return ordered.mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")


def formatted_report(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Format all conversations, store the texts and read them back."""
    scratch = Scratch(turns.sparkSession, "chat")
    return read_back(scratch.keep(format_conversations(turns, tokenizer), "windows"))
