"""Conversations as token-budgeted training windows with a loss mask.

Turns are written between marks; marks and other models' control strings inside
a text are broken up by a backslash, so they are text to any tokenizer, and the
original can be read back. Running token totals cut a conversation into spans
of whole turns. Every window keeps the system turn and repeats a limited tail of
the turns before it; only targets that no earlier window holds are trained on.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeflow.llm.arrays import text_column
from tradeflow.llm.staging import with_text_columns
from tradeflow.llm.tokens import tokenizer

# Marks of this template: in front of a role, between role and text, after the text.
ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
# A backslash, and the first character of strings that chat templates use as control marks.
CONTROL = r"\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"
WINDOW_FIELDS = "window int, text string, new_from int, n_tokens bigint, loss_spans array<struct<start:int,end:int>>"


def escape(text: Column) -> Column:
    """Put a backslash behind every backslash and behind the first character of every control string."""
    return F.regexp_replace(text, f"({CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


class _Conversation:
    """The open window of one conversation, and the turns that the next one may repeat."""

    def __init__(self, key: object, budget: int, history: int):
        self.key, self.budget, self.history = key, budget, history
        self.window, self.total, self.system = 0, 0, None
        # Turns as (running total before the turn, tokens, formatted turn, start of its text, is a target).
        self.turns: deque = deque()
        self.new = 0

    def room(self) -> int:
        return self.budget - (self.system[1] if self.system else 0)

    def add(self, tokens: int, piece: str, head: int, role: str) -> dict | None:
        """Take one more turn; returns the window that it closes, if any."""
        turn = (self.total, tokens, piece, head, role == "assistant")
        closed = None
        if role == "system" and self.system is None and not self.total:
            self.system = turn
            self.new += 1
        else:
            if len(self.turns) and self.new and self.total + tokens - self.turns[0][0] > self.room():
                closed = self.close()
                # Repeat the latest turns whose total the history and the new turn leave room for.
                allowed = min(self.history, self.room() - tokens)
                while self.turns and self.total - self.turns[0][0] > allowed:
                    self.turns.popleft()
            self.turns.append(turn)
            self.new += 1
        self.total += tokens
        return closed

    def close(self) -> dict:
        """The window as it stands; its turns become history."""
        first_new = len(self.turns) + bool(self.system) - self.new
        parts, spans, at, new_from, tokens = [], [], 0, 0, 0
        for place, turn in enumerate([self.system, *self.turns] if self.system else self.turns):
            _, count, piece, head, target = turn
            new_from = at if place == first_new else new_from
            if target and place >= first_new:
                spans.append({"start": at + head, "end": at + len(piece) - len(END)})
            parts.append(piece)
            at, tokens = at + len(piece), tokens + count
        out = {"window": self.window, "text": "".join(parts), "new_from": new_from, "n_tokens": tokens, "loss_spans": spans}
        self.window, self.new = self.window + 1, 0
        return out


def training_windows(
    turns: DataFrame, tokenizer_path: str, budget: int = 2048, history: int = 512,
    key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """Windows of at most ``budget`` tokens, with up to ``history`` tokens of earlier turns repeated.

    Returns ``key`` and, per window: ``window`` (from 0), ``text``, ``new_from``
    (where the turns begin that no earlier window holds), ``n_tokens``, and
    ``loss_spans`` (assistant texts to train on), in code points. An opening
    system turn stands in every window. A turn beyond the budget has a window
    with no history that is longer than the budget, so no text is lost. Null roles and texts are
    empty; turns with equal or null numbers go by role and text, nulls first;
    rows without a key form one conversation.

    A task streams its conversations in turn order and holds one window at a
    time, however long a conversation is.
    """
    plain = turns.select(
        F.col(key).alias("_key"), F.col(turn).alias("_turn"), F.coalesce(role, F.lit("")).alias("_role"), F.coalesce(text, F.lit("")).alias("_text")
    )
    head = F.concat(F.lit(ROLE), escape(F.col("_role")), F.lit(TEXT))
    pieces = plain.select("_key", "_turn", "_role", "_text", F.length(head).alias("_head"), F.concat(head, escape(F.col("_text")), F.lit(END)).alias("_piece"))

    def count(part: pa.RecordBatch):
        return [np.diff(tokenizer(tokenizer_path).encode(text_column(part.column("_piece")))[1])]

    counted = with_text_columns(pieces, "_piece", "_tokens bigint", count)
    ordered = counted.repartition("_key").sortWithinPartitions("_key", "_turn", "_role", "_text")
    schema = StructType([turns.schema[key], *StructType.fromDDL(WINDOW_FIELDS).fields])
    names = ["_key", "_tokens", "_piece", "_head", "_role"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, now, out = None, None, []
        for batch in batches:
            arrow = arrow or pa.schema([(key, batch.schema.field("_key").type), *_WINDOW_TYPES])
            for owner, tokens, piece, start, who in zip(*(batch.column(c).to_pylist() for c in names)):
                if now is None or owner != now.key:
                    if now is not None:
                        out.append({key: now.key, **now.close()})
                    now = _Conversation(owner, budget, history)
                if closed := now.add(tokens, piece, start, who):
                    out.append({key: owner, **closed})
            yield pa.RecordBatch.from_pylist(out, arrow)
            out = []
        if now is not None:
            yield pa.RecordBatch.from_pylist([{key: now.key, **now.close()}], arrow)

    return ordered.select(*names).mapInArrow(run, schema)


_WINDOW_TYPES = [
    ("window", pa.int32()), ("text", pa.string()), ("new_from", pa.int32()), ("n_tokens", pa.int64()),
    ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
]


def read_turns(windows: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text of each new turn) and ``targets`` (the texts under the loss mask), as they were before formatting."""
    new = F.expr("substring(text, new_from + 1)")
    parts = F.slice(F.split(new, r"<\|role\|>"), 2, 1_000_000_000)
    turn = lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text"),
    )
    target = lambda s: unescape(F.substring("text", s.start + 1, s.end - s.start))
    return windows.withColumn("turns", F.transform(parts, turn)).withColumn("targets", F.transform("loss_spans", target))


def conversation_digests(windows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per conversation, from its windows alone: turns, characters, and digests of all texts and of all targets."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    parts = read_turns(windows).select(key, F.struct("window", F.size("turns").alias("n"), told.alias("told"), F.array_join("targets", "").alias("loss"), F.length("text").alias("size")).alias("part"))
    whole = parts.groupBy(key).agg(F.array_sort(F.collect_list("part")).alias("p"))
    total = lambda field: F.aggregate(field, F.lit(0).cast("bigint"), lambda a, b: a + b)
    loss = F.array_join("p.loss", "")
    return whole.select(
        key, total("p.n").alias("n_turns"), F.sha2(F.array_join("p.told", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), total("p.size").alias("formatted_chars"),
    )
