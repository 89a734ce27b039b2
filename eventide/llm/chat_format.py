"""Conversations as training examples: every reply of the assistant is one example.

An example's context is everything said before the reply, and only the reply is trained.
The context of each reply is therefore the beginning of its conversation, and every example is
written out with all of it.  So what a conversation takes grows with the square of its replies.

Turns are marked as in ChatML.  Control strings inside a text are escaped, so nobody can
end a turn by writing its end mark, and the escape can be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import ordered_scan
from eventide.session import new_run_dir

BEGIN, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

#: A control string starts with these two characters, here with any escapes between them.
_OPENING = r"<(\\*)\|"
_ESCAPED = r"<\\(\\*)\|"


def escaped(text: Column) -> Column:
    """``text`` with a backslash more in every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, _OPENING, r"<\\$1|")


def unescaped(text: str) -> str:
    """The text that :func:`escaped` was given."""
    return re.sub(_ESCAPED, r"<\1|", text)


def format_conversations(turns: DataFrame) -> DataFrame:
    """The formatted turns of all conversations (``conv_id, turn, role, text``), in order.

    * ``position``: 1 for the first turn of a conversation;
    * ``formatted``: the marked turn;
    * ``begins``: the characters of the conversation before it;
    * ``reply_begins``, ``reply_ends``: for a reply of the assistant, where its text lies in
      the conversation; else null.

    Turns are ordered by ``turn``, those without a number first and equal numbers by role.
    Null texts and roles count as empty, and repeated rows are turns of their own.  Turns
    without a ``conv_id`` form one conversation.  A conversation may be of any length.
    """
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    # The first line of a turn is its role, so a role holds no line feed.
    one_line = F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(F.lit(BEGIN), escaped(one_line), F.lit("\n"))
    marked = turns.select(
        "conv_id",
        F.col("turn").isNotNull().cast("int").alias("has_number"),
        F.coalesce("turn", F.lit(0)).alias("number"),
        role.alias("role"),
        F.xxhash64(text).alias("tie"),
        F.length(head).alias("head_chars"),
        F.concat(head, escaped(text), F.lit(f"{END}\n")).alias("formatted"),
    ).withColumn("chars", F.length("formatted"))
    placed = ordered_scan(marked, ["has_number", "number", "role", "tie"], "chars", partition_by="conv_id")
    begins = F.col("scan_sum") - F.col("chars")
    is_reply = F.col("role") == TRAINED_ROLE
    return placed.select(
        "conv_id",
        F.col("scan_count").alias("position"),
        "formatted",
        begins.alias("begins"),
        F.when(is_reply, begins + F.col("head_chars")).alias("reply_begins"),
        F.when(is_reply, F.col("scan_sum") - len(END) - 1).alias("reply_ends"),
    )


def reply_examples(formatted: DataFrame) -> DataFrame:
    """One example per reply: ``conv_id, position, context_chars, reply_begins, reply_ends``.

    An example is its conversation up to ``reply_ends``; from ``reply_begins`` on it is trained.
    """
    replies = formatted.where(F.col("reply_begins").isNotNull())
    return replies.select("conv_id", "position", F.col("begins").alias("context_chars"), "reply_begins", "reply_ends")


def _in_order(formatted: DataFrame) -> DataFrame:
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")


def _batches(rows: Iterator[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of bounded size, however long their texts are."""
    names, kinds = zip(*(column.split() for column in columns.split(", ")))
    types = [pa.string() if kind == "string" else pa.int64() for kind in kinds]

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held), types)], list(names))

    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(value) for value in row if isinstance(value, str))
        if chars > 4_000_000 or len(held) == 10_000:
            yield batch(held)
            held, chars = [], 0
    if held:
        yield batch(held)


EXAMPLES = "conv_id bigint, position bigint, context string, reply string, known_chars bigint"


def training_examples(formatted: DataFrame) -> DataFrame:
    """All examples written out: ``conv_id, position, context, reply, known_chars``.

    The context ends with the head of the reply.  Its first ``known_chars`` characters are the
    turns that the example before holds too.  Turns after the last reply have a row of their own
    with the whole conversation as context; its ``reply`` is null, as nothing in it is trained.
    A task holds the text of one conversation.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        said, known, place = "", 0, ()
        for batch in batches:
            for conv_id, position, turn, begins, *reply in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 1:
                    if len(said) > known:
                        yield *place, said, None, known
                    said, known = "", 0
                place = conv_id, position
                if reply[0] is not None:
                    first, last = (at - begins for at in reply)
                    yield *place, said + turn[:first], turn[first:last], known
                    known = len(said) + len(turn)
                said += turn
        if len(said) > known:
            yield *place, said, None, known

    return _in_order(formatted).mapInArrow(lambda batches: _batches(expand(batches), EXAMPLES), EXAMPLES)


def example_texts(formatted: DataFrame) -> DataFrame:
    """The examples with something to train: ``conv_id, position, context, reply``."""
    return training_examples(formatted).where("reply is not null").drop("known_chars")


class _Digest:
    """What one conversation says, read from its examples."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.formatted_chars, self.reply_chars = conv_id, 0, 0, 0
        self.said, self.trained = hashlib.sha256(), hashlib.sha256()

    def add(self, context: str, reply: str | None) -> None:
        turns = context if reply is None else f"{context}{reply}{END}\n"
        self.formatted_chars += len(turns)
        # Texts hold no control string, so each of these begins a turn.
        for turn in turns.split(BEGIN)[1:]:
            role, text = turn[: -len(END) - 1].split("\n", 1)
            role = unescaped(role).replace("%0A", "\n").replace("%25", "%")
            self.said.update(f"{role}\n{unescaped(text)}\n".encode())
            self.turns += 1
        trained = unescaped(reply or "")
        self.trained.update(trained.encode())
        self.reply_chars += len(trained)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.said.hexdigest(), self.reply_chars, self.trained.hexdigest(), self.formatted_chars


DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def read_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say and what is trained, as checksums.

    Texts are read back from their formatted form.  ``turns_sha256`` covers the role and the
    text of every turn, each followed by a line feed, and ``loss_sha256`` all replies.  Of each
    context only the turns that are new in it are moved, and a task streams through them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current: _Digest | None = None
        for batch in batches:
            for conv_id, _, is_first, context, reply in zip(*(column.to_pylist() for column in batch.columns)):
                if is_first:
                    if current:
                        yield current.row()
                    current = _Digest(conv_id)
                current.add(context, reply)
        if current:
            yield current.row()

    new = F.substr("context", (F.col("known_chars") + 1).cast("int"))
    parts = examples.select("conv_id", "position", F.col("known_chars") == 0, new, "reply")
    return _in_order(parts).mapInArrow(lambda batches: _batches(read(batches), DIGESTS), DIGESTS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Writes an example for every reply, and returns the checksums of what was written."""
    folder = new_run_dir(turns.sparkSession, "chat-examples")
    # Contexts repeat the turns of those before, which this codec finds at any distance in a page.
    training_examples(format_conversations(turns)).write.option("compression", "zstd").parquet(folder)
    return read_digests(turns.sparkSession.read.parquet(folder))
