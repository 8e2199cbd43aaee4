"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it
are its context, and only its reply is trained on. The formatted text of a
conversation's first turns is always the start of that of the whole, so an
example is a prefix, and each turn is formatted and stored once, under the number
of the first example that holds it. Example ``n`` is then all rows with
``example <= n``. ``whole_examples`` expands them, context and reply in one text,
and ``read_conversations`` reads these texts back. Together they grow with the
square of a conversation's length, so they pass through a task one at a time.

A turn reads ``<turn role>``, a line break, the text, ``</turn>`` and a line
break. Where a text holds ``<turn`` or ``</turn``, a backslash behind the ``<``
breaks it up; one more is put before any that stand there already, so formatted
text can be read back exactly and all other text stays as it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from millwright.llm.frames import map_arrow, slices

START, AFTER_ROLE, END = "<turn ", ">\n", "</turn>\n"
REPLY_ROLE = "assistant"

FORMATTED = ["conv_id", "place", "example", "text", "loss_start", "loss_end"]


def escape(text: Column) -> Column:
    """The text with its control strings broken up; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*/?turn)", r"<\\$1")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*/?turn)", r"<\1", text)


def _escaped_role(role: Column) -> Column:
    """A role on one line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role(text: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(text))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format every turn and assign it to the first training example that holds it.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    dropped. Returns one row per turn: ``place`` counts the conversation's turns
    from 1, ``text`` is the formatted turn, and for replies ``loss_start`` and
    ``loss_end`` bound the trained part of it in code points. Turns behind the
    last reply carry the number of an example that has no reply.

    Turns are taken in the order of ``turn`` (null first), those with equal
    numbers in the order of role and text; repeated rows are turns of their own.
    Null roles and texts are empty; rows without ``conv_id`` form one
    conversation. The rows of a conversation come out in one partition and in order.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_reply = F.coalesce(F.col("role") == REPLY_ROLE, F.lit(False))
    turns = conversations.select("conv_id", "turn", "role", "text").select(
        "conv_id",
        F.row_number().over(order).cast("long").alias("place"),
        # an example ends with its reply, so a reply still belongs to the example that it closes
        (F.count_if(is_reply).over(so_far) + F.when(is_reply, 0).otherwise(1)).alias("example"),
        is_reply.alias("is_reply"),
        F.concat(F.lit(START), _escaped_role(F.col("role")), F.lit(AFTER_ROLE)).alias("head"),
        escape(F.col("text")).alias("body"),
    )
    return turns.select(
        "conv_id",
        "place",
        "example",
        F.concat("head", "body", F.lit(END)).alias("text"),
        F.when(F.col("is_reply"), F.length("head")).cast("long").alias("loss_start"),
        F.when(F.col("is_reply"), F.length("head") + F.length("body")).cast("long").alias("loss_end"),
    )


def in_order(formatted: DataFrame) -> DataFrame:
    """Formatted turns, such as stored ones, with each conversation in one partition and in order."""
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The formatted turns of a partition; out-of-order ones are an error."""
    conversation, last = None, None
    for batch in batches:
        columns = [slices(batch.column(batch.schema.get_field_index(name))) for name in FORMATTED]
        for part in zip(*columns):
            for row in zip(*part):
                if row[1] != (last + 1 if last and row[0] == conversation else 1):
                    raise ValueError(f"turns of conversation {row[0]} are missing or out of order; see in_order")
                conversation, last = row[:2]
                yield row


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each training example as (conv_id, example, text, loss_start, loss_end), its text with all of its context.

    Turns behind a conversation's last reply come with its whole text once more, without a trained part.
    """
    rest = None
    context = ""
    for conversation, place, example, text, start, end in _rows(batches):
        if place == 1:
            if rest:
                yield rest
            context = ""
        before = len(context)
        context += text
        if start is None:
            rest = (conversation, example, context, None, None)
        else:
            rest = None
            yield conversation, example, context, before + start, before + end
    if rest:
        yield rest


def whole_examples(formatted: DataFrame) -> DataFrame:
    """Every training example written out: its whole text and the bounds of the trained reply.

    Takes the turns as ``format_conversations`` or ``in_order`` returns them.
    Holds one conversation's text at a time.
    """

    kinds = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("text", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for example in _examples(batches):
            if example[3] is not None:
                yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, example))], schema=kinds)

    return map_arrow(formatted.select(FORMATTED), expand, "conv_id long, example long, text string, loss_start long, loss_end long")


def _turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    *turns, behind = text.split(END)
    if behind or not all(turn.startswith(START) for turn in turns):
        raise ValueError("the text is not formatted")
    for turn in turns:
        role, body = turn[len(START) :].split(AFTER_ROLE, 1)
        yield _role(role), unescape(body)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Expand conversations into training examples and read them back from these: digests of all turns and of the trained text.

    Takes the turns as ``format_conversations`` or ``in_order`` returns them.
    ``turns_sha256`` covers the role, a line break, the text and a line break of
    each turn; ``loss_sha256`` covers what is trained on in each example, one after
    the other. ``example_chars`` is the length of all examples together. An example
    whose context is not the text of the one before it is an error. Holds two
    examples at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        now: dict = {}
        read = ""

        def close() -> None:
            if now:
                done.append(now | {name: now[name].hexdigest() for name in ("turns_sha256", "loss_sha256")})

        for conversation, example, text, start, end in _examples(batches):
            if not now or now["conv_id"] != conversation:
                close()
                if len(done) == 4096:
                    yield pa.RecordBatch.from_pylist(done, schema=kinds)
                    done.clear()
                now = dict.fromkeys(kinds.names, 0) | {"conv_id": conversation, "turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
                read = ""
            if not text.startswith(read):
                raise ValueError(f"example {example} of conversation {conversation} does not go on from the one before")
            for role, body in _turns(text[len(read) :]):
                now["n_turns"] += 1
                now["turns_sha256"].update(f"{role}\n{body}\n".encode())
            read = text
            now["formatted_chars"] = len(text)
            if start is not None:
                reply = unescape(text[start:end])
                now["loss_chars"] += len(reply)
                now["loss_sha256"].update(reply.encode())
                now["n_examples"] += 1
                now["example_chars"] += len(text)
        close()
        yield pa.RecordBatch.from_pylist(done, schema=kinds)

    counts = ("loss_chars", "formatted_chars", "n_examples", "example_chars")
    kinds = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]
        + [(name, pa.int64()) for name in counts[1:]]
    )
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_examples long, example_chars long"
    return map_arrow(formatted.select(FORMATTED), digest, schema)
