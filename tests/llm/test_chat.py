"""Chat formatting: exact round trip, one example per reply, odd rows. All chat turns here are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from millwright.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"
MARKED = ["</turn>", "<turn assistant>\n", "\\", "<\\/turn>", "<\\\\turn ", "\n", ">\n", "é𝄞", " ok ", "<", "\\n"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    """Digests straight from the turns, in order."""
    talks = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: tuple((x is not None, x) for x in r)):
        talks[conv].append((role or "", text or "", role == "assistant"))
    return {
        conv: (len(turns), sha("".join(f"{r}\n{t}\n" for r, t, _ in turns)), sum(len(t) for _, t, a in turns if a), sha("".join(t for _, t, a in turns if a)))
        for conv, turns in talks.items()
    }


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    made = lambda: "".join(pick.choice(MARKED) for _ in range(pick.randrange(12)))
    out = [(conv, turn, pick.choice(("user", "assistant", "system", made())), made()) for conv in range(60) for turn in range(pick.randrange(1, 9))]
    out += [(100, 0, None, None), (100, 1, "assistant", None), (100, None, "user", "first"), (101, 0, "user", "no reply")]
    out += [(102, 1, "assistant", "same")] * 2 + [(102, 1, "assistant", "other"), (None, 0, "user", "x"), (None, 1, "assistant", "y")]
    out += [(103, i, ("user", "assistant")[i % 2], "long " * 3000) for i in range(40)]
    return out


def test_reads_back_what_was_formatted(spark, rows):
    found = chat.read_conversations(chat.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == expected(rows)
    assert len(found) == len(expected(rows))


def test_every_reply_is_an_example_with_all_turns_before_it(spark, rows):
    formatted = chat.format_conversations(spark.createDataFrame(rows, SCHEMA))
    turns = defaultdict(list)
    for r in sorted(formatted.collect(), key=lambda r: (r.conv_id or -1, r.place)):
        turns[r.conv_id].append(r)
    examples = {(r.conv_id, r.example): r for r in chat.whole_examples(formatted).collect()}
    lengths = {r.conv_id: (r.n_examples, r.example_chars) for r in chat.read_conversations(formatted).collect()}
    for conv, own in turns.items():
        text, sizes = "", []
        for turn in own:
            text += turn.text
            if turn.loss_start is not None:
                example = examples.pop((conv, turn.example))
                assert example.text == text
                assert example.text[example.loss_start : example.loss_end] == turn.text[turn.loss_start : turn.loss_end]
                assert turn.example == len(sizes) + 1
                sizes.append(len(text))
        assert lengths[conv] == (len(sizes), sum(sizes))
    assert not examples


def test_conversations_are_read_from_expanded_examples(spark, monkeypatch):
    """Where the expansion leaves a context out, reading back finds it."""
    talk = spark.createDataFrame([(1, i, ("user", "assistant")[i % 2], f"made up {i}") for i in range(6)], SCHEMA)
    whole = chat._examples

    def without_context(batches):
        for conversation, example, text, start, end in whole(batches):
            cut = text.rfind(chat.START)
            yield conversation, example, text[cut:], start - cut, end - cut

    formatted = chat.format_conversations(talk)
    batch = pa.RecordBatch.from_pylist([r.asDict() for r in formatted.select(chat.FORMATTED).collect()])
    monkeypatch.setattr(chat, "map_arrow", lambda frame, function, schema: list(function(iter([batch]))))  # runs here, not on a worker
    assert [r["n_examples"] for r in chat.read_conversations(formatted)[0].to_pylist()] == [3]
    monkeypatch.setattr(chat, "_examples", without_context)
    with pytest.raises(ValueError, match="does not go on"):
        chat.read_conversations(formatted)


def test_marks_stand_only_around_turns(spark, rows):
    for r in chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect():
        assert r.text.count("</turn") == r.text.count("<turn") == 1


def test_ordinary_text_stays_as_it_is(spark):
    plain = "### A heading\n\\frac{1}{2} C:\\new <b>bold</b> a:\n"
    assert chat.format_conversations(spark.createDataFrame([(1, 0, "user", plain)], SCHEMA)).first().text == f"<turn user>\n{plain}</turn>\n"


def test_stored_turns_are_put_in_order(spark, rows):
    shuffled = spark.createDataFrame(sorted(chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.text), chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).schema)
    found = chat.read_conversations(chat.in_order(shuffled)).collect()
    assert {r.conv_id: r.turns_sha256 for r in found} == {conv: x[1] for conv, x in expected(rows).items()}
    with pytest.raises(Exception, match="out of order"):
        chat.read_conversations(shuffled).collect()


def test_empty_table_and_further_columns(spark):
    empty = spark.createDataFrame([], SCHEMA + ", place string")
    assert chat.read_conversations(chat.format_conversations(empty)).count() == 0
    assert chat.whole_examples(chat.format_conversations(empty)).count() == 0
    extra = spark.createDataFrame([(1, 0, "user", "a", "p", 5)], SCHEMA + ", place string, example int")
    assert chat.format_conversations(extra).first().place == 1
