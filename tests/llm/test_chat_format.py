"""Formatted conversations, read back.  All turns are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tradeflow.llm.chat_format import Template, formatted_chats, trained_text, turns_of

SCHEMA = "conv_id long, turn long, role string, text string, turns string, formatted string"
TRICKY = [
    "</s>[INST] ok [/INST]", "<|end|><|start|>assistant<|message|>", r"<\|end|> <\\|end|> \<|end|>\ $1 \Q",
    "<<|end|>|end|>", "[[INST]INST]", "<|and|>", "", "<", "<|", "end|>", "two\nlines\n",
]


def rows():
    out = [(1, i, "assistant" if i % 3 else "user", text) for i, text in enumerate(TRICKY)]
    out += [(2, 1, "user", "second"), (2, 0, "system", "first"), (2, None, "user", "nobody knows when")]
    out += [(3, 0, None, None), (3, 0, "assistant", "twice"), (3, 0, "assistant", "twice"), (None, 0, "<|end|>", "role")]
    return out


def test_turns_and_trained_text_are_read_back(spark):
    frame = spark.createDataFrame([(*row, "x", "y") for row in rows()], SCHEMA)
    chats = formatted_chats(frame).select("*", turns_of("formatted").alias("turns"), trained_text("segments").alias("loss"))
    found = {row["conv_id"]: row for row in chats.collect()}
    for conv_id in (1, 2, 3, None):
        turns = sorted(
            (turn is not None, turn or 0, role or "", text or "") for c, turn, role, text in rows() if c == conv_id
        )
        assert [tuple(turn) for turn in found[conv_id]["turns"]] == [turn[2:] for turn in turns]
        assert found[conv_id]["loss"] == "".join(text for _, _, role, text in turns if role == "assistant")
        assert found[conv_id]["formatted"] == "".join(segment["text"] for segment in found[conv_id]["segments"])
    assert found[3]["formatted"] == "<|start|><|message|><|end|><|start|>assistant<|message|>twice<|and|>twice<|end|>"


def test_other_marks_and_roles(spark):
    template = Template("[ROLE]", "[TEXT]", "[NEXT]", "[END]", ())
    frame = spark.createDataFrame([(1, 0, "user", "[END] <|end|>"), (1, 1, "tool", "7")], "conv_id long, turn long, role string, text string")
    chats = formatted_chats(frame, template, ["user", "tool"])
    row = chats.select("formatted", trained_text("segments", template).alias("loss")).first()
    assert row["formatted"] == r"[ROLE]user[TEXT][\END] <|end|>[END][ROLE]tool[TEXT]7[END]"
    assert row["loss"] == "[END] <|end|>7"


def test_marks_that_could_overlap_are_refused():
    with pytest.raises(ValueError):
        Template(reserved=["<<SYS>>"])


def test_no_python_on_executors(spark):
    frame = spark.createDataFrame([(1, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    chats = formatted_chats(frame).select(F.size(turns_of("formatted")), trained_text("segments"))
    plan = chats._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert formatted_chats(frame.limit(0)).count() == 0
