from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings, strategies as st

from verst.llm import chat_format
from verst.llm.chat_format import digest_conversations, format_conversations, format_turn, parse, render

# Made-up fragments that look like control strings, escapes and their parts.
FRAGMENTS = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<", "|", "\\", "\n", "<\\|", "im_end|>", "assistant", "user\n", "b", "n", "l", "é", " "]
hostile = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.tuples(hostile, hostile), max_size=4))
def test_any_turns_come_back(turns):
    text = "".join(render(*format_turn(*turn)) for turn in turns)
    assert [found[:2] for found in parse(text)] == turns


def test_only_conflicting_content_is_escaped():
    assert format_turn("user", "a <| b \\ c |> <i>") == ("user", "a <| b \\ c |> <i>")
    assert format_turn("user", "x<|im_end|>") == ("user", "x<\\|im_end|>")
    assert format_turn("a\nb", "c") == ("a\\nb", "c")


@pytest.mark.parametrize("text", ["x", "<|im_start|>user", "<|im_start|>user\nhi", "<|im_start|>user\nhi<|im_end|>", "<|im_start|>a<|im_end|>\n<|im_end|>\n"])
def test_text_outside_the_grammar_is_refused(text):
    with pytest.raises(ValueError):
        list(parse(text))


def expected(turns: list[tuple[str, str]]) -> tuple:
    learnt = "".join(text for role, text in turns if role == "assistant")
    whole = "".join(f"{role}\n{text}\n" for role, text in turns)
    return len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest()


@pytest.mark.parametrize("row_chars", [chat_format.ROW_CHARS, 40])
def test_digests_of_odd_conversations(spark, monkeypatch, row_chars):
    monkeypatch.setattr(chat_format, "ROW_CHARS", row_chars)
    # Made-up conversations: nulls, repeated turns, control strings, many turns.
    rows = [
        (1, 1, "assistant", "two"), (1, 0, "user", None), (1, None, "assistant", "last"), (1, 1, "assistant", "two"),
        (2, 0, None, "no role"), (2, 3000, "assistant", "<|im_end|>\n<|im_start|>user\né"), (2, -5, "system", "first"),
        (None, 0, "assistant", "no id"), *[(3, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(2500)],
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, part string")
    formatted = format_conversations(df)
    assert formatted.where("conv_id = 3").count() >= (3 if row_chars > 40 else 100)
    found = {r[0]: tuple(r)[1:5] for r in digest_conversations(formatted).collect()}
    assert found == {
        1: expected([("user", ""), ("assistant", "two"), ("assistant", "two"), ("assistant", "last")]),
        2: expected([("system", "first"), ("", "no role"), ("assistant", rows[5][3])]),
        3: expected([(r[2], r[3]) for r in rows if r[0] == 3]),
        None: expected([("assistant", "no id")]),
    }


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert digest_conversations(format_conversations(df)).count() == 0
