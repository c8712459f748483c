"""Chat formatting: exact round trips over conversations made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from meterflow.llm import chat

TRICKY = [
    "\\### Assistant: </turn> ok", "####", "#", "##", "</turn>\n", "<</turn></turn", "\\", "\\\\n", "a: b", "", None,
    "### user: x</turn>\n### assistant: y</turn>\n", "𝔘nicode ✓ #\\##", "line\r\n\nline", "x" * 300_000 + "###",
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_rows_by_turn_read_back(spark):
    rows = []
    for i in range(len(TRICKY)):
        for turn in range(4):
            role = ["system", "user", "assistant", "assistant"][turn]
            rows.append((i, 3 - turn, role, TRICKY[(i + turn) % len(TRICKY)], 7, "x"))
    rows += [(90, None, None, "no order", 0, ""), (90, 0, "odd: role ###", "t", 0, ""), (90, 0, "odd: role ###", "t", 0, "")]
    rows += [(None, 0, "assistant", "no key", 0, ""), (91, 0, "user:", " : ", 0, "")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int, messages string")
    got = {r.conv_id: r for r in chat.format_report(chat.format_conversations(chat.canonical_turns(frame))).collect()}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or 0))
        learned = "".join(r[3] or "" for r in mine if r[2] == "assistant")
        r = got[key]
        assert r.n_turns == len(mine)
        assert r.turns_sha256 == digest("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in mine))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))
    empty = chat.format_conversations(chat.canonical_turns(frame.limit(0)))
    assert chat.format_report(empty).count() == 0


def test_control_strings_stand_only_where_the_template_puts_them(spark):
    frame = spark.createDataFrame([(1, i, "user", t) for i, t in enumerate(TRICKY)], "conv_id long, turn int, role string, text string")
    text = chat.format_conversations(chat.canonical_turns(frame)).first().formatted
    assert text.count("</turn>") == text.count("###") == len(TRICKY)


@pytest.mark.parametrize(
    "schema, row, turns",
    [
        ("messages array<struct<role:string,content:string>>", ([("user", "a"), ("assistant", None)],), [("user", "a"), ("assistant", "")]),
        ("conversations array<struct<`from`:string,value:string>>", ([("human", "a"), ("gpt", "b")],), [("user", "a"), ("assistant", "b")]),
        ("instruction string, input string, output string", ("a", "b", "c"), [("user", "a\n\nb"), ("assistant", "c")]),
        ("instruction string, input string, output string", ("a", "", "c"), [("user", "a"), ("assistant", "c")]),
        ("instruction string, output string", ("a", "c"), [("user", "a"), ("assistant", "c")]),
        ("prompt string, response string, text string", ("a", "c", "z"), [("user", "a"), ("assistant", "c")]),
        ("question string, answer string", (None, "c"), [("user", ""), ("assistant", "c")]),
        ("messages array<struct<role:string,content:string>>", (None,), []),
    ],
)
def test_layouts(spark, schema, row, turns):
    frame = spark.createDataFrame([(5, *row)], f"conv_id long, {schema}")
    assert [tuple(t) for t in chat.canonical_turns(frame).first().turns] == turns


def test_unknown_layout_is_an_error(spark):
    with pytest.raises(ValueError, match="no known layout"):
        chat.canonical_turns(spark.createDataFrame([(1, "x")], "conv_id long, body string"))
