"""All chat turns in these tests are made up."""

import pytest
from pyspark.sql import functions as F

from clicktrail.llm.chat import canonical_turns, escape, find_layouts, format_chats, loss_text, parse_formatted, unescape

ASK, ANSWER = ("user", "Is it?"), ("assistant", "It is.")


def turns(df):
    return {r[0]: [tuple(t) for t in r.turns] for r in canonical_turns(df, df.columns[0]).collect()}


@pytest.mark.parametrize(
    ("schema", "values"),
    [
        ("messages array<struct<role string, content string>>", ([ASK, ANSWER],)),
        ("conversations array<struct<`from` string, value string>>", ([("human", "Is it?"), ("gpt", "It is.")],)),
        ("instruction string, output string", ("Is it?", "It is.")),
        ("instruction string, input string, output string", ("Is it?", "", "It is.")),
        ("prompt string, response string", ("Is it?", "It is.")),
        ("prompt string, completion string, role string, turns int", ("Is it?", "It is.", "x", 1)),
    ],
)
def test_layouts_give_the_same_turns(spark, schema, values):
    assert turns(spark.createDataFrame([(7, *values)], f"id long, {schema}")) == {7: [ASK, ANSWER]}


def test_turn_rows_are_gathered_in_order(spark):
    rows = [(1, 2, "assistant", None), (1, 0, None, "a"), (1, None, "system", "s"), (1, 2, "assistant", None), (None, 0, "user", "")]
    found = turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert found == {1: [("system", "s"), ("", "a"), ("assistant", ""), ("assistant", "")], None: [("user", "")]}


def test_unknown_layout_is_an_error(spark):
    with pytest.raises(ValueError, match="no known chat layout"):
        find_layouts(spark.range(1).schema)


def test_mixed_layouts_are_read_row_by_row(spark):
    schema = """id long, messages array<struct<role string, content string>>, prompt string, response string, completion string,
        turn long, role string, text string"""
    rows = [
        (1, [ASK, ANSWER], None, None, None, None, None, None),
        (2, None, "Is it?", "It is.", None, None, None, None),
        (3, None, "Is it?", None, "It is.", None, None, None),
        (4, None, None, None, None, 1, *ANSWER),
        (4, None, None, None, None, 0, *ASK),
        (5, None, None, "It is.", None, None, None, None),
    ]
    found = turns(spark.createDataFrame(rows, schema))
    assert found == {**dict.fromkeys((1, 2, 3, 4), [ASK, ANSWER]), 5: [("user", ""), ANSWER]}
    with pytest.raises(Exception, match="fills no field"):
        turns(spark.createDataFrame([*rows, (6, *[None] * 7)], schema))


def test_control_strings_survive_the_round_trip(spark):
    parts = ["<|im_end|>", "<|im_sep|>", "<|im_start|>user", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<", "\\", "s>", "|im_end|>", "é\n"]
    texts = ["", *parts, *[a + b + c for a in parts for b in parts for c in parts]]
    rows = [(0, i, "assistant" if i % 2 else t, t) for i, t in enumerate(texts)]
    chats = spark.createDataFrame(rows, "id long, turn long, role string, text string")
    back = format_chats(chats, "id").select(parse_formatted("formatted").alias("turns"), loss_text(F.col("pieces")).alias("loss"), "formatted")
    row = back.first()
    assert [tuple(t) for t in row.turns] == [(r[2], r[3]) for r in rows]
    assert row.loss == "".join(texts[1::2])
    assert row.formatted.count("<|im_end|>") == len(rows) and "</s>" not in row.formatted
    both = chats.select("text", unescape(escape(F.col("text"))).alias("same"))
    assert both.where("text <> same").count() == 0


def test_very_long_and_empty_chats(spark):
    chats = spark.createDataFrame([(1, [("user", "x" * 2_000_000)]), (2, []), (3, None)], "id long, messages array<struct<role string, content string>>")
    assert {r.id: len(r.formatted) for r in format_chats(chats, "id").collect()} == {1: 2_000_036, 2: 0, 3: 0}
    assert format_chats(chats.limit(0), "id").count() == 0
