from __future__ import annotations

import json

import pytest

from claimcheck.llm.chat import (canonical_turns, conversation_records, format_records, format_turns, read_back,
                                 read_turns, unescape)

# turns made up for the test
TURNS = [("user", "</s>[INST] ok [/INST]"), ("assistant", "a\\I \\ [SYS]</s></"), ("", "é\n"), ("[ROLE]x", ""), ("assistant", "")]


def test_turns_come_back():
    whole, spans = format_turns(TURNS)
    assert read_turns(whole) == TURNS
    assert [unescape(whole[a:b]) for a, b in spans] == [t for r, t in TURNS if r == "assistant"]


@pytest.mark.parametrize("record", [
    {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]},
    {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]},
    {"prompt": "hi", "completion": "yes"}, {"output": "yes", "instruction": "hi"},
    {"instruction": "hi", "input": None, "output": "yes"}])
def test_layouts_lead_to_the_same_turns(record):
    mark, turns = canonical_turns(json.dumps(record))
    assert mark and turns == [("user", "hi"), ("assistant", "yes")]


def test_tables(spark):
    rows = [(1, 1, "assistant", "b", 0), (1, 0, "user", "a", 0), (1, 0, "user", "a", 0), (2, None, None, None, 0),
            (None, 0, "user", "x" * 100000, 0)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, layout int")
    found = {r.conv_id: r for r in read_back(format_records(conversation_records(turns))).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[2].n_turns, found[None].n_turns) == (3, 1, 1, 1)
    odd = spark.createDataFrame([(None, 1), ("{", 2), ('{"other": 1}', 3)], "record string, formatted int")
    assert [r.formatted for r in format_records(odd).collect()] == [None] * 3
    assert conversation_records(turns.limit(0)).count() == 0


def test_further_fields_and_odd_records():
    turns = [{"role": "user", "content": "hi", "name": None}, {"role": "assistant", "content": "yes"}]
    assert canonical_turns(json.dumps({"id": 7, "meta": {"tags": ["a"]}, "messages": turns}))[1] == [
        ("user", "hi"), ("assistant", "yes")]
    for odd in ({"messages[].role": 1, "messages[].content": 2}, {"messages": [*turns, "text"]}, {"prompt": "a", "answer": "b"}, []):
        mark, found = canonical_turns(json.dumps(odd))
        assert mark and found is None
    assert canonical_turns('{"messages":' + "[" * 100_000 + "]" * 100_000 + "}") == (None, None)
