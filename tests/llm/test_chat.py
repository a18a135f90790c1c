"""Linked tool calls in a chat made up for the test."""

import json

from wafscope.llm.chat import canonical_json, format_chats, schema_faults

SCHEMA = {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": ["integer", "null"], "enum": [1, 2, None]}}}


def call(ident, **arguments):
    return {"id": ident, "name": "find", "arguments": arguments}


def test_links_orders_and_checks_calls(spark):
    calls = [call("b", q={"$result": "a"}), call("a", q="x", n=2.0), call("x", q={"$result": "y"}), call("y", q={"$result": "x"})]
    result = lambda ident, content: json.dumps({"tool_call_id": ident, "content": content})
    rows = [
        ("k", 0, "user", 'Say "hi"'), ("k", 1, "assistant", json.dumps({"tool_calls": calls, "content": "wait"})),
        ("k", 2, "tool", result("a", {"z": 1, "b": [1.0]})), ("k", 3, "tool", result("a", "late")), ("k", 4, "tool", result("lost", 5)),
        ("k", 5, "assistant", "{broken"), ("k", 5, "assistant", "{broken"), (None, None, None, None),
        (None, 1, "assistant", json.dumps({"tool_calls": [call("a", q="x"), call(None), {"id": "q", "name": "other"}]})),
    ]
    found = format_chats(spark.createDataFrame([(*r, 1) for r in rows], "conv_id string, turn int, role string, text string, level int"), {"find": SCHEMA}).collect()
    assert all(canonical_json(json.loads(r["json"])) == r["json"] for r in found)
    by_call = {(r["conv_id"], r["call_id"], r["kind"]): r for r in found if r["call_id"]}
    first, second = by_call["k", "a", "call"], by_call["k", "b", "call"]
    assert json.loads(first["json"])["result"] == {"z": 1, "b": [1]} and first["faults"] == [] and first["level"] < second["level"]
    assert second["faults"] == ["$.q: not of type string", "no result"]
    assert by_call["k", "x", "call"]["faults"][-1] == "circular use"
    assert by_call[None, "a", "call"]["faults"] == ["no result"]
    assert by_call[None, "q", "call"]["faults"] == ["unknown tool", "no result"]
    assert by_call["k", "lost", "result"]["faults"] == by_call["k", "a", "result"]["faults"] == ["no call"]
    texts = [json.loads(r["json"]) for r in found if r["kind"] == "text"]
    assert sorted(t["content"] for t in texts) == ["", 'Say "hi"', "wait", "{broken"] and len(found) == 13


def test_call_waits_for_a_later_turn(spark):
    turn = lambda n, *calls: ("k", n, "assistant", json.dumps({"tool_calls": calls}))
    rows = [turn(1, call("c", q="x", r={"$result": "b"}, s={"$result": "a"})), turn(4, call("b", q="x")), turn(2, call("a", q="x", r=[{"$result": "b"}]))]
    found = format_chats(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"), {"find": SCHEMA}).collect()
    assert [r["call_id"] for r in sorted(found, key=lambda r: (r["turn"], r["level"], r["part"]))] == ["b", "a", "c"]


def test_schema_faults_and_empty_table(spark):
    assert schema_faults({"q": "x", "n": None}, SCHEMA) == [] and schema_faults([], SCHEMA) == ["$: not of type object"]
    assert schema_faults({"n": True}, SCHEMA) == ["$.q: missing", "$.n: not of type integer or null"]
    assert format_chats(spark.createDataFrame([], "conv_id string, turn int, role string, text string"), {}).count() == 0


def strict(text):
    """Read JSON as the standard has it, without NaN and infinities."""
    def refuse(name):
        raise AssertionError(name)

    return json.loads(text, parse_constant=refuse)


def test_odd_json_is_kept_as_valid_json(spark):
    half = '{"tool_call_id": "a\\ud83d", "content": "cut \\ud83d"}'
    odd = [
        '{"tool_call_id": "n", "content": NaN}', '{"tool_call_id": "n", "content": 1e999}',
        '{"tool_call_id": "d", "content": ' + "[" * 3000 + "]" * 3000 + "}", '{"tool_call_id": "d", "content": ' + "[" * 500 + "]" * 500 + "}",
    ]
    rows = [("k", i, "tool", text) for i, text in enumerate([half, *odd])]
    rows.append(("k", 9, "assistant", json.dumps({"tool_calls": [{"id": "e", "name": "find", "arguments": "[" * 9000}, {"id": "f", "name": "find", "arguments": "-Infinity"}]})))
    found = format_chats(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"), {"find": SCHEMA}).collect()
    contents = {r["turn"]: strict(r["json"]).get("content") for r in found if r["kind"] != "call"}
    assert contents == {0: "cut \ufffd", **{i: text for i, text in enumerate(odd, 1)}}
    assert all(r["faults"] == ["$: not of type object", "no result"] for r in found if r["kind"] == "call")
