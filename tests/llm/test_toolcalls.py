import json

from saleslake.llm.toolcalls import link_tool_calls

SCHEMAS = {"add": {"a": ("integer", True), "b": ("number", False)}}
SCHEMA = ("conv_id long, turn long, role string, text string, "
          "tool_calls array<struct<id string, name string, arguments string, uses array<string>>>, tool_call_id string")


def test_calls_are_linked_ordered_and_validated(spark):
    # A chat made up for this test.
    rows = [
        (1, 0, "user", "hi", None, None),
        (1, 1, "assistant", None, [("late", "add", '{"b": 1.5, "a": 2}', ["early"]), ("early", "add", '{"a":1}', None)], None),
        (1, 2, "tool", "3.5", None, "late"), (1, 3, "tool", "1", None, "early"), (1, 4, "tool", "again", None, "early"),
        (1, 5, "assistant", "x", [("bad", "add", '{"a":"1"}', []), ("none", "sub", "{}", []), ("text", "add", "{a", []),
                                  ("more", "add", '{"a":1,"c":2}', []), ("loop", "add", '{"a":1}', ["loop"]),
                                  ("open", "add", '{"a":1}', [])], None),
        *((1, 6, "tool", "r", None, i) for i in ("bad", "none", "text", "more", "loop", "lost")),
        (None, 0, None, None, None, None),
    ]
    got = link_tool_calls(spark.createDataFrame(rows, SCHEMA), SCHEMAS).collect()
    calls = {r.call_id: r for r in got if r.call_id}
    assert {i: r.error for i, r in calls.items()} == {
        "late": None, "early": None, "bad": "a is not a integer", "none": "tool is unknown", "text": "arguments are not JSON",
        "more": "an argument is unknown", "loop": "uses a missing or later call", "open": "call without a result",
        "lost": "result without a call"}
    assert calls["late"].step == calls["early"].step + 1
    assert calls["late"].json == '{"arguments":{"a":2,"b":1.5},"id":"late","name":"add","result":"3.5"}'
    assert json.loads(calls["early"].json)["result"] == "1"
    assert sorted(r.json for r in got if not r.call_id) == [
        '{"content":"hi","role":"user"}', '{"content":"x","role":"assistant"}', '{"role":"assistant"}', "{}"]


def test_calls_that_share_an_id_or_have_none(spark):
    # A chat made up for this test, which numbers its calls anew in each turn.
    def call(a, uses=None, name="0"):
        return (name, "add", f'{{"a":{a}}}', uses)
    rows = [
        (1, 1, "assistant", None, [call(1)], None), (1, 2, "tool", "one", None, "0"),
        (1, 3, "assistant", None, [call(2, ["0"]), call(9, name=None)], None), (1, 4, "tool", "two", None, "0"),
        (1, 5, "assistant", None, [call(3)], None),
        (1, 6, "assistant", None, [call(4), call(5)], None), (1, 7, "tool", "four", None, "0"), (1, 8, "tool", "five", None, "0"),
    ]
    got = [(r.turn, r.error, json.loads(r.json)) for r in link_tool_calls(spark.createDataFrame(rows, SCHEMA), SCHEMAS).collect()]
    assert sorted((j["arguments"]["a"], turn, error, j.get("result")) for turn, error, j in got if "arguments" in j) == [
        (1, 1, None, "one"), (2, 3, None, "two"), (3, 5, "call without a result", None), (4, 6, None, "four"), (5, 6, None, "five"),
        (9, 3, "call without an id", None)]


def test_no_messages(spark):
    assert link_tool_calls(spark.createDataFrame([], SCHEMA), SCHEMAS).count() == 0
