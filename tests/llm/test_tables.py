"""URL verdicts and chat lines on small tables with odd rows."""

from __future__ import annotations

import json

from ratebook.llm.chat import format_conversations
from ratebook.llm.url_filter import Rule, judge_urls

RULES = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x/")]


def test_url_verdicts(spark):
    urls = ["http://a.org/x", "https://BAD.org/x/1?q", "http://sub.bad.org/x/2", "http://notbad.org/x/1", "http://www.Spam.com/a/?utm_source=f#t",
            "http://spam.com/b", None, "no scheme", "http://", "x://h?://y", "http://spam.com/a"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("spam.com/a",), ("spam.com/a",), (None,)], "canonical_url string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, listed, RULES).collect()}
    assert rows == {
        0: ("a.org", "/x", "org/", "allow"), 1: ("bad.org", "/x/1", "bad.org/x/", "block"), 2: ("sub.bad.org", "/x/2", "bad.org/x/", "block"),
        3: ("notbad.org", "/x/1", "org/", "allow"), 4: ("www.spam.com", "/a/", None, "block"), 5: ("spam.com", "/b", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("h", "", None, "allow"),
        10: ("spam.com", "/a", None, "block")}
    assert judge_urls(pages, listed.where("false"), RULES).where("verdict = 'block'").count() == 2


def test_chat_lines(spark):
    # Made-up turns and tool calls for the test.
    rows = [
        (1, 0, "user", "hi", None, None, None), (1, 2, "assistant", None, "c1", "add", '{"b": 2, "a": 1}'),
        (1, 1, "tool", "3", "c1", None, None), (1, 3, "assistant", None, "c2", "add", '{"a": "one", "z": 0}'),
        (1, 4, "assistant", None, "c3", "add", "{broken"), (1, 5, "tool", "?", "c9", None, None),
        (1, 6, "assistant", None, "c4", "none", "{}"), (None, None, None, None, None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string")
    tools = spark.createDataFrame([("add", "a", "integer", True), ("add", "b", "integer", True)],
                                  "tool string, parameter string, type string, required boolean")
    found = format_conversations(messages, tools).where("conv_id = 1").orderBy("place").collect()
    assert [(r["call_id"], r["status"], r["errors"]) for r in found] == [
        (None, "message", []), ("c1", "call", []), ("c1", "result", []), ("c2", "invalid call", ["missing b", "type of a", "unknown z"]),
        ("c3", "invalid call", ["malformed arguments"]), ("c9", "orphan", []), ("c4", "invalid call", ["unknown tool"])]
    assert found[1]["line"] == '{"arguments":{"a":1,"b":2},"call_id":"c1","role":"assistant","tool":"add"}'
    assert json.loads(found[0]["line"]) == {"content": "hi", "role": "user"}
    assert format_conversations(messages, tools).count() == len(rows)


def test_calls_keep_malformed_arguments_and_accept_whole_numbers(spark):
    tools = spark.createDataFrame([("add", "n", "integer", True)], "tool string, parameter string, type string, required boolean")
    # Made-up calls; the first two are broken on purpose.
    given = ['{"n": 1', '{"n": 1, "n": 2}', '{"n": 1.0}', '{"n": 100000000000000000000}', '{"n": 1e3}', '{"n": 1.5}', '{"n": "1"}', None]
    calls = spark.createDataFrame([(1, i, "assistant", None, str(i), "add", a) for i, a in enumerate(given)],
                                  "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string")
    rows = {int(r["call_id"]): r for r in format_conversations(calls, tools).collect()}
    assert [i for i, r in rows.items() if r["status"] == "call"] == [2, 3, 4]
    assert [json.loads(rows[i]["line"])["arguments"] for i in (0, 1)] == given[:2]
    assert all(rows[i]["errors"] == ["malformed arguments"] for i in (0, 1))
    assert format_conversations(calls.where("false"), tools.where("false")).collect() == []
