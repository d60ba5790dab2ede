"""Tool-call linking against plain Python on random chats. All calls and results are made up for the tests."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fuelgauge.llm.tool_calls import canonical_numbers, link_tool_calls

MESSAGES = ("conv_id long, turn long, text string, tool_calls array<struct<id:string,name:string,arguments:string,after:array<string>>>, "
            "tool_call_id string")
SCHEMAS = {"add": {"properties": {"a": {"type": "integer"}}, "required": ["a"]}}


def plain_links(messages):
    """Rows without their positions: (conv, call id, call turn, result turn, depth, faults, record)."""
    out = []
    talks = defaultdict(lambda: (defaultdict(list), defaultdict(list)))
    for conv, turn, text, calls, answers in messages:
        for nth, (i, name, arguments, after) in enumerate(calls or ()):
            talks[conv][0][i].append((turn, nth, name, arguments, after or []))
        if answers is not None:
            talks[conv][1][answers].append((turn, text))
    for conv, (calls, results) in talks.items():
        firsts = {i: min(found) for i, found in calls.items() if i is not None}

        def time(i, above=()):
            """(latest place among the call and what it needs, calls from there to this one); None if it never comes."""
            if i in above:
                return None
            before = [time(x, (*above, i)) for x in firsts[i][4] if x in firsts]
            return None if None in before else max([(firsts[i][:2], 0), *((due, n + 1) for due, n in before)])

        def row(i, call, result, faults):
            d = (time(i) or (None, None))[1] if i in firsts else None
            record = {"id": i, "result": result and result[1]}
            if call:
                try:
                    record["arguments"] = json.loads(call[3])
                except json.JSONDecodeError:
                    record["arguments"] = call[3]
                record["name"] = call[2]
                faults = faults + ["circle"] * (i is not None and d is None)
                a = record["arguments"]
                faults += (["json"] if not isinstance(a, dict) else ["tool"] if call[2] != "add" else ["missing a"] if "a" not in a
                           else [] if a["a"] == int(a["a"]) else ["type a"])
            text = json.dumps({k: v for k, v in record.items() if v is not None}, sort_keys=True, separators=(",", ":"))
            out.append((conv, i, call and call[0], result and result[0], d, faults, text))

        for i in {*calls, *results}:
            ours, theirs = sorted(calls[i]), sorted(results[i])
            if i is None:
                for call in ours:
                    row(None, call, None, ["no id"])
                continue
            row(i, ours[0] if ours else None, theirs[0] if theirs else None,
                ["no call"] * (not ours) + ["no result"] * (not theirs))
            for call in ours[1:]:
                row(i, call, None, ["repeated id"])
            for result in theirs[1:]:
                row(i, None, result, ["repeated result"])
    return out


def test_links_match_plain_python(spark):
    rng = random.Random(4)
    arguments = ['{"a":1}', '{"b":[1,{"d":2,"c":"x"}]}', '{"a":2.5}', "no json", '{"a":7,"b":"say \\\\ \\"1e2\\""}']
    messages = []
    for conv in range(40):
        ids = [f"c{k}" for k in range(rng.randint(1, 7))]
        for turn in range(rng.randint(1, 12)):
            if rng.random() < 0.5:
                calls = [(rng.choice([*ids, None]), rng.choice(["add", "add", "other"]), rng.choice(arguments),
                          rng.choice([None, [], rng.sample([*ids, "gone"], rng.randint(1, min(2, len(ids))))]))
                         for _ in range(rng.randint(1, 3))]
                messages.append((conv, turn, None, calls, None))
            else:
                messages.append((conv, turn, f"answer {turn}", None, rng.choice(ids)))
            if rng.random() < 0.1:
                messages.append(messages[-1])  # a repeated row
    got = link_tool_calls(spark.createDataFrame(messages, MESSAGES), SCHEMAS).collect()
    plain = lambda r: (r.conv_id, r.call_id, r.call_turn, r.result_turn, r.depth, r.faults,
                       json.dumps(json.loads(r.record), sort_keys=True, separators=(",", ":")))
    assert sorted(map(plain, got), key=str) == sorted(plain_links(messages), key=str)
    for conv in range(40):
        rows = sorted((r for r in got if r.conv_id == conv), key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        at = {r.call_id: r.position for r in rows if r.call_turn is not None and "repeated id" not in r.faults}
        needs = defaultdict(list)
        for _, turn, _, calls, _ in sorted((m for m in messages if m[0] == conv), key=lambda m: m[1]):
            for i, _, _, after in calls or ():
                needs.setdefault(i, after or [])
        stuck = {r.call_id for r in rows if "circle" in r.faults}
        assert all(at[x] < at[i] for i in at if i is not None and i not in stuck for x in needs[i] if x in at)
        assert all(at[x] < at[i] for x in at if x not in stuck for i in stuck)


@pytest.mark.parametrize("text, wanted", [
    ('{"a":100.0,"b":1e2,"c":100}', '{"a":100,"b":100,"c":100}'), ('[1.50,-0,-0.0,0.1,-2E-1]', '[1.5,0,0,0.1,-0.2]'),
    ('{"1e2 \\\\":"1.0 \\" 2.0","x":3.0}', '{"1e2 \\\\":"1.0 \\" 2.0","x":3}'), ('[12345678901234567890]', '[12345678901234567890]'),
    ("not 1.0 json", "not 1 json"), (None, None), ("", "")])
def test_numbers_have_one_form(spark, text, wanted):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(canonical_numbers(F.col("t"))).first()[0] == wanted
