"""Tool calls and results against a version that walks through each chat."""

import random
from collections import defaultdict

from vellum.llm import jobs, tool_calls

SCHEMA = "conv_id long, turn long, role string, text string, tool_calls array<struct<call_id:string,name:string,arguments:string>>, tool_call_id string"


def linked(rows):
    """Conversation, turn and place of each call with the texts of its results, and the results without a call."""
    calls, results = defaultdict(list), []
    for conv_id, turn, _, text, made, answers in sorted(rows, key=lambda r: r[:2]):
        for place, call in enumerate(made or []):
            calls[conv_id, call["call_id"] or (turn, place)].append((turn, place, []))
        if answers is not None:
            results.append((conv_id, answers, turn, text))
    lost = []
    for conv_id, call_id, turn, text in results:
        own = calls.get((conv_id, call_id)) if call_id else None
        if own:
            ([c for c in own if c[0] <= turn] or own[:1])[-1][2].append(text)
        else:
            lost.append((conv_id, turn, text))
    return {(conv_id, turn, place, tuple(texts)) for (conv_id, _), own in calls.items() for turn, place, texts in own} | set(lost)


def found(df):
    lines = defaultdict(lambda: [False, []])
    for r in df.orderBy("conv_id", "turn", "place", "step").collect():
        if r.role == "tool" or r.place >= 0:
            line = lines[(r.conv_id, r.turn, r.place, r.call_id) if "no call" not in r.problems else (r.conv_id, r.turn, r.line)]
            line[0] |= r.step == 0
            if r.step:
                line[1].append(r.line.split('"content":"')[1].split('"')[0])
    return {(*key[:3], tuple(texts)) if called else (*key[:2], texts[0]) for key, (called, texts) in lines.items()}


def test_ids_may_be_used_again(spark):
    pick = random.Random(4)
    rows = []
    for conv_id in range(40):
        # Made-up chats with few ids, so that most are used more than once.
        for turn in range(pick.randrange(1, 14)):
            if pick.random() < 0.5:
                calls = [{"call_id": f"call_{i}" if pick.random() < 0.9 else None, "name": "f", "arguments": "{}"} for i in range(pick.randrange(1, 3))]
                rows.append((conv_id, turn, "assistant", None, calls, None))
            else:
                rows.append((conv_id, turn, "tool", f"answer {turn}", None, pick.choice(["call_0", "call_1", "call_2", ""])))
    got, want = found(tool_calls.link_tool_calls(spark.createDataFrame(rows, SCHEMA), {"f": {}})), linked(rows)
    assert sorted(map(repr, got - want)) == sorted(map(repr, want - got))
    assert tool_calls.link_tool_calls(spark.createDataFrame([], SCHEMA), {"f": {}}).count() == 0


def test_stored_chats_are_linked(spark, small):
    lines = jobs.linked_chats(spark, small)
    asked, answered = lines.where("place >= 0 and step = 0"), lines.where("step = 1")
    assert asked.count() > 0 and answered.count() > 0
    assert lines.where("array_contains(problems, 'unknown tool')").count() == 0
