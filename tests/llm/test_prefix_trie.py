"""The trie of conversation prefixes against one that is built in memory."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from vellum.llm.prefix_trie import prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def nodes_of(conversations):
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    for prefix in sorted(members, key=len, reverse=True):
        below = children[prefix]
        own = (len(members[prefix]) - 1) * len(WORD.findall(prefix[-1][1])) if prefix else 0
        totals[prefix] = sum(totals[c][0] for c in below) or 1, own + sum(totals[c][1] for c in below)
    for prefix, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(prefix))
        yield (min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), len(children[prefix]), *totals[prefix],
               sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("height", [2, 3, 16])
def test_nodes_match_a_trie_in_memory(spark, height):
    pick = random.Random(1)
    # Made-up turns: few different ones, so that many conversations begin alike.
    conversations = {i * 500: [("user", pick.choice(["a", "a b", ""])) for _ in range(pick.choice([0, 1, 3, 9, 20]))] for i in range(120)}
    conversations |= {i: [("user", "same"), ("assistant", "same  again")] for i in range(1, 60)}
    rows = [(i, n or None, role, text or None, "clash") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert sorted(repr(tuple(r)) for r in prefix_trie(turns, ids, height).collect()) == sorted(map(repr, nodes_of(conversations)))


def test_empty_tables_have_no_nodes(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(none, none.select("conv_id")).count() == 0
    assert prefix_trie(none, spark.range(2).select("id").withColumnRenamed("id", "conv_id")).count() == 1
