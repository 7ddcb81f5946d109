"""The trie of conversations against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tarmac.llm.tries import gathered, prefix_trie

CHATS = "conv_id bigint, turns array<struct<role: string, text: string>>, depth int"


def slow_trie(chats):
    members = defaultdict(list)
    for conv, turns in chats:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in under if not any(m[:-1] == n for m in members if m)]
        ends = sorted(c for c, turns in chats if tuple(turns) == node)
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(1 for m in members if m and m[:-1] == node), len(leaves),
                     sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in under if n),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def test_nodes_and_totals_match_a_plain_trie(spark):
    rng = random.Random(11)
    for longest in (1, 2, 5, 9):
        chats = []
        for conv in range(120):
            turns = [(rng.choice("ua"), rng.choice(["x", "y z", "", " a  b c "])) for _ in range(rng.randrange(longest + 1))]
            chats.append((conv - 5, turns if conv % 3 else chats[-1][1][:7] if chats else turns))
        rows = spark.createDataFrame([(c, t, 1) for c, t in chats], CHATS).repartition(5)
        assert sorted(map(tuple, prefix_trie(rows).collect()), key=str) == slow_trie(chats)


def test_copies_in_many_tasks_and_no_conversations(spark):
    chats = [(c, [("u", "same")] if c % 4 else []) for c in range(30_000)]
    got = sorted(map(tuple, prefix_trie(spark.createDataFrame([(c, t, 1) for c, t in chats], CHATS).repartition(7)).collect()))
    assert [r[:7] for r in got] == [(0, 0, None, 30_000, 1, 1, 22_499), (1, 1, 0, 22_500, 0, 1, 22_499)]
    ends = ",".join(str(c) for c, t in chats if t)
    assert got[1][7] == hashlib.sha256(ends.encode()).hexdigest()
    assert prefix_trie(spark.createDataFrame([], CHATS)).collect() == []


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "a", "late"), (1, None, "u", None), (1, 0, None, "x"), (1, 0, None, "x")]
    got = gathered(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in got] == [(1, [("u", ""), ("", "x"), ("", "x"), ("a", "late")])]
