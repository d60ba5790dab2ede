"""The prefix trie against one built turn by turn in plain Python, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from fuelgauge.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(turns, ids=()):
    """Every figure straight from its definition."""
    talks = defaultdict(list, {i: [] for i in ids})
    for i, turn, role, text, _ in turns:
        if i is not None:
            talks[i].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {i: tuple(t[2:] for t in sorted(rows)) for i, rows in talks.items()}
    members = defaultdict(list)
    for i, talk in talks.items():
        for d in range(len(talk) + 1):
            members[talk[:d]].append(i)
    out = []
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = lambda x: sum(len(y) == len(x) + 1 and y[:len(x)] == x for y in members)
        ends = ",".join(map(str, sorted(i for i in convs if talks[i] == node)))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children(node),
                    sum(not children(x) for x in below),
                    sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("task_weight", [60, 200_000])
def test_trie_matches_plain_construction(spark, monkeypatch, task_weight):
    monkeypatch.setattr(trie, "TURNS_PER_BLOCK", 7)
    monkeypatch.setattr(trie, "IDS_PER_CHUNK", 3)
    rng = random.Random(0)
    turns = []
    for i in range(60):
        for t in range(rng.randint(1, 6)):
            turns.append((i, t, rng.choice(["user", None]), rng.choice(["", "a b", "a  b c", None]), "own column"))
    turns += [(100 + i, t, "user", f"turn {t}", "") for i in range(9) for t in range(40)]  # long equal ones
    turns += [(200 + i, 0, "user", "same", "") for i in range(12)]
    turns += [(300, None, "user", "first", ""), (300, 0, "user", "second", ""), (300, 0, "user", "second", ""), (None, 0, "user", "x", "")]
    more = spark.createDataFrame([(5,), (400,), (401,), (None,)], "conv_id long")
    got = trie.conversation_trie(spark.createDataFrame(turns, TURNS), more, task_weight=task_weight)
    assert found(got) == plain_trie(turns, (5, 400, 401))


def test_trie_of_nothing_and_of_silence(spark):
    none = spark.createDataFrame([], TURNS)
    assert trie.conversation_trie(none).count() == 0
    silent = trie.conversation_trie(none, spark.createDataFrame([(7,), (12,)], "conv_id long"))
    assert found(silent) == plain_trie([], (7, 12))


@pytest.mark.parametrize("shape", ["path", "star", "random"])
def test_component_totals_of_any_shape(shape):
    rng = random.Random(2)
    n = 3000
    parents = [-1] + [{"path": i - 1, "star": 0, "random": rng.choice([-1, rng.randrange(i)])}[shape] for i in range(1, n)]
    values = [rng.randint(0, 9) for _ in range(n)]
    below, sizes = list(values), [1] * n
    for i in range(n - 1, 0, -1):
        if parents[i] >= 0:
            below[parents[i]] += below[i]
            sizes[parents[i]] += sizes[i]
    assert trie.component_totals(parents, sizes, [values, sizes])[0] == below
