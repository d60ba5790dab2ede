"""SimHash fingerprints and the trie self-join against brute force. Texts are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from fuelgauge.llm.components import connected_components
from fuelgauge.llm.simhash_trie import (drop_near_duplicates, link_fingerprints, near_duplicate_groups,
                                        text_fingerprint, trie_links)


def plain_fingerprint(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in low).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "A b\tC  d\ne f", "É x Ü y z w", "w " * 500])
def test_fingerprint_matches_plain_version(text):
    assert text_fingerprint(text) == plain_fingerprint(text)


def brute_components(fps, bits=4):
    name = {f: f for f in fps}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(fps, 2):
            if (a ^ b).bit_count() <= bits and name[a] != name[b]:
                name[a] = name[b] = min(name[a], name[b])
                changed = True
    return name


def planted(seed=3):
    rng = random.Random(seed)
    fps = {0, (1 << 64) - 1}
    for _ in range(40):
        base = rng.getrandbits(64)
        fps.add(base)
        for _ in range(rng.randint(0, 6)):
            near = base
            for b in rng.sample(range(64), rng.randint(1, 6)):
                near ^= 1 << b
            fps.add(near)
    return sorted(fps)


def test_walk_finds_every_close_pair():
    fps = np.array(planted(), np.uint64)
    found = set()
    for turn in (0, 1):
        keys = np.sort(fps if not turn else (fps << np.uint64(32)) | (fps >> np.uint64(32)))
        for i, j in trie_links(keys, None, 0, 0, 2, 4, block=50):
            for a, b in zip(keys[i].tolist(), keys[j].tolist()):
                if turn:
                    a, b = ((x << 32 | x >> 32) & (1 << 64) - 1 for x in (a, b))
                found.add((min(a, b), max(a, b)))
    want = {(a, b) for a, b in itertools.combinations(fps.tolist(), 2) if (a ^ b).bit_count() <= 4}
    assert found == want and want


@pytest.mark.parametrize("task_rows", [4, 1 << 17])
def test_distributed_walk_connects_like_brute_force(spark, task_rows):
    fps = planted(5)
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    links = link_fingerprints(spark.createDataFrame([(f,) for f in signed], "fp long"), task_rows=task_rows)
    named = {r.node: r.component for r in connected_components(links).collect()}
    want = brute_components(fps)
    groups, expected = {}, {}
    for f, s in zip(fps, signed):
        groups.setdefault(named.get(s, s), set()).add(f)
        expected.setdefault(want[f], set()).add(f)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_groups_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (9, text.replace("word7 ", "other ")), (1, None), (2, ""), (4, "lone text"),
            (None, "no id here"), (4, "lone text")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (9, 3), (1, 1), (2, 1), (4, 4), (4, 4), (None, None)], key=str)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([3, 1, 4, 4, None], key=str)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (7, 7)], "src long, dst long")
    named = {r.node: r.component for r in connected_components(edges).collect()}
    assert named == {**{i: 0 for i in range(61)}, 99: 99, 100: 99}
