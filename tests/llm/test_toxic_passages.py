"""The passage scan against all stretches tried one by one, and toxicity on held-out documents made up for the tests."""

from __future__ import annotations

import random

import pytest

from fuelgauge.llm.toxic_passages import COST, MEMORY, fit_toxicity, passages, score_toxicity

# Invented insults and plain words.
BAD, PLAIN = ["grobnok", "vashtil", "murkface"], [a + b for a in "ba de fi go lu mo".split() for b in "ran tel sim pod".split()]
DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, toxic int"


class FixedOdds(dict):
    def __missing__(self, word):
        return float(word[1:]) - COST


def best_stretches(scores):
    """All maximal scoring stretches by their definition: the best one first, then what is left on both sides of it."""
    best = max(((sum(scores[i:j]), i - j, -i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)),
               default=(0, 0, 0, 0))
    if best[0] <= 0:
        return []
    i, j = -best[2], best[3]
    return [*best_stretches(scores[:i]), (i, j, best[0]), *((a + j, b + j, s) for a, b, s in best_stretches(scores[j:]))]


def test_scan_finds_the_maximal_stretches():
    rng = random.Random(0)
    for _ in range(300):
        # Binary fractions, so that sums are exact; no word comes twice.
        odds = [rng.randint(-24, 24) / 8 + 2 ** -20 * k for k in range(rng.randint(0, 14))]
        words = [f"w{x + COST!r}" for x in odds]
        got = passages(words, FixedOdds())
        want = best_stretches([float(w[1:]) - COST for w in words])
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
        assert [s for *_, s in got] == pytest.approx([s for *_, s in want])


def test_repeated_words_count_once_nearby():
    odds = FixedOdds()
    assert passages(["w3"] * 5, odds) == [(0, 1, pytest.approx(3 - COST))]
    assert len(passages(["w3", *[f"w-{i}" for i in range(1, MEMORY + 2)], "w3"], odds)) == 2


def made_up_corpus(n=600):
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(n):
        words = [rng.choice(PLAIN) + rng.choice(["", "s", "ed"]) for _ in range(rng.randint(5, 200))]
        toxic = int(i % 5 == 0)
        for _ in range(rng.randint(2, 4) * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(BAD) + rng.choice(["", "en", "ly", "st"]))
        docs.append((i, " ".join(words), "own column"))
        labels.append((i, toxic))
    return docs, labels


def test_held_out_documents_are_told_apart(spark):
    docs, labels = made_up_corpus()
    odd = [(1000, None, ""), (1001, "", ""), (1002, " \n", ""), (1003, "batel " * 300_000, ""),
           (1004, "batel ranpod " * 50_000 + "grobnoks murkfaces vashtils", ""), (None, "murkface vashtilen", ""), (3, docs[3][1], "")]
    df = spark.createDataFrame(docs + odd, DOCS)
    known = spark.createDataFrame([x for x in labels if x[0] % 3] + [(1, None), (None, 1), (5000, 1)], LABELS)
    model = fit_toxicity(df, known)
    rows = score_toxicity(df, model, with_passages=True).collect()
    assert len(rows) == len(docs) + len(odd) and all(0 <= r.score <= 1 for r in rows)
    held = [(r.score >= 0.5, bool(dict(labels)[r.doc_id])) for r in rows if r.doc_id is not None and r.doc_id < 1000 and r.doc_id % 3 == 0]
    assert sum(a == b for a, b in held) >= 0.98 * len(held)
    by_id = {r.doc_id: r for r in rows}
    assert all(by_id[i].score < 0.2 and not by_id[i].passages for i in (1000, 1001, 1002, 1003))
    assert by_id[1004].score > 0.5 and "murkfaces" in " ".join(by_id[1004].passages) and by_id[None].score > 0.5


def test_without_toxic_or_any_labels_nothing_is_toxic(spark):
    df = spark.createDataFrame([(1, "some text", ""), (2, "more text", "")], DOCS)
    for known in ([], [(1, 0), (2, 0)], [(7, 1)]):
        model = fit_toxicity(df, spark.createDataFrame(known, LABELS))
        assert all(r.score < 0.01 for r in score_toxicity(df, model).collect())
    assert score_toxicity(df.limit(0), model).count() == 0
