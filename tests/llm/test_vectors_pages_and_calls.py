"""Vector search and dedup, text quality, page texts and tool calls. All inputs are made up for the tests."""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelgauge.llm.block_labeller import BlockLabeller, block_inputs, fit_labeller, extract_main_text, leaf_blocks
from fuelgauge.llm.kdtree_search import top_inner_products, with_codes
from fuelgauge.llm.neighbour_quality import fit_quality, keep_good_texts, score_quality
from fuelgauge.llm.quantised_pairs import Tile, close_pairs, near_duplicate_vectors
from fuelgauge.llm.tool_calls import link_tool_calls

ODD_VECTORS = [(900, None, 1), (901, [float("nan")] * 6, 1), (902, [0.0] * 6, 1), (903, [1.0, None] * 3, 1),
               (904, [float("inf")] * 6, 1), (905, [], 1), (906, [0.5] * 6, None)]


def clustered(seed=0, n=140):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, 6))
    rows = [(i, (centres[i % 20] + rng.normal(size=6) * rng.choice([0, 0.02, 0.1, 1])).astype(np.float32).tolist(), i % 3)
            for i in range(n)]
    return rows + [(n, rows[0][1], 0), (n + 1, [2 * x for x in rows[0][1]], 0)]


VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("shard_rows", [20, 8192])
def test_top_inner_products_match_brute_force(spark, shard_rows):
    rows = clustered()
    df = spark.createDataFrame(rows + ODD_VECTORS + [rows[3]], VECTORS)
    got = sorted(map(tuple, top_inner_products(with_codes(df), F.col("vec_id") % 10 == 0, shard_rows=shard_rows, block_rows=9,
                                               leaf_rows=4).collect()))
    codes = {i: [math.floor(x * 256) for x in v] for i, v, _ in rows + ODD_VECTORS[2:3] + ODD_VECTORS[6:]}
    want = []
    for q in (i for i in codes if i % 10 == 0):
        scored = sorted((-sum(a * b for a, b in zip(codes[q], c)), i) for i, c in codes.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    assert got == sorted(want)


def test_top_inner_products_of_few_rows(spark):
    df = with_codes(spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 1), (None, [1.0], 1)], VECTORS))
    assert [tuple(r) for r in top_inner_products(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 65536)]
    assert top_inner_products(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("tile_rows", [7, 2048])
def test_near_duplicate_vectors_match_brute_force(spark, tile_rows):
    rows = clustered(1)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in
           near_duplicate_vectors(spark.createDataFrame(rows + ODD_VECTORS, VECTORS), tile_rows=tile_rows).collect()}
    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v, _ in rows}
    label = {i: x for i, _, x in rows}
    near = {i: {j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.98} for i in unit}
    name = {i: i for i in unit}
    for _ in unit:
        name = {i: min([name[i], *(name[j] for j in near[i])]) for i in unit}
    want = {i: (len(near[i]), name[i], name[i] == i) for i in unit} | {i: (0, i, True) for i, *_ in ODD_VECTORS}
    assert got == want and max(n for n, *_ in want.values()) > 3


def test_vectors_that_share_an_id_keep_their_own_links(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, [2.0, 0.01], 1), (3, [3.0, 0.02], 1), (4, [0.01, 2.0], 1), (5, [1.0, 0.0], 2)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [
        (1, 1, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 1, 1), (5, 0, 5)]


def test_quantised_bound_loses_no_pair():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 64))
    x = np.concatenate([base, base + rng.normal(size=base.shape) * rng.uniform(0, 0.3, (60, 1))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    tile = Tile(x)
    found = {(a, b) for i, j in close_pairs(tile, tile, 0.98, block=32) for a, b in zip(i.tolist(), j.tolist())}
    assert found == set(zip(*(a.tolist() for a in np.nonzero(unit @ unit.T >= 0.98))))


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9)))
    prose = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(rng.randint(1, 9))) + "."
    junk = [lambda: "BUY NOW!! " * rng.randint(5, 30), lambda: (word() + " ") * 40, lambda: " | ".join(word() for _ in range(40))]
    rows = [(i, prose() if i % 2 else junk[i % 3](), i % 2) for i in range(600)]
    odd = [(1000, None, None), (1001, "", None), (1002, " \n", None), (None, prose(), None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows + odd], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 300] + [(5, None), (None, 1), (99999, 1)],
                                   "doc_id long, quality int")
    vote = fit_quality(docs, labels)
    got = {r.doc_id: r.score for r in score_quality(docs, vote).collect()}
    assert len(got) == 604 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.7) == y for i, _, y in rows[300:]) >= 0.98 * 300
    assert got[1000] == got[1001] == got[1002] == pytest.approx(0.5, abs=0.05)
    kept = keep_good_texts(docs, vote)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in got.items() if s >= 0.7}
    nothing = fit_quality(docs.limit(0), labels.limit(0))
    assert {r.score for r in score_quality(docs, nothing).collect()} == {0.5}
    assert keep_good_texts(docs, nothing).count() == docs.count()


def test_quality_tells_texts_that_differ_only_in_their_words(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 9)))
    good = [word() for _ in range(300)]
    bad = ["".join(rng.sample(w, len(w))) for w in good]
    text = lambda words: " ".join(" ".join(rng.choice(words) for _ in range(9)).capitalize() + "." for _ in range(rng.randint(3, 9)))
    docs = spark.createDataFrame([(i, text(good if i % 2 else bad)) for i in range(600)], "doc_id long, text string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    kept = {r.doc_id for r in keep_good_texts(docs, fit_quality(docs, labels)).collect()}
    assert sum((i in kept) == i % 2 for i in range(300, 600)) >= 0.98 * 300


def test_leaf_blocks_of_awkward_markup():
    html = ("<head><title>T</title><style>p{}</style></head><body><p>One &amp; <b>two\n\n three<br>four<p>five&nbsp;six</p><!-- no -->"
            "<script>var a='<p>x</p>'</script><ul><li>a<li>b</ul>tail<div></div> </p>")
    assert [text for _, text, _ in leaf_blocks(html)] == ["One & two three four", "five six", "a", "b", "tail"]
    assert leaf_blocks(None) == leaf_blocks("") == leaf_blocks("<p> </p>") == []


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<div>", "<img src=x>", "", "<noscript><link href=x><body>"])
def test_a_head_may_lack_its_end_tag(start):
    html = f"<html><head><meta charset=utf-8><title>T</title><style>p{{}}</style>\n{start}one two<p>three</html>"
    assert [text for _, text, _ in leaf_blocks(html)] == ["one two", "three"]
    closed = "<head><noscript><img src=x>no script</noscript><title>T</title></head><body>one"
    assert [text for _, text, _ in leaf_blocks(closed)] == ["one"]


def test_labeller_learns_its_training_pages():
    model = BlockLabeller(hidden=3)
    pages = [block_inputs(leaf_blocks("<article><p>one two</p><p>three, four.</p></article>")), block_inputs(leaf_blocks("<nav>x</nav>"))]
    labels = [np.array([1.0, 0.0], np.float32), np.array([0.0], np.float32)]
    loss = lambda: -sum(np.log(np.where(y > 0, c, 1 - c)).sum() for y, c in zip(labels, model.chances(pages)))
    before = loss()
    model.fit(pages, labels, steps=300, batch=2)
    assert loss() < 0.05 * before


def test_main_text_in_known_and_new_layouts(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9)))
    line = lambda n=25: " ".join(word() for _ in range(n)).capitalize() + "."
    pages, want = [], {}
    for i in range(160):
        body, talk = [line() for _ in range(rng.randint(2, 6))], line()
        inner = "".join(f"<p>{x}</p>" for x in body)
        if i % 4:
            html = f"<nav><a href=/>{word()}</a></nav><article>{inner}</article><footer>{line(5)}</footer>"
        else:
            html = (f"<div class=menu><ul><li><a href=/>{word()}</a></ul></div><div class='post content'>{inner}</div>"
                    f"<div class=comments><div class=comment><p>{talk}</p></div></div><div class=footer>{line(5)}</div>")
        pages.append((i, html, "old"))
        want[i] = "\n".join(body)
    pages += [(500, None, "old"), (501, "", "old"), (None, "<footer>x</footer>", "old")]
    df = spark.createDataFrame(pages, "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(df, fit_labeller(df, steps=300)).collect()}
    assert sum(got[i] == text for i, text in want.items()) >= 0.95 * len(want)
    assert got[500] == got[501] == "" and len(got) == 163


SCHEMAS = {"add": {"properties": {"a": {"type": "integer"}, "b": {"type": "number"}, "unit": {"type": "string", "enum": ["m", "km"]}},
                   "required": ["a", "b"], "additionalProperties": False}}
MESSAGES = "conv_id long, turn long, text string, tool_calls array<struct<id:string,name:string,arguments:string,after:array<string>>>, tool_call_id string, name string"


def test_tool_calls_are_linked_ordered_and_checked(spark):
    call = lambda i, args, after=None, name="add": (i, name, args, after and [after])
    rows = [
        (1, 0, None, [call("late", '{"b": 2.5, "a": 1}', "early")], None), (1, 1, "3.5", None, "late"),
        (1, 2, None, [call("early", '{"a":1,"b":2,"unit":"m"}'), call("x", '{"a":"1","c":[2, {"z":1,"y":2}]}')], None),
        (1, 3, "3", None, "early"), (1, 4, "again", None, "early"), (1, 5, "lost", None, "nobody"),
        (2, 0, None, [call("p", "not json", "q"), call("q", '{"a":1,"b":1}', "p"), call("p", '{"a":1,"b":1,"unit":"mile"}')], None),
        (2, 1, None, [call(None, "{}", None, "other")], None), (None, 0, None, [call("n", "{}")], None), (3, 0, "talk", None, None)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], MESSAGES)
    got = {(r.conv_id, r.position): r for r in link_tool_calls(df, SCHEMAS).collect()}
    assert len(got) == 9
    assert next(r.record for r in got.values() if r.faults == ["repeated result"]) == '{"id":"early","result":"again"}'
    assert '"arguments":"not json"' in next(r.record for r in got.values() if "json" in r.faults)
    first, last = (next(r for r in got.values() if r.call_id == i) for i in ("early", "late"))
    assert first.position < last.position and (first.depth, last.depth) == (0, 1)
    assert last.record == '{"arguments":{"a":1,"b":2.5},"id":"late","name":"add","result":"3.5"}'
    assert first.faults == last.faults == [] and (first.call_turn, first.result_turn) == (2, 3)
    faults = {(r.call_id, r.call_turn, r.record): r.faults for r in got.values()}
    x = next(f for (i, *_), f in faults.items() if i == "x")
    assert x == ["no result", "missing b", "type a", "unknown c"]
    assert next(f for (i, *_), f in faults.items() if i == "nobody") == ["no call"]
    assert sorted(f for (i, *_), f in faults.items() if i == "p") == [
        ["no result", "circle", "json"], ["repeated id", "circle", "value unit"]]
    assert next(f for (i, *_), f in faults.items() if i is None) == ["no id", "tool"]
    assert json.loads(next(r.record for r in got.values() if r.call_id == "x"))["arguments"]["c"] == [2, {"y": 2, "z": 1}]
    assert link_tool_calls(df.limit(0), SCHEMAS).count() == 0


def test_long_chain_of_calls(spark):
    rows = [(1, n - i, None, [(f"c{i}", "add", '{"a":1,"b":1}', [f"c{i - 1}"] if i else None)], None, None)
            for n in (50,) for i in range(n)]
    got = link_tool_calls(spark.createDataFrame(rows, MESSAGES), SCHEMAS).orderBy("position").collect()
    assert [r.call_id for r in got] == [f"c{i}" for i in range(50)] and [r.depth for r in got] == list(range(50))
