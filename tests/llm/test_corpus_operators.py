"""Line windows, source mixing, host reputation and packing on small tables made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fuelgauge.llm import queries
from fuelgauge.llm.host_reputation import host_reputation, judge_urls
from fuelgauge.llm.line_windows import drop_repeated_lines
from fuelgauge.llm.slack_packing import WordIds, cut_documents, pack_pieces, plan_sequences
from fuelgauge.llm.source_budget import mix_to_weights


def without_repeats(docs):
    """The same rule with plain loops."""
    seen, out = {}, {}
    for i, text in sorted(docs.items()):
        lines, covered = text.split("\n"), set()
        for p in range(len(lines) - 2):
            run = tuple(lines[p:p + 3])
            if "".join(run).strip(" ") and seen.setdefault(run, (i, p)) != (i, p):
                covered |= {p, p + 1, p + 2}
        out[i] = "\n".join(x for p, x in enumerate(lines) if p not in covered)
    return out


def test_repeated_lines_match_plain_loops(spark):
    rng = random.Random(1)
    docs = {i: "\n".join(rng.choice("aabcd ") for _ in range(rng.randint(0, 14))) for i in range(80)}
    docs[200] = "\n".join(["x", "y", "z", "own line", "x", "y", "z", "w"])
    docs[201] = "short\ntext"
    df = spark.createDataFrame([(i, t, "k") for i, t in docs.items()], "doc_id long, text string, id string")
    got = drop_repeated_lines(df)
    assert got.columns == df.columns
    assert {r.doc_id: r.text for r in got.collect()} == without_repeats(docs)


def test_repeated_lines_with_odd_rows(spark):
    passage = "one\ntwo\nthree"
    df = spark.createDataFrame([(None, passage), (1, None), (2, ""), (3, passage), (4, "new\n" + passage), (4, None)],
                               "doc_id long, text string")
    got = sorted(((r.doc_id, r.text) for r in drop_repeated_lines(df).collect()), key=str)
    assert got == sorted([(None, passage), (1, None), (2, ""), (3, passage), (4, "new"), (4, None)], key=str)
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_mixture_follows_weights_and_hands_on_shortages(spark):
    # Tokens: a/en/x 1000, a/en/y 100 (short), a/fr/z 1000, b/en/x 3000.
    rows = [(i, d, lang, s, "w " * 10) for i, (d, lang, s) in enumerate(
        [("a", "en", "x")] * 100 + [("a", "en", "y")] * 10 + [("a", "fr", "z")] * 100 + [("b", "en", "x")] * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, text string")
    levels = {c: F.col(c) for c in ("domain", "lang", "source")}
    got = mix_to_weights(docs, levels, {("a",): 1, ("b",): 1}, budget_share=0.4, max_epochs=1, seed=3)
    tokens = {(r.domain, r.lang, r.source): r["count"] * 10 for r in
              got.groupBy("domain", "lang", "source").count().collect()}
    # 2040 tokens: 1020 a side; 510 for a/en, of which y can give 100 and x takes the other 410.
    assert tokens == {("a", "en", "x"): 410, ("a", "en", "y"): 100, ("a", "fr", "z"): 510, ("b", "en", "x"): 1020}
    again = mix_to_weights(docs.repartition(7), levels, {}, budget_share=0.4, max_epochs=1, seed=3)
    assert sorted(r.doc_id for r in again.collect()) == sorted(r.doc_id for r in got.collect())


def test_mixture_repeats_documents_by_epoch(spark):
    rows = [(i, "s" if i < 10 else "t", "w " * 5) for i in range(110)] + [(None, None, None), (500, "u", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mix_to_weights(docs, {"source": F.col("source")}, {("s",): 1, ("t",): 3, ("",): 0, ("u",): 0}, max_epochs=3)
    epochs = defaultdict(list)
    for r in got.collect():
        epochs[r.doc_id].append(r.epoch)
    # 550 tokens: s should give 137 of its 50: two epochs and 7 documents of a third.
    assert sorted(len(epochs[i]) for i in range(10)) == [2] * 3 + [3] * 7
    assert all(sorted(e) == list(range(len(e))) for e in epochs.values())
    assert sum(len(epochs[i]) for i in range(10, 110)) == 82
    assert len(epochs[500]) == 1 and len(epochs[None]) == 1
    assert mix_to_weights(docs.limit(0), {"source": F.col("source")}, {}).count() == 0


def test_corpus_mixture_keeps_every_document(spark):
    def mixed(counts):
        keys = [key for key, n in counts.items() for _ in range(n)]
        docs = spark.createDataFrame([(i, "w " * 7, lang, source) for i, (source, lang) in enumerate(keys)],
                                     "doc_id long, text string, lang string, source string")
        times = Counter(r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
        assert set(times) == set(range(len(keys))) and max(times.values()) <= 4
        given = Counter()
        for i, n in times.items():
            given[keys[i]] += n
        return given

    fitting = {(source, lang): n * share for source, n in (("src0", 4), ("src1", 6))
               for lang, share in (("en", 11), ("de", 3), ("fr", 3), ("es", 3))}
    assert mixed(fitting) == fitting
    # Half of the crawl's English is missing: it is taken twice.
    assert mixed({**fitting, ("src0", "en"): 22}) == fitting
    # A crawl of a tenth of its share is taken four times, and nothing is left out to make up for the rest.
    short = {key: n * (1 if key[0] == "src0" else 10) for key, n in fitting.items()}
    assert mixed(short) == {key: n * (4 if key[0] == "src0" else 1) for key, n in short.items()}


def test_unlisted_languages_share_one_small_weight(spark, tmp_path):
    # A third of the documents has no language, a few have one without a weight of its own.
    langs = [None] * 400 + ["it"] * 20 + ["en"] * 430 + ["de"] * 120 + ["fr"] * 120 + ["es"] * 110
    spark.createDataFrame([(i, "w " * 10, lang, "src1") for i, lang in enumerate(langs)],
                          "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    given = Counter(r.lang for r in queries.source_mixture(spark, str(tmp_path)).collect())
    level = len(langs) / 1.15
    assert given[None] + given["it"] == pytest.approx(0.15 * level, abs=2)
    assert given["en"] == pytest.approx(0.55 * level, abs=2) and given["de"] == pytest.approx(0.15 * level, abs=2)


def test_urls_follow_rules_then_reputation(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/de/")]
    urls = ["https://A.Example.org/en/1?x=/es/", "http://example.org/es/2#a", "http://notexample.org/es/2", "https://x.com/de/",
            "https://bad.net/a", "https://fine.net", "no scheme", None, "ftp://fine.net?q://x/y"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    outcomes = spark.createDataFrame([("http://bad.net/", False)] * 60 + [("http://fine.net/", True)] * 60
                                     + [("http://fine.net/", None)], "url string, good boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, outcomes, rules).collect()}
    assert got == {
        0: ("a.example.org", "/en/1", "org/", "allow"), 1: ("example.org", "/es/2", "example.org/es/", "block"),
        2: ("notexample.org", "/es/2", "org/", "allow"), 3: ("x.com", "/de/", "com/de/", "block"),
        4: ("bad.net", "/a", None, "block"), 5: ("fine.net", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("fine.net", "", None, "allow")}
    assert judge_urls(pages.limit(0), outcomes.limit(0), rules).count() == 0


def test_reputation_shrinks_small_hosts_to_their_domain(spark):
    seen = [("a.good.net", True)] * 200 + [("b.good.net", True)] * 150 + [("new.good.net", False)] + [
        ("a.poor.net", False)] * 200 + [("b.poor.net", False)] * 150 + [("new.poor.net", True), ("none.poor.net", None)]
    share = {r.host: r for r in host_reputation(spark.createDataFrame(seen, "host string, good boolean")).collect()}
    assert share["new.good.net"].share > 0.5 > share["new.poor.net"].share
    assert share["none.poor.net"].share < 0.2 and share["none.poor.net"].n == 0
    assert all(r.lower <= r.share <= r.upper for r in share.values())


TEXTS = ["", "one", " lead", "tail ", "two  spaces", "a   b", "a\n b", "a \nb", "a\n \nb", "it's John's  'll we'll",
         "x\u00a0 \u00a0y", "tab\t and\t\tmore", "<|endoftext|> stays text", "naïve Ünïcode 漢字 🙂 ok", "12 345,6 !!", "\n\n\n", "a \u3000b"]


def test_word_ids_equal_the_tokenizer(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tok = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tok.encode_special_tokens = True
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choice(["ab", " ", "\n", "'s", "9", ".", "é", "\t"]) for _ in range(60)) for _ in range(300)]
    words = WordIds(folder)
    for text in texts:
        want = tok.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.text_ids(text), "<u4").tolist() == want, repr(text)


def best_fit_decreasing(lengths, capacity):
    room = []
    for x in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(room) if r >= x]
        if fits:
            room[min(fits, key=room.__getitem__)] -= x
        else:
            room.append(capacity - x)
    return room


def test_documents_are_cut_and_packed_without_gaps(spark):
    rng = random.Random(4)
    texts = [None, "", *TEXTS, *["word " * rng.randint(1, 60) + "end" for _ in range(150)]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(2, texts[2])], "doc_id long, text string")
    got = pack_pieces(cut_documents(docs, capacity=32), capacity=32).collect()
    words = WordIds(None)
    for i, text in enumerate(texts):
        ids = words.text_ids(text or "") + bytes(4)
        mine = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in got if r.doc_id == i})
        assert sum(x[2] for x in mine) == len(ids) // 4 and [x[0] for x in mine] == list(range(len(mine)))
        assert all(x[2] == 32 for x in mine[1:])
        assert all(zlib.crc32(ids[4 * s:4 * (s + n)]) == c for _, s, n, c in mine)
    held = defaultdict(list)
    for r in got:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 32
    assert len(held) <= len(best_fit_decreasing([r.length for r in got], 32))
    assert pack_pieces(cut_documents(docs.limit(0))).count() == 0


@pytest.mark.parametrize("counts", [{}, {5: 1}, {10: 3}, {7: 10**9, 3: 10**9 + 1}, {6: 2, 4: 1, 5: 2, 2: 1}])
def test_plan_uses_every_piece_once(counts):
    used = defaultdict(int)
    for times, fill in plan_sequences(counts, 10):
        assert sum(x * n for x, n in fill.items()) <= 10
        for x, n in fill.items():
            used[x] += times * n
    assert used == counts


def test_extra_columns_may_bear_the_names_used_inside(spark):
    names = ["first", "past", "each", "sequence", "at", "n", "full", "rest", "cut", "tokens", "budget", "order", "bucket", "epoch"]
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 5).alias("text"), F.lit("s").alias("source"),
                                  *[F.concat(F.lit(c), F.col("id")).alias(c) for c in names])
    mixed = mix_to_weights(docs, {"source": F.col("source")}, {}, budget_share=0.5, max_epochs=1, epoch_col=None)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert len(rows) == 20 and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names)
    counted = mix_to_weights(docs, {"source": F.col("source")}, {})
    assert sorted(counted.columns) == sorted(docs.columns) and {r.epoch for r in counted.collect()} == {0}

    pieces = docs.withColumn("length", F.col("doc_id") % 7 + 1).withColumn("offset", F.lit("old"))
    packed = pack_pieces(pieces, capacity=8).collect()
    assert len(packed) == 40 and all(r[c] == f"{c}{r.doc_id}" for r in packed for c in names)
    assert sum(r.length for r in packed) == sum(i % 7 + 1 for i in range(40))
