"""Texts that are hard on the corpus operators: very long runs, shared ids and pages without marked content. All made up."""

from __future__ import annotations

import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

from fuelgauge.llm.block_labeller import extract_main_text, fit_labeller
from fuelgauge.llm.line_windows import drop_repeated_lines
from fuelgauge.llm.simhash_trie import drop_near_duplicates
from fuelgauge.llm.slack_packing import cut_documents, pack_pieces

DOCS = "doc_id long, text string"


def test_very_long_runs_are_packed(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    n = 2_000_000
    texts = [" " * n, "\n" * n, "a" * n, "word" + " " * n + "word", "x y  z\n" * 1000]
    pieces = cut_documents(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        assert sum(p.length for p in mine) == len(ids)
        for p in mine:
            assert p.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[p.start:p.start + p.length]))
    assert pack_pieces(spark.createDataFrame(pieces)).count() == len(pieces)


def test_rows_that_share_an_id_lose_only_their_own_lines(spark):
    passage = "one\ntwo\nthree"
    rows = [(1, passage + "\nfirst"), (2, "a\n" + passage), (2, "b\nc\nd\ne\nf"), (2, "b\nc\nd\ne\nf"), (3, "b\nc\nd")]
    got = sorted(map(tuple, drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()))
    assert got == [(1, passage + "\nfirst"), (2, "a"), (2, "b\nc\nd\ne\nf"), (2, "b\nc\nd\ne\nf"), (3, "")]


def test_no_text_goes_without_a_kept_copy(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(200)) for _ in range(3)]
    rows = [(1, texts[0]), (5, texts[0]), (5, texts[1]), (6, texts[2]), (7, texts[1]), (None, texts[0])]
    got = sorted(map(tuple, drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()), key=str)
    assert got == sorted([(1, texts[0]), (5, texts[1]), (6, texts[2]), (None, texts[0])], key=str)


def test_pages_without_article_or_main_elements_lose_menus_and_footers(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9)))
    line = lambda n=20: " ".join(word() for _ in range(n)).capitalize() + "."
    pages, want = [], {}
    for i in range(120):
        body = [line(rng.randint(12, 40)) for _ in range(rng.randint(2, 6))]
        menu = "".join(f"<li><a href=/>{word()}</a></li>" for _ in range(4))
        pages.append((i, f"<html><body><div class=menu><ul>{menu}</ul></div><div class=content>" + "".join(f"<p>{x}</p>" for x in body)
                      + f"</div><div class=footer>{line(5)}</div></body></html>"))
        want[i] = "\n".join(body)
    df = spark.createDataFrame(pages, "page_id long, html string")
    got = {r.page_id: r.text for r in extract_main_text(df, fit_labeller(df, steps=400)).collect()}
    assert sum(got[i] == text for i, text in want.items()) >= 0.95 * len(want)


@pytest.mark.parametrize("pages", [[], [(1, "<p>short"), (2, None)]])
def test_labeller_without_any_training_text(spark, pages):
    df = spark.createDataFrame(pages, "page_id long, html string")
    assert extract_main_text(df, fit_labeller(df)).count() == len(pages)
