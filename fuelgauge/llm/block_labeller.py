"""Main text of web pages: a bidirectional LSTM labels every block of a page in the context of all others.

A page is read as a sequence of leaf blocks (runs of text between block-level tags).
Each block enters as hashed features of its tag path and its words.  The network is
small and written in NumPy; it is trained on a bounded sample of the pages, whose own
markup says which blocks are the article, laid out anew in many ways so that the labels
do not hang on one site's template.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgauge.session import ship_package, spread_rows

#: Elements that start and end a block.
BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre
    section select summary table tbody td tfoot th thead title tr ul""".split())
#: Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text.
HIDDEN_TAGS = frozenset("script style noscript template textarea button select iframe object svg canvas head title".split())
#: Elements that may stand in a head; any other start tag ends it, as its end tag may be left out.
HEAD_TAGS = frozenset("html head title base basefont bgsound link meta noframes noscript script style template".split())
#: An opening tag of the key ends an open element of the values.
CLOSES = {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"),
          "td": ("td", "th", "p"), "th": ("td", "th", "p"), "option": ("option",)}
WORD = re.compile(r"[^\W_]+")
PATH_SLOTS, WORD_SLOTS, MEASURES = 256, 128, 5
INPUTS = PATH_SLOTS + WORD_SLOTS + MEASURES

Block = tuple[tuple[str, ...], str, float]


class _Leaves(HTMLParser):
    """Collects ``(path tokens, text, share of link text)`` for each leaf block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.linked = self.hidden = self.links = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            path = tuple(t for _, tokens in self.open for t in tokens)
            self.blocks.append((path, text, min(1.0, self.linked / len(text))))
        self.text, self.linked = [], 0

    def _end_head(self, within: bool = False) -> None:
        """Close an open head at what cannot stand there; ``within``: also if an element in it is still open."""
        names = [tag for tag, _ in self.open]
        if "head" in names and (within or names[-1] == "head"):
            self._close(names.index("head"))

    def handle_starttag(self, tag, attrs):
        if self.hidden and tag not in HEAD_TAGS:
            self._end_head(within=tag == "body")
        if tag in BLOCK_TAGS:
            self.flush()
            ends = CLOSES.get(tag, ("p",))
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in ends:
                    self._close(at)
                    break
                if self.open[at][0] in BLOCK_TAGS:
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID_TAGS:
            return
        named = [w for key, value in attrs if key in ("class", "id", "role") for w in WORD.findall((value or "").lower())]
        self.open.append((tag, (tag, *("." + w for w in named))))
        self.hidden += tag in HIDDEN_TAGS
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if tag in BLOCK_TAGS:
                    self.flush()
                self._close(at)
                return

    def _close(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN_TAGS
            self.links -= tag == "a"
        del self.open[at:]

    def handle_data(self, data):
        if self.hidden and self.open[-1][0] == "head" and data.strip():
            self._end_head()
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


def leaf_blocks(html: str | None) -> list[Block]:
    """The page's text blocks in order; character references are decoded and white space is single spaces."""
    reader = _Leaves()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.blocks


def block_inputs(blocks: Sequence[Block]) -> np.ndarray:
    """One row of ``INPUTS`` numbers for each block."""
    x = np.zeros((len(blocks), INPUTS), np.float32)
    slots: dict[str, int] = {}
    for i, (path, text, linked) in enumerate(blocks):
        for token in path:
            if token not in slots:
                slots[token] = zlib.crc32(token.encode()) % PATH_SLOTS
            x[i, slots[token]] = 1
        words = text.lower().split()
        hashed = np.bincount([zlib.crc32(w.encode("utf-8", "replace")) % WORD_SLOTS for w in words], minlength=WORD_SLOTS)
        x[i, PATH_SLOTS:PATH_SLOTS + WORD_SLOTS] = hashed / len(words)
        x[i, -MEASURES:] = (np.log1p(len(words)) / 5, linked, text[-1] in ".!?…\"'”", text.count(",") / len(words),
                            i / len(blocks))
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output for each block, trained with Adam."""

    def __init__(self, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden, self.p = hidden, {}
        for way in "fb":
            self.p[way + "x"] = rng.normal(0, 0.1, (INPUTS, 4 * hidden)).astype(np.float32)
            self.p[way + "h"] = rng.normal(0, 0.2, (hidden, 4 * hidden)).astype(np.float32)
            self.p[way + "b"] = np.repeat(np.array([0, 1, 0, 0], np.float32), hidden)
        self.p["out"] = rng.normal(0, 0.3, (2 * hidden, 1)).astype(np.float32)
        self.p["bias"] = np.zeros(1, np.float32)

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (steps, pages, hidden) in the order given; padding leaves the state as it is."""
        n, h_size = x.shape[1], self.hidden
        h, c = np.zeros((n, h_size), np.float32), np.zeros((n, h_size), np.float32)
        out = np.zeros((len(x), n, h_size), np.float32)
        driven = x @ self.p[way + "x"] + self.p[way + "b"]
        for t in range(len(x)):
            z = driven[t] + h @ self.p[way + "h"]
            gates, g = _sigmoid(z[:, :3 * h_size]), np.tanh(z[:, 3 * h_size:])
            i, f, o = gates[:, :h_size], gates[:, h_size:2 * h_size], gates[:, 2 * h_size:]
            c_new = f * c + i * g
            squashed = np.tanh(c_new)
            if keep is not None:
                keep.append((h, c, i, f, o, g, squashed))
            m = mask[t][:, None]
            h, c = np.where(m, o * squashed, h), np.where(m, c_new, c)
            out[t] = h
        return out

    def _back(self, way: str, x: np.ndarray, mask: np.ndarray, keep: list, d_out: np.ndarray, grads: dict) -> None:
        dh, dc = np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
        d_driven = np.zeros((*x.shape[:2], 4 * self.hidden), np.float32)
        grads[way + "h"] = np.zeros_like(self.p[way + "h"])
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, squashed = keep[t]
            m = mask[t][:, None]
            dh = dh + d_out[t]
            dh_in, dc_in = np.where(m, dh, 0), np.where(m, dc, 0)
            dc_all = dc_in + dh_in * o * (1 - squashed ** 2)
            dz = np.concatenate([dc_all * g * i * (1 - i), dc_all * c * f * (1 - f), dh_in * squashed * o * (1 - o),
                                 dc_all * i * (1 - g ** 2)], axis=1)
            d_driven[t] = dz
            grads[way + "h"] += h.T @ dz
            dh = np.where(m, dz @ self.p[way + "h"].T, dh)
            dc = np.where(m, dc_all * f, dc)
        flat = d_driven.reshape(-1, 4 * self.hidden)
        grads[way + "x"], grads[way + "b"] = x.reshape(-1, INPUTS).T @ flat, flat.sum(axis=0)

    def chances(self, pages: Sequence[np.ndarray]) -> list[np.ndarray]:
        """For each page, how likely each block belongs to the main text."""
        x, mask = _padded(pages)
        return [row[:len(page)] for row, page in zip(_sigmoid(self._logits(x, mask)[0]).T, pages)]

    def _logits(self, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        ahead = self._run("f", x, mask, keep and keep["f"])
        back = self._run("b", x[::-1], mask[::-1], keep and keep["b"])[::-1]
        states = np.concatenate([ahead, back], axis=2)
        return (states @ self.p["out"])[..., 0] + self.p["bias"], states

    def fit(self, pages: Sequence[np.ndarray], labels: Sequence[np.ndarray], steps: int = 500, batch: int = 24,
            rate: float = 0.01, seed: int = 0) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1) if pages else ():
            chosen = rng.integers(0, len(pages), batch)
            x, mask = _padded([pages[i] for i in chosen])
            y = np.zeros(mask.shape, np.float32)
            for column, i in enumerate(chosen):
                y[:len(labels[i]), column] = labels[i]
            keep: dict[str, list] = {"f": [], "b": []}
            logits, states = self._logits(x, mask, keep)
            d = np.where(mask, _sigmoid(logits) - y, 0).astype(np.float32)[..., None] / mask.sum()
            grads = {"out": (states * d).sum(axis=(0, 1))[:, None], "bias": d.sum(axis=(0, 1))}
            d_states = d * self.p["out"][:, 0]
            self._back("f", x, mask, keep["f"], d_states[..., :self.hidden], grads)
            self._back("b", x[::-1], mask[::-1], keep["b"], d_states[::-1][..., self.hidden:], grads)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.p[k] -= pace * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        return self


def _padded(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), INPUTS), np.float32), np.zeros((longest, len(pages)), bool)
    for i, page in enumerate(pages):
        x[:len(page), i], mask[:len(page), i] = page, True
    return x, mask


#: Containers of main text and of everything else, as path tokens, for training layouts.
MAIN_PATHS = tuple(map(str.split, (
    "article", "main", "main article", "div .content", "div .main .content", "div .post .body", "div .entry .content",
    "div .article .body", "section .story", "div .container article", "div .page main .content", "article .post section")))
OTHER_PATHS = tuple(map(str.split, (
    "nav ul li a", "header", "header h1 a", "header nav ul li a", "div .menu ul li a", "div .navbar a", "footer", "footer p",
    "div .footer", "aside", "aside p", "aside ul li a", "div .sidebar p", "div .sidebar ul li a", "div .ad", "div .ads p",
    "div .advert", "div .banner", "div .sponsored p", "div .promo", "div .cookie .notice p", "div .cookie", "div .consent p",
    "div .notice", "div .popup p", "form", "form label", "form p", "div .newsletter form p", "div .subscribe p",
    "div .search form label", "div .share ul li a", "div .social a", "div .breadcrumb a", "div .related ul li a",
    "div .related p", "div .login form label")))
COMMENT_PATHS = tuple(map(str.split, (
    "section .comments p", "div .comments div .comment p", "section .comments article .comment p", "div .comment p",
    "ol .comments li .comment p", "div .replies p", "ul .commentlist li p", "div .discussion p", "section .responses p")))
MAIN_MARKUP = frozenset(("article", "main"))
OTHER_MARKUP = frozenset(("nav", "header", "footer", "aside", "form", ".ad", ".ads", ".comment", ".comments", ".sidebar", ".menu"))


def laid_out_anew(pages: Sequence[Sequence[Block]], versions: int = 4,
                  seed: int = 0) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Training pages: each page as it is and in ``versions`` other layouts, with a label for each block.

    A block of the page counts as main text if it stands in an ``article`` or ``main`` element
    and in none for other matter.  Other layouts put the same texts into other containers
    and add reader comments, notices and lists whose texts come from other pages.  If no page
    has such an element, the other layouts alone are used, with any longer texts.
    """
    rng = np.random.default_rng(seed)
    pick = lambda items: items[int(rng.integers(len(items)))]
    split = [([b for b in page if MAIN_MARKUP & {*b[0]} and not OTHER_MARKUP & {*b[0]}], page) for page in pages]
    marked = any(main for main, _ in split)
    if not marked:
        split = [([b for b in page if b[2] < 0.5 and len(b[1].split()) >= 8], page) for page in pages]
    split = [(main, page) for main, page in split if main]
    inputs, labels = [], []
    for main, page in split:
        if marked:
            wanted = {id(b) for b in main}
            inputs.append(block_inputs(page))
            labels.append(np.array([id(b) in wanted for b in page], np.float32))
        for _ in range(versions):
            outer = ("html", "body", *(() if rng.random() < 0.5 else ("div", pick((".wrapper", ".page", ".container", ".site")))))
            home = (*outer, *pick(MAIN_PATHS))

            def others(count: int) -> list[tuple[Block, int]]:
                out = []
                for _ in range(count):
                    path, text = pick(OTHER_PATHS), pick(pick(split)[1])[1]
                    within = home if rng.random() < 0.3 else outer
                    for _ in range(int(rng.integers(1, 6)) if path[-1] == "a" else 1):
                        short = " ".join(text.split()[:int(rng.integers(1, 30))])
                        out.append((((*within, *path), short, float(path[-1] == "a")), 0))
                return out

            body = [(((*home, pick(("h1", "h2", "h3")) if i == 0 or rng.random() < 0.1 else pick(
                ("p", "p", "p", "p", "li", "blockquote", "td", "pre", "figcaption"))), text, 0.0), 1)
                for i, (_, text, _) in enumerate(main[:30])]
            at = int(rng.integers(len(body) + 1))
            body = body[:at] + others(int(rng.integers(2))) + body[at:]
            talk, within = pick(COMMENT_PATHS), home if rng.random() < 0.5 else outer
            comments = [(((*within, *talk), pick(pick(split)[0])[1], 0.0), 0) for _ in range(int(rng.integers(0, 5)))]
            laid = others(int(rng.integers(1, 5))) + body + comments + others(int(rng.integers(1, 4)))
            inputs.append(block_inputs([b for b, _ in laid]))
            labels.append(np.array([y for _, y in laid], np.float32))
    return inputs, labels


def fit_labeller(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample_pages: int = 200,
                 steps: int = 500) -> BlockLabeller:
    """Train on at most ``sample_pages`` pages, chosen by a hash of the id; first those with an article or main element."""
    marked = F.max(F.coalesce(F.col(html_col).rlike("(?i)<(article|main)[ >]"), F.lit(False))).alias("marked")
    ids = [r[0] for r in pages.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(marked)
           .orderBy(F.desc("marked"), F.xxhash64(id_col), id_col).limit(sample_pages).collect()]
    chosen = pages.where(F.col(id_col).isin(ids)).select(id_col, html_col).dropDuplicates([id_col]).collect() if ids else []
    inputs, labels = laid_out_anew([leaf_blocks(r[1]) for r in sorted(chosen, key=lambda r: str(r[0]))])
    return BlockLabeller().fit(inputs, labels, steps)


def main_texts(htmls: Sequence[str | None], labeller: BlockLabeller, pages_at_once: int = 128) -> list[str]:
    """The main text of each page, its blocks joined by a line feed; empty if there is none."""
    blocks = [leaf_blocks(html) for html in htmls]
    texts = [""] * len(blocks)
    order = sorted((i for i in range(len(blocks)) if blocks[i]), key=lambda i: len(blocks[i]))
    at = 0
    while at < len(order):
        # Pages of like length go together; long ones in smaller groups, so the padded input stays bounded.
        group = [i for i in order[at:at + pages_at_once]]
        while len(group) > 1 and len(group) * len(blocks[group[-1]]) > 64 * pages_at_once:
            group = group[:len(group) // 2]
        for i, chance in zip(group, labeller.chances([block_inputs(blocks[i]) for i in group])):
            texts[i] = "\n".join(text for (_, text, _), p in zip(blocks[i], chance) if p >= 0.5)
        at += len(group)
    return texts


def extract_main_text(pages: DataFrame, labeller: BlockLabeller, html_col: str = "html",
                      text_col: str = "text") -> DataFrame:
    """``pages`` without the HTML and with the main text in ``text_col``.

    Every row gets a text; null and empty pages, and pages without main text, get an empty
    one.  A column that already bears the name ``text_col`` is replaced.
    """
    ship_package(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(labeller)
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    rows = spread_rows(pages.select(*kept, html_col))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = main_texts(part.column(len(kept)).to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], pa.array(texts, pa.string())], [*kept, text_col])

    return rows.mapInArrow(extract, rows.select(*kept).withColumn(text_col, F.lit("")).schema)
