"""Text quality by the vote of the nearest labelled documents in a latent semantic space."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgauge.session import ship_package, spread_rows

#: Kinds of characters whose sequences of three tell a text's form; all others count as lower-case letters.
KINDS = ("abc", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t\v\f", ".,", "!?", "'\"-():;", "|/\\<>=_~", "#$%&*@+^`{}[]")
TRIPLES = len(KINDS) ** 3
FORMS, WORD_SLOTS = TRIPLES + 2, 4096
TERMS = FORMS + WORD_SLOTS
ASCII_WORD = re.compile(r"[^\W_]+")
#: In scripts without spaces between words every character counts as a word.
WORD = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]|[^\\W_]+")
WORDS_KEPT = 400_000


def _kind_of_byte() -> np.ndarray:
    table = np.zeros(256, np.uint16)
    for kind, chars in enumerate(KINDS[1:], 1):
        table[list(chars.encode())] = kind
    return table


KIND_OF_BYTE = _kind_of_byte()


class _WordSlots(dict):
    """The hashed slot of each word; keeps those seen, as most words come again."""

    def __missing__(self, word: str) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        slot = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass")) % WORD_SLOTS
        return slot


_WORD_SLOTS = _WordSlots()


def term_shares(text: str | None) -> np.ndarray:
    """Square roots of each term's share of the text; all 0 for an empty text.

    The first ``FORMS`` terms are the kinds of three characters in a row, and words that
    repeat, or do not repeat, the word before them.  The others are the text's words,
    hashed and without regard to case.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    out = np.zeros(TERMS, np.float32)
    words = data.split()
    if not words:
        return out
    kinds = KIND_OF_BYTE[np.frombuffer(b"\n" + data + b"\n", np.uint8)]
    codes = (kinds[:-2] * len(KINDS) + kinds[1:-1]) * len(KINDS) + kinds[2:]
    out[:TRIPLES] = np.bincount(codes, minlength=TRIPLES) / len(codes)
    again = sum(map(eq, words, words[1:])) / len(words)
    out[TRIPLES:FORMS] = again, 1 - again
    named = (ASCII_WORD if text.isascii() else WORD).findall(text.lower())
    if named:
        slots = np.fromiter(map(_WORD_SLOTS.__getitem__, named), np.int64, len(named))
        out[FORMS:] = np.bincount(slots, minlength=WORD_SLOTS) / len(named)
    return np.sqrt(out)


def main_axes(rows: np.ndarray, dimensions: int, rounds: int = 8) -> np.ndarray:
    """The directions (as columns) in which ``rows`` extend most, by subspace iteration from a seeded start."""
    axes = np.random.default_rng(0).normal(size=(rows.shape[1], dimensions + 16)).astype(np.float32)
    for _ in range(rounds):
        axes = np.linalg.qr(rows.T @ (rows @ axes))[0]
    along = (rows @ axes).astype(np.float64)
    extent, turn = np.linalg.eigh(along.T @ along)
    used = np.flatnonzero(extent > 1e-6 * max(extent[-1], 1e-12))[::-1][:dimensions]
    return (axes @ turn[:, used]).astype(np.float32)


class NeighbourVote:
    """Labelled documents in the latent space, and the vote of those nearest to a text."""

    def __init__(self, shares: np.ndarray, labels: np.ndarray, documents: int, holding: np.ndarray, dimensions: int = 128,
                 neighbours: int = 15):
        """``holding`` tells for each term how many of the corpus's ``documents`` hold it."""
        self.neighbours, self.base = min(neighbours, len(labels)), float(labels.mean()) if len(labels) else 0.5
        self.labels = labels.astype(np.float32)
        self.weight = (1 + np.log((1 + documents) / (1 + holding))).astype(np.float32)
        weighed = self.weigh(shares)
        self.axes = main_axes(weighed, dimensions)
        self.known = self.place(weighed)

    def weigh(self, shares: np.ndarray) -> np.ndarray:
        """Rare terms count more, and a text's words together as much as its form; changes ``shares`` in place."""
        shares *= self.weight
        for part in (shares[:, :FORMS], shares[:, FORMS:]):
            part /= np.maximum(np.sqrt(np.einsum("ij,ij->i", part, part)), 1e-12)[:, None]
        return shares

    def place(self, weighed: np.ndarray) -> np.ndarray:
        latent = weighed @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, shares: np.ndarray) -> np.ndarray:
        """Likelihood of label 1: labels of the nearest neighbours, weighted by similarity; base rate for empty texts."""
        if not len(self.labels) or not len(shares):
            return np.full(len(shares), self.base)
        cosine = self.place(self.weigh(shares)) @ self.known.T
        near = np.argpartition(-cosine, self.neighbours - 1, axis=1)[:, :self.neighbours]
        # The distance to a neighbour matters near 1, so weights are inverse distances.
        weight = 1 / (1.001 - np.clip(np.take_along_axis(cosine, near, axis=1), 0, 1).astype(np.float64))
        score = (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)
        return np.clip(np.where(shares.any(axis=1), score, self.base), 0, 1)


def document_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[int, np.ndarray]:
    """How many texts ``docs`` has, without empty ones, and how many of them hold each term."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found = term_shares(text.as_py()) > 0
                held[:TERMS] += found
                held[TERMS] += found.any()
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(held[terms])], ["term", "n"])

    counts = spread_rows(docs.select(text_col)).mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    held = np.zeros(TERMS + 1, np.int64)
    for term, n in counts.collect():
        held[term] = n
    return int(held[TERMS]), held[:TERMS]


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                text_col: str = "text", sample_rows: int = 4000) -> NeighbourVote:
    """Fit the vote on at most ``sample_rows`` labelled documents, chosen by a hash of the id.

    Terms are weighted by how many of all ``docs`` hold them.  Labels that are null, or whose document is missing, are left out.  Without any label every
    text scores 0.5.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("__id")).agg(F.max(label_col).cast("int").alias("__label"))
              .orderBy(F.xxhash64("__id"), "__id").limit(sample_rows))
    # At most sample_rows ids are broadcast, so no text is shuffled.
    texts = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id")).select(
        "__id", "__label", F.col(text_col).alias("__text"))

    def packed(shares: np.ndarray) -> bytes:
        at = np.flatnonzero(shares)
        return at.astype(np.uint16).tobytes() + shares[at].astype(np.float16).tobytes()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.string()), batch.column(1), pa.array(
                [packed(term_shares(t.as_py())) for t in batch.column(2)], pa.binary())],
                ["id", "label", "shares"])

    rows = sorted((r["id"], r["label"], bytes(r["shares"])) for r in texts.mapInArrow(
        measure, "id string, label int, shares binary").collect())
    shares = np.zeros((len(rows), TERMS), np.float32)
    for row, (_, _, data) in zip(shares, rows):
        row[np.frombuffer(data[:len(data) // 2], np.uint16)] = np.frombuffer(data[len(data) // 2:], np.float16)
    return NeighbourVote(shares, np.array([r[1] for r in rows], np.float32), *document_frequencies(docs, text_col))


def score_quality(docs: DataFrame, vote: NeighbourVote, id_col: str = "doc_id", text_col: str = "text",
                  block: int = 512) -> DataFrame:
    """``(id_col, score)`` for every row: how likely its whole text has label 1, from 0 to 1.

    The labelled vectors are broadcast (a few hundred bytes for each of the bounded
    sample); documents are compared with all of them in blocks.  Null, empty and blank texts
    get the labelled documents' base rate.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vote)
    rows = spread_rows(docs.select(id_col, text_col))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block):
                part = batch.slice(at, block)
                shares = np.stack([term_shares(t.as_py()) for t in part.column(1)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(shared.value.score(shares), pa.float64())],
                                                 [id_col, "score"])

    return rows.mapInArrow(judge, rows.select(id_col).withColumn("score", F.lit(0.0)).schema)


def keep_good_texts(docs: DataFrame, vote: NeighbourVote, least_score: float = 0.7, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least_score``, in one pass and with all columns.

    A vote without any labelled document knows no bad texts, so all rows stay.
    """
    if not len(vote.labels):
        return docs
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vote)
    at_text = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                shares = np.stack([term_shares(t.as_py()) for t in part.column(at_text)])
                yield part.filter(pa.array(shared.value.score(shares) >= least_score))

    return docs.mapInArrow(keep, docs.schema)
