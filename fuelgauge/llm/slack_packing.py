"""Packing tokenized documents into sequences of a fixed length with as little slack as possible.

Only lengths matter for packing, and there are at most ``capacity`` different ones.
So Spark counts the pieces of each length, the fullest combinations of lengths are
planned from that table (one plan step serves all sequences alike), and Spark deals
the pieces out to the planned places.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fuelgauge.session import shared_dir, ship_package, spread_rows

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = (0).to_bytes(4, "little")
WORDS_KEPT = 400_000
INNER_SPACE = re.compile(r"\s \s")
#: ``tiktoken`` gives up on longer white space.
LONG_SPACE = re.compile(r"\s{100000}")


class WordIds(dict):
    """Token ids (little-endian, 4 bytes each) by word with its leading space; learns new words as they come."""

    def __init__(self, tokenizer_dir: str | None):
        self.folder = folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        self.patient: Tokenizer | None = None
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        ids = self.slow_ids(text) if LONG_SPACE.search(text) else self.encoding.encode_ordinary(text)
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def slow_ids(self, text: str) -> list[int]:
        """The same ids from the vocabulary's other form, which is slower and takes any text."""
        if self.patient is None:
            self.patient = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
            self.patient.encode_special_tokens = True
        return self.patient.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        ids = self.encode(" " + word)
        if len(word) <= 40:
            self[word] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        """Ids of a text.  No token reaches over a space into the word after it, unless white space surrounds that space."""
        if INNER_SPACE.search(text):
            return self.encode(text)
        first, *words = text.split(" ")
        if words and not words[-1]:  # a space at the end belongs to the white space before it
            return self.encode(text)
        return self.encode(first) + b"".join(map(self.__getitem__, words))


_WORD_IDS: dict[str | None, WordIds] = {}


def cut_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
                  tokenizer_dir: str | None = None) -> DataFrame:
    """``(id_col, piece, start, length, ids_crc32)``: every document as token pieces of at most ``capacity``.

    Texts are encoded with the ``byte_bpe_50k`` vocabulary in ``tokenizer_dir`` (default: the
    folder named by ``TOKENIZER_DIR``) and end with id 0; names of special tokens in a text are
    ordinary text.  A longer document is cut into full pieces, of which the first takes the
    remainder.  Null texts count as empty and give a piece of one token.
    """
    ship_package(docs.sparkSession)
    rows = spread_rows(docs.select(id_col, text_col))
    id_type = rows.schema[id_col].dataType.simpleString()
    names = [id_col, "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WORD_IDS.get(tokenizer_dir)
        if words is None:
            words = _WORD_IDS[tokenizer_dir] = WordIds(tokenizer_dir)
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = words.text_ids(text.as_py() or "") + END_OF_TEXT
                total, at = len(ids) // 4, 0
                size = total % capacity or capacity
                for k in range(-(-total // capacity)):
                    row.append(i)
                    piece.append(k)
                    start.append(at)
                    length.append(size)
                    crc.append(zlib.crc32(ids[4 * at:4 * (at + size)]))
                    at, size = at + size, capacity
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(length, pa.int64()), pa.array(crc, pa.int64())], names)

    return rows.mapInArrow(cut, f"`{id_col}` {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint")


def fullest_fill(available: Mapping[int, int], room: int) -> dict[int, int]:
    """Lengths (with how often each) whose sum comes closest to ``room`` without exceeding it.

    Subset sums are the bits of one integer: adding a length is a shift.  Copies of a
    length are added in powers of two.
    """
    mask, reached, steps = (1 << room + 1) - 1, 1, []
    for length in sorted((x for x in available if x <= room), reverse=True):
        copies, add = min(available[length], room // length), 1
        while copies and not reached >> room & 1:
            add = min(add, copies)
            steps.append((length, add, reached))
            reached |= reached << length * add & mask
            copies, add = copies - add, add * 2
        if reached >> room & 1:
            break
    left, used = reached.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> left & 1:
            used[length] = used.get(length, 0) + times
            left -= length * times
    return used


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """``(times, {length: pieces})`` for all sequences: minimum bin slack over a table of lengths.

    A sequence takes the longest piece left and the fullest fill of the room beside
    it.  The same combination is repeated as often as the pieces last, so the number of
    steps follows the number of lengths, not of pieces.
    """
    left, plan = {length: n for length, n in counts.items() if n}, []
    while left:
        longest = max(left)
        rest = {**left, longest: left[longest] - 1}
        used = fullest_fill({x: n for x, n in rest.items() if n}, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        times = min(left[length] // n for length, n in used.items())
        plan.append((times, used))
        for length, n in used.items():
            left[length] -= times * n
            if not left[length]:
                del left[length]
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048, pieces_per_task: int = 100_000) -> DataFrame:
    """``pieces`` with the ``sequence_id`` that holds each and its ``offset`` there, gapless from 0.

    ``length`` must lie between 1 and ``capacity``.  Pieces of a length are numbered in hash
    buckets, so one very common length does not go to one task.  Repeated rows each get a
    place.  An empty table gives an empty result.
    """
    shared_dir(pieces.sparkSession)
    columns = pieces.columns
    kept = pieces.drop("sequence_id", "offset").checkpoint()
    counts = {r["length"]: r["n"] for r in kept.groupBy("length").agg(F.count("*").alias("n")).collect()}
    buckets = 64 + sum(counts.values()) // pieces_per_task
    places, sequence = [], 0
    taken = dict.fromkeys(counts, 0)
    for times, used in plan_sequences(counts, capacity):
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            places.append((length, taken[length], taken[length] + times * n, n, sequence, offset))
            taken[length] += times * n
            offset += length * n
        sequence += times
    places = kept.sparkSession.createDataFrame(
        places, "__length bigint, __first bigint, __past bigint, __each bigint, __sequence bigint, __at bigint")
    names = kept.columns
    dealt = kept.withColumn("__bucket", F.pmod(F.xxhash64(*names), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "__bucket").agg(F.count("*").alias("__n"))
              .select("length", "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    nth = F.row_number().over(Window.partitionBy("length", "__bucket").orderBy(*names)) - 1
    ranked = (dealt.withColumn("__nth", nth).join(starts, ["length", "__bucket"])
              .withColumn("__nth", F.col("__nth") + F.col("__start")))
    # The table of places has at most a few rows for each of the `capacity` lengths.
    placed = ranked.join(F.broadcast(places), (F.col("length") == F.col("__length")) & (F.col("__nth") >= F.col("__first"))
                         & (F.col("__nth") < F.col("__past")))
    within = F.col("__nth") - F.col("__first")
    return placed.select(*[c for c in columns if c not in ("sequence_id", "offset")],
                         (F.col("__sequence") + F.floor(within / F.col("__each"))).alias("sequence_id"),
                         (F.col("__at") + F.pmod(within, F.col("__each")) * F.col("length")).alias("offset"))
