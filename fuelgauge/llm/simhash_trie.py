"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

A fingerprint has 64 bits, one per majority vote over the hashes of the text's
word shingles.  Two documents link when their fingerprints differ in at most
``max_bits`` bits.  Linked fingerprints are found by walking a binary trie of all
distinct fingerprints against itself: a pair of nodes carries the number of
differing bits so far and is dropped as soon as that exceeds the budget.

The walk runs twice, once over each order of the two 32-bit halves.  If at most
``max_bits`` bits differ, one half has at most ``max_bits // 2`` of them, so each
walk allows only that many in its leading half, which prunes far earlier.

Spark walks the upper levels (nodes are prefixes, node pairs are joined on them)
until a pair of subtrees is small enough for one task; tasks walk the rest.  A
pair of subtrees that is still too large goes on to deeper levels, so a dense
group of near copies is split rather than sent to one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgauge.llm.components import connected_components
from fuelgauge.llm.grouping import merge_labels
from fuelgauge.session import shared_dir, ship_package, spread_rows

ONE = np.uint64(1)
LEVELS_PER_STEP = 4


def text_fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 for a text without words.

    ASCII letters are lower-cased and words are separated by ASCII white space.  A
    text of fewer words than a shingle counts as one shingle.  A bit is set when
    it is set in more than half of the XXH64 (seed 42) shingle hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    k = min(shingle_words, len(words))
    starts = [0, *(spaces + 1).tolist()][: len(words) - k + 1]
    ends = [*spaces.tolist(), len(joined)][k - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, ends)], ">u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        block = hashes[at:at + 65536]
        votes += np.unpackbits(block.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``(id_col, fp, text_hash)`` for every row: the fingerprint as a signed 64-bit integer, and a hash of the text."""
    ship_package(docs.sparkSession)
    rows = spread_rows(docs.select(id_col, text_col)).withColumn("text_hash", F.xxhash64(text_col))
    schema = rows.select(id_col, F.lit(0).cast("bigint").alias("fp"), "text_hash").schema

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                              np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64)), batch.column(2)],
                                             [id_col, "fp", "text_hash"])

    return rows.mapInArrow(hash_texts, schema)


def trie_links(left: np.ndarray, right: np.ndarray | None, depth: int, differing: int, lead_bits: int,
               max_bits: int, block: int = 1 << 14) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted unsigned fingerprints that differ in at most ``max_bits`` bits.

    All of ``left`` share their first ``depth`` bits, all of ``right`` as well, and
    these two prefixes differ in ``differing`` bits.  At most ``lead_bits`` may
    differ in the first 32 bits.  ``right=None`` joins ``left`` with itself, each pair
    once.  Node pairs are walked in blocks, so memory stays bounded.
    """
    alone = right is None
    right = left if alone else right
    stack = [(depth, np.array([[0, len(left), 0, len(right), differing]], np.int64))]
    while stack:
        depth, nodes = stack.pop()
        if len(nodes) > block:
            stack += [(depth, nodes[i:i + block]) for i in range(0, len(nodes), block)]
            continue
        a0, a1, b0, b1, diff = nodes.T
        small = (a1 - a0) * (b1 - b0) <= 16 if depth < 64 else np.ones(len(nodes), bool)
        if small.any():
            s = nodes[small]
            na, nb = s[:, 1] - s[:, 0], s[:, 3] - s[:, 2]
            size = na * nb
            which = np.repeat(np.arange(len(s)), size)
            nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            i, j = s[which, 0] + nth // nb[which], s[which, 2] + nth % nb[which]
            bits = left[i] ^ right[j]
            near = (np.bitwise_count(bits) <= max_bits) & (np.bitwise_count(bits >> np.uint64(32)) <= lead_bits)
            if alone:
                near &= i < j
            if near.any():
                yield i[near], j[near]
            nodes = nodes[~small]
            if not len(nodes):
                continue
            a0, a1, b0, b1, diff = nodes.T
        shift = np.uint64(63 - depth)
        am = np.clip(np.searchsorted(left, ((left[a0] >> shift) | ONE) << shift), a0, a1)
        bm = np.clip(np.searchsorted(right, ((right[b0] >> shift) | ONE) << shift), b0, b1)
        same = (a0 == b0) & (a1 == b1) if alone else np.zeros(len(nodes), bool)
        children = np.concatenate([
            np.stack([a0, am, b0, bm, diff], 1),
            np.stack([am, a1, bm, b1, diff], 1),
            np.stack([a0, am, bm, b1, diff + 1], 1),
            np.stack([am, a1, b0, bm, diff + 1], 1)[~same],
        ])
        budget = lead_bits if depth < 32 else max_bits
        live = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3]) & (children[:, 4] <= budget)
        if live.any():
            stack.append((depth + 1, children[live]))


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("bigint")


def _node_pairs(keys: DataFrame, lead_bits: int, max_bits: int, task_rows: int, n_keys: int):
    """Pairs of subtrees by depth: yields (depth, pairs(turn, a, b, diff)), each small enough for one task."""
    shared_dir(keys.sparkSession)
    depth = min(32, max(0, math.ceil(math.log2(max(1.0, 2 * n_keys / task_rows)))))
    nodes = keys.groupBy("turn", _prefix(depth).alias("a")).agg(F.count("*").alias("na"))
    flips = [0]
    for _ in range(lead_bits):
        flips = sorted({f ^ (1 << bit) for f in flips for bit in range(depth)} | set(flips))
    pairs = (nodes.withColumn("flip", F.explode(F.array(*[F.lit(f).cast("bigint") for f in flips])))
             .withColumn("b", F.col("a").bitwiseXOR(F.col("flip"))).where("a <= b")
             .join(nodes.select("turn", F.col("a").alias("b"), F.col("na").alias("nb")), ["turn", "b"])
             .select("turn", "a", "b", F.bit_count("flip").alias("diff"), (F.col("na") + F.col("nb")).alias("n"))
             .checkpoint())
    while True:
        yield depth, pairs.where(F.lit(depth >= 64) | (F.col("n") <= 2 * task_rows))
        if depth >= 64:
            return
        wide = pairs.where(F.col("n") > 2 * task_rows)
        if wide.isEmpty():
            return
        step = min(LEVELS_PER_STEP, 64 - depth)
        depth += step
        nodes = keys.groupBy("turn", _prefix(depth).alias("node")).agg(F.count("*").alias("rows")).withColumn(
            "parent", F.shiftright("node", step) if depth < 64 else F.shiftrightunsigned("node", step))
        side = lambda name: nodes.select("turn", F.col("parent").alias(name), F.col("node").alias(f"{name}_node"),
                                         F.col("rows").alias(f"n{name}"))
        budget = lead_bits if depth <= 32 else max_bits
        pairs = (wide.join(side("a"), ["turn", "a"]).join(side("b"), ["turn", "b"])
                 .where("a != b or a_node <= b_node")
                 .withColumn("diff", F.col("diff") + F.bit_count(
                     F.col("a_node").bitwiseXOR(F.col("b_node")).bitwiseAND(F.lit((1 << step) - 1))))
                 .where(F.col("diff") <= budget)
                 .select("turn", F.col("a_node").alias("a"), F.col("b_node").alias("b"), "diff",
                         (F.col("na") + F.col("nb")).alias("n"))
                 .checkpoint())


def link_fingerprints(fps: DataFrame, max_bits: int = 4, task_rows: int = 1 << 17) -> DataFrame:
    """``(src, dst)`` links that connect all fingerprints within ``max_bits`` bits of each other.

    ``fps`` has one column ``fp``.  Within one task the links of a group are reduced
    to one per fingerprint, so dense groups do not emit all their pairs.
    ``task_rows`` bounds the fingerprints that one task walks.
    """
    ship_package(fps.sparkSession)
    lead_bits = max_bits // 2
    distinct = fps.where("fp is not null").select("fp").distinct()
    swapped = F.shiftleft("fp", 32).bitwiseOR(F.shiftrightunsigned("fp", 32))
    turns = F.array(F.struct(F.lit(0).alias("turn"), F.col("fp").alias("key")),
                    F.struct(F.lit(1).alias("turn"), swapped.alias("key")))
    keys = distinct.select(F.inline(turns))
    members = None
    for depth, pairs in _node_pairs(keys, lead_bits, max_bits, task_rows, distinct.count()):
        ends = F.when(F.col("a") == F.col("b"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
        sides = pairs.withColumn("side", F.explode(ends)).withColumn(
            "node", F.when(F.col("side") == 0, F.col("a")).otherwise(F.col("b")))
        part = (keys.withColumn("node", _prefix(depth)).join(sides, ["turn", "node"])
                .select("turn", F.lit(depth).alias("depth"), "a", "b", "diff", "side", "key"))
        members = part if members is None else members.unionByName(part)

    def walk(group: pd.DataFrame) -> pd.DataFrame:
        first = group.iloc[0]
        keys = group["key"].to_numpy().view(np.uint64)
        left = np.sort(keys[group["side"].to_numpy() == 0])
        right = None if first["a"] == first["b"] else np.sort(keys[group["side"].to_numpy() == 1])
        every = left if right is None else np.concatenate([left, right])
        shift = 0 if right is None else len(left)
        labels = np.arange(len(every))
        for i, j in trie_links(left, right, int(first["depth"]), int(first["diff"]), lead_bits, max_bits):
            merge_labels(labels, i, j + shift)
        linked = np.flatnonzero(labels != np.arange(len(every)))
        if first["turn"]:
            every = (every << np.uint64(32)) | (every >> np.uint64(32))
        return pd.DataFrame({"src": every[linked].view(np.int64), "dst": every[labels[linked]].view(np.int64)})

    return members.groupBy("turn", "depth", "a", "b").applyInPandas(walk, "src bigint, dst bigint")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                          max_bits: int = 4, task_rows: int = 1 << 17) -> DataFrame:
    """``(id_col, fp, component_id, text_hash)`` for every row of ``docs``; other columns are not read.

    ``component_id`` is the smallest id among all documents reachable over links.
    Null and empty texts have fingerprint 0 and link like any other.  Repeated rows
    each get a row.  A null id takes part but never names a component; a component
    of null ids only has a null name.  An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    hashed = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    groups = hashed.groupBy("fp").agg(F.min(id_col).alias("first_id"))
    parts = connected_components(link_fingerprints(groups, max_bits, task_rows))
    named = (groups.join(parts, groups["fp"] == parts["node"], "left")
             .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fp = named.join(smallest, "component").select("fp", "component_id")
    return hashed.join(by_fp, "fp").select(id_col, "fp", "component_id", "text_hash")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows with a null id are all kept, as nothing tells them apart.  Of rows that share an id
    each is judged by its own text, so a text goes only where a near copy of it stays.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    copies = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("__id"), "text_hash").distinct()
    return docs.join(copies, (F.col(id_col) == F.col("__id")) & (F.xxhash64(docs[text_col]) == copies["text_hash"]), "left_anti")
