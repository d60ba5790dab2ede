"""The prefix trie of a set of conversations, with totals over every subtree.

Conversations that start with the same turns share a path of nodes.  A node is known by a
hash of its turns, so the trie is built by grouping.  Subtree totals come from a centroid
decomposition: a node that splits its component into pieces of at most half the weight is
taken out, the total below it is added to the nodes between it and the component's top, and
the pieces go on by themselves.  However deep or wide the trie is, that takes a number of
rounds logarithmic in its size.  Spark splits components that are too large for one task.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelgauge.operators.lookups import broadcast_if_small
from fuelgauge.operators.ordering import global_row_number
from fuelgauge.session import ship_package, work_path

WORD = r"[^\x20\x09-\x0D]+"
TURNS_PER_BLOCK = 10_000
IDS_PER_CHUNK = 500_000


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written below the session's shared folder and read back, which cuts its plan and gives its true size."""
    path = work_path(df.sparkSession, "trie", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _small(df: DataFrame) -> DataFrame:
    return broadcast_if_small(_stored(df))


def number_turns(turns: DataFrame, id_col: str, order: Sequence[Column]) -> DataFrame:
    """``turns`` with ``position`` in its conversation, from 1, and ``turns``, how many it has.

    Positions come from a range sort, so one conversation may hold any part of the rows.
    """
    numbered = global_row_number(turns, [F.col(id_col), *order], "__at")
    spans = numbered.groupBy(F.col(id_col).alias("__id")).agg(F.min("__at").alias("__start"), F.count("*").alias("turns"))
    return numbered.join(spans, F.col(id_col) == F.col("__id")).withColumn(
        "position", F.col("__at") - F.col("__start") + 1).drop("__at", "__start", "__id")


def _prefix_keys(turns: DataFrame) -> DataFrame:
    """``turns(id, position, a, b, ...)`` with (k1, k2), a hash of all turns up to this one, and (p1, p2), that before it.

    The hash is the exclusive or of the turns' hashes ``a`` and ``b``, which hold the position; so long
    conversations can be summed up in blocks.
    """
    blocks = turns.withColumn("block", F.floor((F.col("position") - 1) / TURNS_PER_BLOCK))
    so_far = Window.partitionBy("id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each full block: a small share of the turns.
    carried = (blocks.where(F.col("turns") > TURNS_PER_BLOCK).groupBy("id", "block")
               .agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
               .select("id", "block", F.bit_xor("a").over(earlier).alias("before_a"), F.bit_xor("b").over(earlier).alias("before_b"))
               .where("block > 0"))
    keyed = blocks.withColumns({"k1": F.bit_xor("a").over(so_far), "k2": F.bit_xor("b").over(so_far)}).join(
        _small(carried), ["id", "block"], "left")
    keyed = keyed.withColumns({"k1": F.col("k1").bitwiseXOR(F.coalesce("before_a", F.lit(0))),
                               "k2": F.col("k2").bitwiseXOR(F.coalesce("before_b", F.lit(0)))})
    return keyed.withColumns({"p1": F.col("k1").bitwiseXOR(F.col("a")), "p2": F.col("k2").bitwiseXOR(F.col("b"))}).drop(
        "a", "b", "block", "before_a", "before_b")


def component_totals(parents: Sequence[int], weights: Sequence[int], values: Sequence[Sequence[int]]) -> list[list[int]]:
    """For each column of ``values`` the totals over every node's subtree, by centroid decomposition.

    A node's parent comes before it, or is -1.  ``weights`` are sums of positive weights over each subtree.
    """
    weights, totals = list(weights), [[0] * len(parents) for _ in values]
    trees: dict[int, list[int]] = {}
    side = [-1] * len(parents)
    for i, parent in enumerate(parents):
        side[i] = i if parent < 0 else side[parent]
        trees.setdefault(side[i], []).append(i)
    open_parts = list(trees.values())
    while open_parts:
        part = open_parts.pop()
        top, whole = part[0], weights[part[0]]
        if len(part) == 1:
            for total, value in zip(totals, values):
                total[top] += value[top]
            continue
        # Nodes with over half the weight below them lie on one path, and its end splits the component.
        path = [i for i in part if 2 * weights[i] > whole]
        centre = path.pop()
        pieces: dict[int, list[int]] = {-1: []}
        side[top] = -1
        for i in part:
            if i != top:
                side[i] = i if parents[i] == centre else side[parents[i]]
            if i != centre:
                pieces.setdefault(side[i], []).append(i)
        above = pieces.pop(-1)
        for total, value in zip(totals, values):
            below = value[centre] + sum(value[i] for piece in pieces.values() for i in piece)
            for i in (*path, centre):
                total[i] += below
        for i in path:
            weights[i] -= weights[centre]
        open_parts += pieces.values()
        if above:
            open_parts.append(above)
    return totals


def subtree_totals(nodes: DataFrame, steps: DataFrame, values: Sequence[str], task_weight: int = 200_000) -> DataFrame:
    """``(k1, k2)`` of every node with the totals of ``values`` over its subtree, under the same names.

    ``nodes`` has a node's key (k1, k2), its parent's (p1, p2; null at the root), an ``id`` of a
    conversation through it, its ``depth``, and ``weight``, the turns of all conversations in its
    subtree.  ``steps(id, depth, k1, k2, p1, p2)`` tells the nodes that each conversation passes.
    Components of more than ``task_weight`` are split by Spark, all others within tasks.
    """
    spark = nodes.sparkSession
    ship_package(spark)
    sums = [f"{v}_total" for v in values]
    whole = nodes.agg(F.max("weight")).first()[0] or 0
    left = nodes.select("k1", "k2", "p1", "p2", "id", "depth", "weight", *values, F.lit(0).cast("bigint").alias("t1"),
                        F.lit(0).cast("bigint").alias("t2"), *[F.lit(0).cast("bigint").alias(s) for s in sums])
    finished = []
    passed = steps.select(F.col("id").alias("__id"), F.col("depth").alias("__depth"), F.col("k1").alias("n1"),
                          F.col("k2").alias("n2"), F.col("p1").alias("q1"), F.col("p2").alias("q2"))
    largest = whole
    while largest > task_weight:
        # There are at most whole / task_weight components of this size, so their tables are small.
        large = left.groupBy("t1", "t2").agg(F.max("weight").alias("all")).where(F.col("all") > task_weight)
        inside = left.join(_small(large), ["t1", "t2"], "left")
        centres = (inside.where(2 * F.col("weight") > F.col("all")).groupBy("t1", "t2").agg(
            F.max_by(F.struct("k1", "k2", "depth", "weight"), "depth").alias("c")))
        placed = inside.join(_small(centres), ["t1", "t2"], "left")
        under = placed.where("depth > c.depth").join(
            passed, (F.col("id") == F.col("__id")) & (F.col("c.depth") + 1 == F.col("__depth")), "left")
        under = under.withColumn("below", F.coalesce((F.col("q1") == F.col("c.k1")) & (F.col("q2") == F.col("c.k2")), F.lit(False)))
        rest = placed.where("c is null or depth <= c.depth").withColumns({
            "below": F.lit(False), "n1": F.lit(None).cast("bigint"), "n2": F.lit(None).cast("bigint")})
        placed = under.select(*rest.columns).union(rest).withColumn("centre", F.coalesce(
            (F.col("k1") == F.col("c.k1")) & (F.col("k2") == F.col("c.k2")), F.lit(False)))
        placed = _stored(placed)
        totals = placed.where("below or centre").groupBy("t1", "t2").agg(*[F.sum(v).alias(f"__{v}") for v in values])
        on_path = F.coalesce(2 * F.col("weight") > F.col("all"), F.lit(False))
        moved = _stored(placed.join(_small(totals), ["t1", "t2"], "left").select(
            "k1", "k2", "p1", "p2", "id", "depth",
            F.when(on_path & ~F.col("centre"), F.col("weight") - F.col("c.weight")).otherwise(F.col("weight")).alias("weight"),
            *values, F.when(F.col("below"), F.col("n1")).otherwise(F.col("t1")).alias("t1"),
            F.when(F.col("below"), F.col("n2")).otherwise(F.col("t2")).alias("t2"),
            *[F.when(on_path, F.col(s) + F.col(f"__{v}")).otherwise(F.col(s)).alias(s) for s, v in zip(sums, values)],
            "centre"))
        finished.append(moved.where("centre").select("k1", "k2", *sums))
        left = moved.where("not centre").drop("centre")
        largest = left.agg(F.max("weight")).first()[0] or 0

    def within_task(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("depth", kind="stable")
        columns = {c: rows[c].tolist() for c in ("k1", "k2", "p1", "p2", "t1", "t2")}
        keys = list(zip(columns["k1"], columns["k2"]))
        tops = list(zip(columns["t1"], columns["t2"]))
        place = {key: i for i, key in enumerate(keys)}
        parents = [-1 if key == top else place.get(above, -1) for key, top, above in zip(
            keys, tops, zip(columns["p1"], columns["p2"]))]
        found = component_totals(parents, rows["weight"].tolist(), [rows[v].tolist() for v in values])
        return pd.DataFrame({"k1": columns["k1"], "k2": columns["k2"],
                             **{s: rows[s].to_numpy() + total for s, total in zip(sums, found)}})

    buckets = max(1, math.ceil(2 * whole / task_weight))
    schema = ", ".join(["k1 bigint", "k2 bigint", *[f"`{s}` bigint" for s in sums]])
    # The root has no parent; no key is looked up for it, as it is always a component's top.
    done = (left.fillna(0, ["p1", "p2"]).groupBy(F.pmod(F.xxhash64("t1", "t2"), F.lit(buckets)).alias("bucket"))
            .applyInPandas(within_task, schema))
    for part in finished:
        done = done.union(part)
    return done.select("k1", "k2", *[F.col(s).alias(v) for s, v in zip(sums, values)])


def id_list_digests(members: DataFrame) -> DataFrame:
    """``(k1, k2, sha256)`` for ``members(k1, k2, id)``: the SHA-256 of each group's ids in order, joined by commas.

    Ids are sorted by range and joined to chunks of text, and a group's chunks pass through one
    hash after the other, so no task holds a whole group.
    """
    ship_package(members.sparkSession)
    order = ["k1", "k2", "id"]

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["k1", "k2", "first", "ids"]
        done, key, first, ids = [], None, None, []
        for batch in batches:
            for k1, k2, member in zip(*(c.to_pylist() for c in batch.columns)):
                if (k1, k2) != key or len(ids) >= IDS_PER_CHUNK:
                    if ids:
                        done.append((*key, first, ",".join(ids)))
                    key, first, ids = (k1, k2), member, []
                ids.append(str(member))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
                done = []
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, first, ",".join(ids))], names)

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, key, digest = ["k1", "k2", "sha256"], None, None
        for batch in batches:
            done = []
            for k1, k2, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (k1, k2) == key:
                    digest.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (k1, k2), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, digest.hexdigest())], names)

    kind = members.schema["id"].dataType.simpleString()
    chunks = members.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        join_ids, f"k1 bigint, k2 bigint, first {kind}, ids string")
    return chunks.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "first").mapInArrow(
        hash_chunks, "k1 bigint, k2 bigint, sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text", task_weight: int = 200_000) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the empty one, the root.

    Two turns are the same if role and text are; null ones count as empty.  Turns are ordered by
    ``turn_col``, null first, then by role and text.  Returned are

    * ``conv_id`` (the smallest member's id) and ``depth`` (turns), which name the node,
    * ``parent_conv_id``, null for the root,
    * ``n_convs``: conversations that start like this, ``n_children``, and ``n_leaves``: the
      nodes without children in the subtree, which includes its top,
    * ``saved_tokens``: words that need not be processed again, over the subtree, if each
      shared turn is read once,
    * ``ends_sha256``: the SHA-256 of the ids, joined by commas in order, of the conversations that end here.

    ``conversations`` may name further ids, in ``id_col``, that have no turns: they are members of the
    root.  Rows with a null id are left out, repeated rows are turns like any other, and other
    columns are not read.  Without any conversation the result is empty.
    """
    said = [F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))]
    slim = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), said[0].alias("role"), F.xxhash64(*said).alias("h"),
        F.xxhash64(F.lit(1), said[1], said[0]).alias("g"), F.regexp_count(said[1], F.lit(WORD)).cast("bigint").alias("words"),
        F.substring(said[1], 1, 40).alias("start"))
    order = [F.col("turn").asc_nulls_first(), *map(F.col, ("role", "start", "h", "g"))]
    numbered = number_turns(slim, "id", order).select(
        "id", "position", "turns", "words", F.xxhash64("position", "h", "g").alias("a"), F.xxhash64("g", "position", "h").alias("b"))
    rows = _stored(_prefix_keys(numbered))
    ids = rows.select("id").where("position = 1")
    if conversations is not None:
        ids = ids.union(conversations.where(F.col(id_col).isNotNull()).select(id_col)).distinct()
    ids = _stored(ids)

    nodes = rows.groupBy("k1", "k2").agg(
        F.first("p1").alias("p1"), F.first("p2").alias("p2"), F.min("id").alias("id"), F.first("position").alias("depth"),
        F.count("*").alias("n_convs"), F.sum(F.col("turns") - F.col("position") + 1).alias("weight"), F.first("words").alias("words"))
    none = F.lit(None).cast("bigint")
    root = (ids.agg(F.min("id").alias("id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .crossJoin(rows.agg((F.count("*") + 1).alias("weight")))
            .select(F.lit(0).cast("bigint").alias("k1"), F.lit(0).cast("bigint").alias("k2"), none.alias("p1"), none.alias("p2"), "id",
                    F.lit(0).cast("bigint").alias("depth"), "n_convs", "weight", F.lit(0).cast("bigint").alias("words")))
    nodes = _stored(nodes.select(*root.columns).union(root))
    children = nodes.groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count("*").alias("n_children"))
    nodes = _stored(nodes.join(children, ["k1", "k2"], "left").fillna(0, ["n_children"]).withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("bigint"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}))
    steps = rows.select("id", F.col("position").alias("depth"), "k1", "k2", "p1", "p2")
    totals = subtree_totals(nodes, steps, ["n_leaves", "saved_tokens"], task_weight)

    ends = rows.where("position = turns").select("k1", "k2", "id")
    silent = ids.join(ends.select("id"), "id", "left_anti").select(
        F.lit(0).cast("bigint").alias("k1"), F.lit(0).cast("bigint").alias("k2"), "id")
    digests = id_list_digests(ends.union(silent))
    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("id").alias("parent_id"))
    return (nodes.drop("n_leaves", "saved_tokens").join(parents, ["p1", "p2"], "left").join(totals, ["k1", "k2"])
            .join(digests, ["k1", "k2"], "left")
            .select(F.col("id").alias("conv_id"), "depth", F.col("parent_id").alias("parent_conv_id"), "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
