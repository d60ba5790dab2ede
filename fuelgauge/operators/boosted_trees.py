"""Gradient-boosted regression trees for squared error as Spark jobs.

* Bins: every input is cut into at most ``max_bins`` ranges, so a split is a choice between few cuts.
* Grow: the rows are kept as blocks of small codes with their residuals.  For each level of a tree every task adds
  up its residuals by node and bin; these sums, whose size depends on the bins and not on the rows, give the best splits.
* Tasks: all trees grow in one barrier stage, whose tasks keep their rows and add up their sums through files in the
  shared folder.  Where that can't be, the rows are in Spark's cache and each level is a job; the trees are the same.
* Samples: whether a tree uses a row follows from the row's content hash and the seed, and each tree has its
  own inputs, so neither depends on how the rows are partitioned.
"""

from __future__ import annotations

import os
import tempfile
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, BarrierTaskContext, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgauge.session import mounted_dir, shared_dir, ship_package, spread_rows, task_slots

#: Cuts are quantiles of about so many rows, picked by content hash.
CUT_ROWS = 200_000
BLOCK_ROWS = 1 << 17
#: A task picks rows from pieces of this size and counts about so many at once.
PIECE_ROWS, COUNT_ROWS = 1 << 14, 1 << 16
#: A task has about so many rows at least, as each level costs time for every task, and so many at most.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 50_000, 20_000_000
#: The same where each level is a job, which costs more.
LEAST_JOB_ROWS = 250_000
#: Seconds between two looks for another task's sums.
PAUSE = 0.001
#: Inputs are counted together as long as they have at most so many combinations of bins.
JOINT_BINS = 4096
#: Rows are drawn by keys below this number.
KEYS = 1 << 16
#: A cut that no bin exceeds: all rows of a node that is not split go left.
NO_SPLIT = 255
#: The residuals' lineage is cut after so many trees.
CHECKPOINT_TREES = 50
TREE_SCHEMA = "tree int, feature array<int>, cut array<int>, value array<double>, gain array<double>"
INPUT_SCHEMA = "position int, name string, fill double, cuts array<double>, importance double"


def _codes(columns: Sequence[np.ndarray], fill: Sequence[float], cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Bin of each value, one row per entry; missing values count as ``fill``."""
    codes = np.empty((len(columns[0]), len(columns)), np.uint8)
    for i, column in enumerate(columns):
        codes[:, i] = np.searchsorted(cuts[i], np.where(np.isnan(column), fill[i], column))
    return codes


def _joint_groups(sizes: Sequence[int]) -> list[list[int]]:
    """Inputs whose bins are counted together, by first fit of the largest."""
    groups: list[list[int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = (g for g in groups if np.prod([sizes[j] for j in g]) * sizes[i] <= JOINT_BINS)
        group = next(fitting, None)
        if group is None:
            groups.append([i])
        else:
            group.append(i)
    return groups


@dataclass
class _Tree:
    """A tree, or the levels of it that are grown: input and cut by node, value by leaf; ``salt`` draws its rows."""

    salt: int
    inputs: list[int]
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray | None = None


@dataclass
class _Bins:
    """How the bins of all inputs (``sizes``) are packed into few codes: one for each of the ``groups``."""

    sizes: list[int]
    groups: list[list[int]]

    def shape(self, group: int) -> list[int]:
        return [self.sizes[i] for i in self.groups[group]]

    def pack(self, codes: np.ndarray) -> np.ndarray:
        """One row of codes for each group."""
        return np.stack([np.ravel_multi_index([codes[:, i] for i in g], self.shape(k)) for k, g in enumerate(self.groups)]).astype(
            np.uint16)

    def open_ends(self, feature: np.ndarray, cut: np.ndarray, levels: int) -> dict[int, np.ndarray]:
        """For each group's codes the nodes at depth ``levels`` (at most 6) that they leave open, as bits.

        A row that goes right at a node can't end below its left child.  Of the ends that no node rules
        out, the leftmost is the row's.
        """
        ends = 2 ** levels
        open_ends = [np.full(self.shape(k), 2 ** ends - 1, np.uint64) for k in range(len(self.groups))]
        group_of = {i: k for k, g in enumerate(self.groups) for i in g}
        for level in range(levels):
            below = ends >> level
            for at in range(2 ** level):
                node = 2 ** level - 1 + at
                if cut[node] != NO_SPLIT:
                    k = group_of[int(feature[node])]
                    right = [slice(None)] * len(self.groups[k])
                    right[self.groups[k].index(int(feature[node]))] = slice(int(cut[node]) + 1, None)
                    left_ends = (2 ** (below // 2) - 1) << (at * below)
                    open_ends[k][tuple(right)] &= np.uint64(~left_ends & (2 ** 64 - 1))
        # Half as many bytes are read faster; they do for all levels but the last.
        return {k: table.ravel().astype(np.uint32 if ends <= 32 else np.uint64)
                for k, table in enumerate(open_ends) if (table != 2 ** ends - 1).any()}

    def counted(self, blocks: Iterator[tuple], tree: _Tree, level: int, place: np.ndarray, subsample: float,
                groups: list[int]) -> Iterator[tuple]:
        """The drawn rows in nodes with a ``place`` that is not negative: place, residual and the codes of ``groups``.

        Rows are picked in pieces that stay in the processor's cache and handed on together, in arrays that are used again.
        """
        open_ends = self.open_ends(tree.feature, tree.cut, level)
        drawn = _drawn(np.arange(KEYS), tree.salt, subsample)
        most = COUNT_ROWS + PIECE_ROWS
        at, residuals, codes = np.empty(most, int), np.empty(most), {k: np.empty(most, np.uint16) for k in groups}
        held = 0
        for packed, residual, key in blocks:
            for start in range(0, len(key), PIECE_ROWS):
                piece = slice(start, start + PIECE_ROWS)
                places = place.take(_ends(packed[:, piece], open_ends), mode="clip")
                rows = np.flatnonzero(drawn.take(key[piece], mode="clip") & (places >= 0))
                new = slice(held, held + len(rows))
                places.take(rows, mode="clip", out=at[new])
                residuals[new] = residual[piece].take(rows, mode="clip")
                for k, found in codes.items():
                    packed[k, piece].take(rows, mode="clip", out=found[new])
                held = new.stop
                if held >= COUNT_ROWS:
                    yield at[:held], residuals[:held], {k: found[:held] for k, found in codes.items()}
                    held = 0
        yield at[:held], residuals[:held], {k: found[:held] for k, found in codes.items()}

    def sums(self, blocks: Iterator[tuple], tree: _Tree, level: int, slot: np.ndarray, subsample: float) -> np.ndarray:
        """Number of drawn rows and their residuals by slot and bin; nodes without a slot (-1) are left out."""
        slots = slot.max() + 1
        # Each slot has room for the most joint bins, so a row's place begins alike for all groups.
        totals = {k: np.zeros((2, slots * JOINT_BINS)) for k, g in enumerate(self.groups) if set(g) & set(tree.inputs)}
        for at, residual, codes in self.counted(blocks, tree, level, slot * JOINT_BINS, subsample, list(totals)):
            for k, total in totals.items():
                bins = at + codes[k]
                total[0] += np.bincount(bins, minlength=total.shape[1])
                total[1] += np.bincount(bins, residual, total.shape[1])
        starts = np.concatenate([[0], np.cumsum(self.sizes)])
        out = np.zeros((2, slots, starts[-1]))
        for k, total in totals.items():
            cube = total.reshape(2, slots, JOINT_BINS)[:, :, :np.prod(self.shape(k))].reshape(2, slots, *self.shape(k))
            for axis, i in enumerate(self.groups[k], 2):
                out[:, :, starts[i]:starts[i + 1]] = cube.sum(axis=tuple(a for a in range(2, cube.ndim) if a != axis))
        return out


def _ends(packed: np.ndarray, open_ends: dict[int, np.ndarray]) -> np.ndarray:
    """In which of a level's nodes, numbered from 0, each row is: the lowest bit that all groups leave open."""
    if not open_ends:
        return np.zeros(packed.shape[1], int)
    left = None
    for k, table in open_ends.items():
        found = table.take(packed[k], mode="clip")
        left = found if left is None else np.bitwise_and(left, found, out=left)
    left &= ~left + left.dtype.type(1)
    # The exponent of a power of two is the place of its bit.
    if left.dtype == np.uint32:
        return (left.astype(np.float32).view(np.int32) >> 23) - 127
    return (left.astype(float).view(np.int64) >> 52) - 1023


def _drawn(key: np.ndarray, salt: int, subsample: float) -> np.ndarray:
    """Whether a tree uses each row."""
    mixed = (key.astype(np.uint32) ^ np.uint32(salt)) * np.uint32(0x9E3779B1)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77)
    return (mixed ^ (mixed >> np.uint32(13))) < subsample * 2.0 ** 32


def _best_splits(sums: np.ndarray, inputs: Sequence[int], starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each node the best input and cut, its gain, and the rows and residuals on either side.

    ``sums`` holds rows and residuals by node and bin; the bins of input ``i`` begin at ``starts[i]``.
    """
    first = slice(starts[inputs[0]], starts[inputs[0] + 1])
    n, s = sums[0, :, first].sum(axis=1), sums[1, :, first].sum(axis=1)
    gains, lefts = [], []
    for i in inputs:
        left = sums[:, :, starts[i]:starts[i + 1]].cumsum(axis=2)
        right = np.stack([n, s])[:, :, None] - left
        possible = (left[0] > 0.5) & (right[0] > 0.5)
        score = left[1] ** 2 / np.maximum(left[0], 1) + right[1] ** 2 / np.maximum(right[0], 1)
        gains.append(np.where(possible, score - (s ** 2 / np.maximum(n, 1))[:, None], 0.0))
        lefts.append(left)
    gain, left = np.concatenate(gains, axis=1), np.concatenate(lefts, axis=2)
    # Of cuts that part the rows alike the first counts, whatever the rounding of their sums.
    best = np.argmax(gain >= gain.max(axis=1, keepdims=True) * (1 - 1e-9), axis=1)
    nodes = np.arange(len(n))
    feature = np.concatenate([np.full(starts[i + 1] - starts[i], i) for i in inputs])[best]
    split = gain[nodes, best] > 1e-12 * np.maximum(1.0, s ** 2 / np.maximum(n, 1))
    cut = np.where(split, np.concatenate([np.arange(starts[i + 1] - starts[i]) for i in inputs])[best], NO_SPLIT)
    whole = np.stack([n, s])
    went_left = np.where(split, left[:, nodes, best], whole)
    return feature, cut, np.where(split, gain[nodes, best], 0.0), went_left, whole - went_left


class _CachedRows:
    """Blocks in Spark's cache; each level of a tree is a job."""

    def __init__(self, rows: RDD, bins: _Bins, subsample: float):
        self.rows, self.bins, self.subsample = rows.persist(StorageLevel.MEMORY_AND_DISK_DESER), bins, subsample
        self.before: RDD | None = None
        self.lowered = 0

    def sums(self, tree: _Tree, level: int, slot: np.ndarray) -> np.ndarray:
        bins, subsample = self.bins, self.subsample
        return np.sum(self.rows.mapPartitions(lambda blocks: [bins.sums(blocks, tree, level, slot, subsample)]).collect(), axis=0)

    def lower(self, tree: _Tree) -> None:
        # The rows with the residuals of the tree before are in the cache since this tree's first level.
        self.free()
        self.before, self.rows = self.rows, self.rows.map(_lowered(self.bins, tree)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.lowered += 1
        if self.lowered % CHECKPOINT_TREES == 0:
            self.rows.checkpoint()

    def free(self) -> None:
        if self.before is not None:
            self.before.unpersist()


class _TaskRows:
    """Blocks of one of several tasks that run at the same time and take the same steps.

    Each task writes its sums to ``folder`` and reads those of all others, so every task finds the same splits.
    """

    def __init__(self, blocks: Iterator[tuple], bins: _Bins, subsample: float, folder: str, task: int, tasks: int):
        self.blocks, self.bins, self.subsample = list(blocks), bins, subsample
        self.folder, self.task, self.tasks = folder, task, tasks
        self.step = 0

    def _path(self, step: int, task: int) -> str:
        return f"{self.folder}/{step}-{task}.npy"

    def sums(self, tree: _Tree, level: int, slot: np.ndarray) -> np.ndarray:
        own = self.bins.sums(iter(self.blocks), tree, level, slot, self.subsample)
        if self.tasks == 1:
            return own
        self.step += 1
        unfinished = f"{self.folder}/{self.step}-{self.task}.part.npy"
        np.save(unfinished, own)
        os.rename(unfinished, self._path(self.step, self.task))
        total = np.sum([own if task == self.task else self._read(task) for task in range(self.tasks)], axis=0)
        # Who has written this step's sums has read all of the step before.
        if self.step > 1:
            os.remove(self._path(self.step - 1, self.task))
        return total

    def _read(self, task: int) -> np.ndarray:
        while True:
            try:
                return np.load(self._path(self.step, task))
            except FileNotFoundError:
                time.sleep(PAUSE)

    def lower(self, tree: _Tree) -> None:
        self.blocks = list(map(_lowered(self.bins, tree), self.blocks))


def _grow_tree(rows: _CachedRows | _TaskRows, bins: _Bins, tree: _Tree, depth: int, rate: float) -> np.ndarray:
    """Find the splits and values of ``tree`` from the rows' residuals; returns the gain by node."""
    starts = np.concatenate([[0], np.cumsum(bins.sizes)])
    gain = np.zeros(2 ** depth - 1)
    parents = smaller = None
    for level in range(depth):
        width = 2 ** level
        # Only the smaller child of each node is counted; the other has the rest.
        counted = np.array([0]) if parents is None else 2 * np.arange(width // 2) + smaller
        slot = np.full(width, -1)
        slot[counted] = np.arange(len(counted))
        found = rows.sums(tree, level, slot)
        sums = np.empty((2, width, starts[-1]))
        sums[:, counted] = found
        if parents is not None:
            sums[:, counted ^ 1] = parents - found
        here = slice(width - 1, 2 * width - 1)
        tree.feature[here], tree.cut[here], gain[here], left, right = _best_splits(sums, tree.inputs, starts)
        parents, smaller = sums, (right[0] < left[0]).astype(int)
    sides = np.stack([left, right], axis=2).reshape(2, -1)
    tree.value = rate * sides[1] / np.maximum(sides[0], 1)
    return gain


def _boost(rows: _CachedRows | _TaskRows, bins: _Bins, trees: int, depth: int, rate: float, colsample: float, seed: int) -> list[tuple]:
    """Grow all trees, each on what the ones before it leave."""
    rng = np.random.default_rng(seed)
    grown = []
    for number in range(trees):
        inputs = sorted(rng.choice(len(bins.sizes), max(1, int(colsample * len(bins.sizes))), replace=False).tolist())
        tree = _Tree(int(rng.integers(2 ** 32)), inputs, np.zeros(2 ** depth - 1, int), np.full(2 ** depth - 1, NO_SPLIT))
        gain = _grow_tree(rows, bins, tree, depth, rate)
        grown.append((number, tree.feature, tree.cut, tree.value, gain))
        rows.lower(tree)
    return grown


def _boost_in_one_stage(rows: RDD, bins: _Bins, subsample: float, shared: str, *params) -> list[tuple]:
    """``_boost`` in one barrier stage, each task with its own partition of ``rows``."""
    tasks = rows.getNumPartitions()
    with tempfile.TemporaryDirectory(prefix="trees-", dir=shared) as folder:

        def boost(blocks: Iterator[tuple]) -> list[tuple]:
            context = BarrierTaskContext.get()
            # If the stage is run again, its tasks meet in another folder.
            place = f"{folder}/{context.allGather(str(context.taskAttemptId()))[0]}"
            os.makedirs(place, exist_ok=True)
            grown = _boost(_TaskRows(blocks, bins, subsample, place, context.partitionId(), tasks), bins, *params)
            return grown if context.partitionId() == 0 else []

        return rows.barrier().mapPartitions(boost).collect()


def _lowered(bins: _Bins, tree: _Tree):
    def lower(block: tuple) -> tuple:
        packed, residual, key = block
        open_ends = bins.open_ends(tree.feature, tree.cut, len(tree.value).bit_length() - 1)
        return packed, residual - tree.value.astype(np.float32).take(_ends(packed, open_ends)), key
    return lower


@dataclass
class BoostedTrees:
    """Fitted trees: ``inputs`` has a row for each input column, ``trees`` one for each tree, ``start`` is the label's mean."""

    inputs: pd.DataFrame
    trees: pd.DataFrame
    start: float

    def save(self, spark: SparkSession, path: str) -> None:
        for name, table, schema in (("inputs", self.inputs, INPUT_SCHEMA), ("trees", self.trees, TREE_SCHEMA),
                                    ("start", pd.DataFrame({"start": [self.start]}), "start double")):
            rows = [tuple(v.tolist() if isinstance(v, np.ndarray) else v for v in row) for row in table.itertuples(index=False)]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "BoostedTrees":
        inputs, trees, start = (spark.read.parquet(f"{path}/{name}") for name in ("inputs", "trees", "start"))
        return BoostedTrees(inputs.orderBy("position").toPandas(), trees.orderBy("tree").toPandas(), start.first()["start"])

    def transform(self, df: DataFrame) -> DataFrame:
        """``df``, which has the input columns, with its ``prediction``."""
        ship_package(df.sparkSession)
        cuts = [np.asarray(c, dtype=float) for c in self.inputs["cuts"]]
        sizes = [len(c) + 1 for c in cuts]
        trees = [tuple(np.asarray(v) for v in (t.feature, t.cut, t.value)) for t in self.trees.itertuples()]
        model = df.sparkSession.sparkContext.broadcast(
            (trees, _Bins(sizes, _joint_groups(sizes)), self.inputs["fill"].tolist(), cuts, self.start))

        @F.pandas_udf("double")
        def prediction(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            trees, bins, fill, cuts, start = model.value
            tables = [(bins.open_ends(feature, cut, len(value).bit_length() - 1), value) for feature, cut, value in trees]
            for columns in batches:
                packed = bins.pack(_codes([c.to_numpy(dtype=float) for c in columns], fill, cuts))
                total = np.full(packed.shape[1], start)
                for open_ends, value in tables:
                    total += value.take(_ends(packed, open_ends))
                yield pd.Series(total)

        return df.withColumn("prediction", prediction(*[F.col(c) for c in self.inputs["name"]]))


def fit_boosted_trees(df: DataFrame, columns: Sequence[str], label: str, key: Column, trees: int = 300, depth: int = 6,
                      rate: float = 0.05, subsample: float = 0.8, colsample: float = 0.8, seed: int = 42,
                      max_bins: int = 64) -> BoostedTrees:
    """Fit trees on the numeric ``columns`` of ``df``; ``key`` is a content hash of its rows.

    Missing inputs count as their column's mean.  Each tree is fitted to what the trees before it leave, on
    ``subsample`` of the rows and ``colsample`` of the inputs, and adds ``rate`` of its leaves' means.
    """
    if depth > 6:
        raise ValueError("trees have at most 6 levels")
    spark = df.sparkSession
    ship_package(spark)
    keyed = df.select(*columns, F.col(label).cast("double").alias("__label"), key.alias("__key"))
    n, start, *means = keyed.agg(F.count("__label"), F.avg("__label"), *[F.avg(c) for c in columns]).first()
    fill, start = [m or 0.0 for m in means], start or 0.0
    seen = keyed.where(F.pmod("__key", F.lit(n // CUT_ROWS + 1)) == 0).select(*columns).toPandas()
    cuts = []
    for c in columns:
        values = np.sort(seen[c].dropna().to_numpy(dtype=float))
        known = np.unique(values)
        cuts.append((known[:-1] + known[1:]) / 2 if len(known) <= max_bins else
                    np.unique(values[np.arange(1, max_bins) * len(values) // max_bins]))

    sizes = [len(c) + 1 for c in cuts]
    bins = _Bins(sizes, _joint_groups(sizes))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            codes = _codes([batch.column(i).to_numpy(zero_copy_only=False).astype(float) for i in range(len(cuts))], fill, cuts)
            # Bits above those that picked rows for the cuts.
            key = (batch.column(len(cuts) + 1).to_numpy() >> 31).astype(np.uint16)
            parts.append((bins.pack(codes), (batch.column(len(cuts)).to_numpy() - start).astype(np.float32), key))
            held += len(key)
            if held >= BLOCK_ROWS:
                yield joined(parts)
                parts, held = [], 0
        if parts:
            yield joined(parts)

    def joined(parts: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([np.concatenate(p, axis=-1).tobytes()], pa.binary()) for p in zip(*parts)],
                                          ["packed", "residual", "key"])

    groups = len(bins.groups)
    shared_dir(spark)
    slots, shared = task_slots(spark), mounted_dir(spark)
    together = shared is not None and n // MOST_TASK_ROWS < slots
    tasks = (max(1, min(slots, n // LEAST_TASK_ROWS)) if together else
             max(1, min(spark.sparkContext.defaultParallelism, n // LEAST_JOB_ROWS), n // MOST_TASK_ROWS))
    rows = spread_rows(keyed).mapInArrow(blocks, "packed binary, residual binary, key binary").repartition(tasks).rdd.map(lambda r: (
        np.frombuffer(r[0], np.uint16).reshape(groups, -1), np.frombuffer(r[1], np.float32), np.frombuffer(r[2], np.uint16)))
    params = trees, depth, rate, colsample, seed
    if together:
        found = _boost_in_one_stage(rows, bins, subsample, shared, *params)
    else:
        cached = _CachedRows(rows, bins, subsample)
        found = _boost(cached, bins, *params)
        cached.free()
    grown = pd.DataFrame(found, columns=["tree", "feature", "cut", "value", "gain"])
    gains = np.zeros(len(columns))
    for feature, gain in zip(grown["feature"], grown["gain"]):
        np.add.at(gains, np.asarray(feature), np.asarray(gain))
    inputs = pd.DataFrame({"position": range(len(columns)), "name": list(columns), "fill": fill, "cuts": cuts,
                           "importance": gains / (gains.sum() or 1.0)})
    return BoostedTrees(inputs, grown, start)
