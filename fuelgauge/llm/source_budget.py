"""Mixing a corpus to target weights over a tree such as domain, language, source.

The token budget flows from the root to the leaves in proportion to the weights.
A node that holds fewer tokens than its share leaves the rest to its siblings, and
only what a whole family lacks goes back to the families beside it.  Each leaf then
gives whole passes over its documents (epochs) and, for what is left, the first
documents of one more pass in a seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelgauge.operators.lookups import broadcast_if_small
from fuelgauge.session import shared_dir

SEPARATOR = "\u001f"
ORDER_BITS = 63
#: A leaf's order is summed up in two steps of so many bits each.
BUCKET_BITS = 8


def word_count(text_col: str = "text") -> Column:
    """Runs of non-white-space characters in a text; 0 for a null text."""
    trimmed = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"^\s+", "")
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(F.rtrim(trimmed), r"\s+"))).cast("bigint")


def _weight(levels: Sequence[str], weights: Mapping[tuple[str, ...], float]) -> Column:
    """The weight of the node named by ``levels``; 1 where none is given."""
    own = {path: w for path, w in weights.items() if len(path) == len(levels)}
    if not own:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for path, w in own.items() for x in (SEPARATOR.join(path), float(w))])
    return F.coalesce(table[F.concat_ws(SEPARATOR, *levels)], F.lit(1.0))


def _whole_budget(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float],
                  max_epochs: int) -> DataFrame:
    """One row with the smallest ``budget`` that gives every leaf of positive weight a whole pass.

    From the leaves up, the child that holds most for its weight sets the level of its
    family, and its siblings are repeated up to that level or their capacity.
    """
    nodes = leaves.select(F.lit(0).alias("root"), *levels, F.col("tokens").cast("double").alias("need"),
                          (F.col("tokens") * max_epochs).cast("double").alias("capacity"))
    for depth in range(len(levels), 0, -1):
        above = ["root", *levels[:depth - 1]]
        weighted = nodes.withColumn("weight", _weight(levels[:depth], weights))
        level = F.max(F.when(F.col("weight") > 0, F.col("need") / F.nullif("weight", F.lit(0.0)))).over(
            Window.partitionBy(*above))
        given = F.when(F.col("weight") > 0, F.greatest("need", F.least("capacity", F.col("weight") * F.col("level"))))
        nodes = weighted.withColumn("level", level).groupBy(*above).agg(
            F.coalesce(F.sum(given), F.lit(0.0)).alias("need"), F.sum("capacity").alias("capacity"))
    return nodes.select(F.col("need").alias("budget"), "root")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float],
                 budget_share: float | None, max_epochs: int) -> DataFrame:
    """``leaves(levels..., tokens)`` with the tokens each leaf should give, ``budget``.

    Among siblings the budget is filled up like water: with the nodes in order of
    capacity per weight, each node gets its capacity or weight times the final level,
    whichever is smaller.  A weight of 0 gives nothing.
    """
    capacity = F.sum(F.col("tokens") * max_epochs).cast("double")
    parent = leaves.agg(capacity.alias("capacity"), F.sum("tokens").cast("double").alias("total")).select(
        F.least("capacity", F.col("total") * budget_share).alias("budget"), F.lit(0).alias("root")) \
        if budget_share is not None else _whole_budget(leaves, levels, weights, max_epochs)
    above = ["root"]
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        nodes = (leaves.withColumn("root", F.lit(0)).groupBy("root", *path).agg(capacity.alias("capacity"))
                 .withColumn("weight", _weight(path, weights)).join(parent, above))
        family = Window.partitionBy(*above)
        so_far = family.orderBy((F.col("capacity") / F.nullif("weight", F.lit(0.0))).asc_nulls_last(), *path)
        before = so_far.rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
        weight_left = F.sum("weight").over(so_far.rowsBetween(0, Window.unboundedFollowing))
        level = F.when(F.col("weight") > 0, left / F.nullif(weight_left, F.lit(0.0)))
        parent = (nodes.withColumn("level", level).withColumn("level", F.max("level").over(family))
                  .withColumn("budget", F.greatest(F.lit(0.0), F.least("capacity", F.col("weight") * F.coalesce(
                      "level", F.lit(0.0)))))
                  .select("root", *path, "budget"))
        above = ["root", *path]
    return leaves.join(parent.drop("root"), list(levels))


def mix_to_weights(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple[str, ...], float],
                   id_col: str = "doc_id", tokens: Column | None = None, budget_share: float | None = 1.0,
                   max_epochs: int = 4, seed: int = 0, epoch_col: str | None = "epoch") -> DataFrame:
    """The documents of the mixture: ``docs`` with one row for each epoch that takes the document.

    ``levels`` names the tree from the top, with the column that gives each
    document's place; ``weights`` holds a node's weight among its siblings under its
    path, 1 where missing.  The budget is ``budget_share`` of the corpus's tokens
    (``tokens``: words of ``text`` by default), and no document is taken more than
    ``max_epochs`` times.  With a ``budget_share`` of None the budget is the smallest that
    leaves out no document of positive weight: short leaves are repeated instead.  ``epoch_col`` (from 0) is left out if None; an input column of
    that name is replaced.

    A leaf's last, partial epoch stops before the first document that does not fit.
    Leaves without tokens are taken once.  A null place counts as an empty name, null
    texts hold no tokens, and rows that share an id within a leaf are taken together.
    An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    names = [f"__level{i}" for i in range(len(levels))]
    places = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values())]
    size = word_count() if tokens is None else tokens
    slim = docs.select(F.col(id_col).alias("__id"), *places, size.alias("tokens")).checkpoint()
    leaves = slim.groupBy(*names).agg(F.sum("tokens").alias("tokens")).checkpoint()
    planned = (leaf_budgets(leaves, names, weights, budget_share, max_epochs)
               .withColumn("budget", F.floor(F.col("budget") * (1 + 1e-12) + 1e-6))
               .withColumn("full", F.when(F.col("tokens") == 0, 1).otherwise(F.floor(F.col("budget") / F.greatest(
                   F.col("tokens"), F.lit(1)))).cast("int"))
               .withColumn("rest", F.when(F.col("tokens") == 0, 0).otherwise(
                   F.col("budget") - F.col("full") * F.col("tokens")))
               .select(*names, "full", "rest").checkpoint())

    def order(full: str, id_name: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), full, id_name), 64 - ORDER_BITS)

    # Where the partial epoch ends: first the bucket of the order that holds the end, then the document in it.
    # A leaf may hold any share of the documents, so the leaves' small table is sent to them where its size allows.
    ordered = slim.join(broadcast_if_small(planned.where("rest > 0")), names).withColumn("order", order("full", "__id"))
    sums = (ordered.groupBy(*names, "rest", F.shiftright("order", ORDER_BITS - 2 * BUCKET_BITS).alias("bucket"))
            .agg(F.sum("tokens").alias("tokens")).withColumn("wide", F.shiftright("bucket", BUCKET_BITS)))

    def end_of(buckets: DataFrame, bucket: str, start: Column) -> DataFrame:
        """The bucket in which each leaf's running sum, from ``start``, passes ``rest``, and the sum before it."""
        end = start + F.sum("tokens").over(Window.partitionBy(*names).orderBy(bucket))
        return (buckets.withColumn("end", end).where("end > rest").groupBy(*names)
                .agg(F.min(F.struct(bucket, (F.col("end") - F.col("tokens")).alias("start"))).alias("b"))
                .select(*names, f"b.{bucket}", "b.start"))

    wide = end_of(sums.groupBy(*names, "rest", "wide").agg(F.sum("tokens").alias("tokens")), "wide", F.lit(0))
    ends = end_of(sums.join(wide, [*names, "wide"]), "bucket", F.col("start"))
    ordered = ordered.withColumn("bucket", F.shiftright("order", ORDER_BITS - 2 * BUCKET_BITS))
    within = Window.partitionBy(*names).orderBy("order", "__id")
    cuts = (ordered.join(ends, [*names, "bucket"])
            .withColumn("end", F.col("start") + F.sum("tokens").over(within)).where("end > rest")
            .groupBy(*names).agg(F.min(F.struct("order", "__id")).alias("cut")))
    # One column, so that the plan's names cannot clash with those of the documents.
    plan = planned.join(cuts, names, "left").select(*names, F.struct("full", "rest", "cut").alias("__plan")).checkpoint()
    keyed = docs.select("*", *places).join(broadcast_if_small(plan), names)
    partial = (F.col("__plan.rest") > 0) & F.coalesce(
        F.struct(order("__plan.full", id_col).alias("order"), F.col(id_col).alias("__id")) < F.col("__plan.cut"), F.lit(True))
    taken = keyed.withColumn("__times", F.col("__plan.full") + partial.cast("int")).where("__times > 0")
    epoch = epoch_col or "__epoch"
    rows = taken.withColumn(epoch, F.explode(F.sequence(F.lit(0), F.col("__times") - 1)))
    return rows.select(*[c for c in docs.columns if c != epoch], *([epoch] if epoch_col else []))
