"""Near-duplicate vectors by int8 tile products with an error bound for every vector."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgauge.llm.components import connected_components
from fuelgauge.llm.grouping import merge_labels
from fuelgauge.llm.vectors import is_finite_vector
from fuelgauge.session import shared_dir, ship_package

ROUNDING = 1e-6


class Tile:
    """Vectors with their int8 codes and the length of what the codes leave out."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.norm = np.sqrt(np.einsum("ij,ij->i", self.exact, self.exact))
        unit = self.exact / self.norm[:, None]
        self.step = np.abs(unit).max(axis=1) / 127
        self.codes = np.rint(unit / self.step[:, None]).astype(np.int8)
        coded = self.codes * self.step[:, None]
        self.length = np.sqrt(np.einsum("ij,ij->i", coded, coded))
        self.error = np.sqrt(np.einsum("ij,ij->i", unit - coded, unit - coded))


def close_pairs(a: Tile, b: Tile, threshold: float, block: int = 1024) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs whose cosine is at least ``threshold``.

    With x = x' + e and y = y' + f (codes and errors), x.y exceeds x'.y' by at most
    |x'||f| + |e||y|.  Pairs that stay below the threshold even so are done; the others are
    computed again in double precision.  Products of int8 codes are summed in floating
    point, which is exact at these sizes.
    """
    wide = np.float32 if a.codes.shape[1] * 127 * 127 < 1 << 24 else np.float64
    for p in range(0, len(a.codes), block):
        left = a.codes[p:p + block].astype(wide)
        for q in range(0, len(b.codes), block):
            most = (left @ b.codes[q:q + block].astype(wide).T) * a.step[p:p + block, None] * b.step[q:q + block]
            most += a.length[p:p + block, None] * b.error[q:q + block] + a.error[p:p + block, None]
            i, j = np.nonzero(most >= threshold - ROUNDING)
            for s in range(0, len(i), 1 << 17):
                x, y = i[s:s + (1 << 17)] + p, j[s:s + (1 << 17)] + q
                cosine = np.einsum("ij,ij->i", a.exact[x], b.exact[y]) / (a.norm[x] * b.norm[y])
                yield x[cosine >= threshold], y[cosine >= threshold]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                           vec_col: str = "embedding", label_col: str = "label", tile_rows: int = 2048) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors link when their labels are equal and not null and their cosine is at least
    ``threshold``.  ``n_links`` counts the other vectors linked directly, ``component_id``
    is the smallest id reachable, and ``kept`` marks the row that bears it.

    Equal vectors are compared once and counted as often as they occur.  A label's distinct
    vectors are dealt into tiles of about ``tile_rows``; a task compares two tiles and returns
    a row per linked vector, not per pair.  So a label may hold any share of the rows.

    Vectors that are null, empty or zero or hold null or non-finite components, and rows with a
    null id, link with nothing.  Vectors of different lengths do not link.  Rows that share an
    id are in one component.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    ship_package(spark)
    links = (is_finite_vector(vec_col) & F.exists(vec_col, lambda x: x != 0) & F.col(label_col).isNotNull()
             & F.col(id_col).isNotNull())
    rows = vectors.select(F.col(id_col).alias("id"), F.when(links, F.col(vec_col)).alias("vec"),
                          F.when(links, F.col(label_col)).alias("label"))
    distinct = (rows.where("vec is not null").groupBy("label", "vec")
                .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
                # Vectors that share an id share a node, so links are counted by vector.
                .withColumn("key", F.xxhash64("label", "vec")).checkpoint())
    sized = distinct.withColumn("dim", F.size("vec"))
    tiles = sized.groupBy("label", "dim").agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    dealt = (sized.join(tiles, ["label", "dim"]).withColumn("own", F.pmod(F.xxhash64("vec"), "tiles"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
             .select("label", "dim", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     (F.col("own") > F.col("other")).alias("second"), "node", "key", "copies", "vec"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        alone = group["i"].iloc[0] == group["j"].iloc[0]
        group = group.sort_values("second", kind="stable")
        cut = len(group) if alone else int((~group["second"]).sum())
        node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        n_links, names = np.zeros(len(group), np.int64), np.arange(len(group))
        if 0 < cut and (alone or cut < len(group)):
            every = np.array(group["vec"].tolist(), np.float64)
            first = Tile(every[:cut])
            second = first if alone else Tile(every[cut:])
            for i, j in close_pairs(first, second, threshold):
                if alone:
                    i, j = i[i < j], j[i < j]
                else:
                    j = j + cut
                np.add.at(n_links, i, copies[j])
                np.add.at(n_links, j, copies[i])
                merge_labels(names, i, j)
        linked = n_links > 0
        return pd.DataFrame({"node": node[linked], "key": group["key"].to_numpy()[linked], "n": n_links[linked],
                             "root": node[names[linked]]})

    node_type = distinct.schema["node"].dataType.simpleString()
    found = (dealt.groupBy("label", "dim", "i", "j")
             .applyInPandas(compare, f"node {node_type}, key bigint, n bigint, root {node_type}").checkpoint())
    parts = connected_components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    counted = found.groupBy("node", "key").agg(F.sum("n").alias("n"))
    named = (distinct.join(counted, ["node", "key"], "left").join(parts, "node", "left")
             .select("label", "vec", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return (rows.join(named, ["label", "vec"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(False)).alias("kept")))
