"""Removing passages that repeat across a corpus, by overlapping windows of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        window_lines: int = 3) -> DataFrame:
    """``docs`` with every later occurrence of a repeated run of ``window_lines`` lines taken out of the text.

    Each run of consecutive lines is hashed; a run's first occurrence is the one with
    the smallest (id, line number).  The lines of all its later occurrences are
    removed, overlapping ones merged, and the rest is joined again.  A removed line
    always equals a line that stays at an earlier place.  Lines end at ``\\n`` and
    compare exactly; runs of blank lines only never count as repeated.

    Texts of fewer lines, null texts and rows with a null id come back as they are.
    Rows that share an id and the text count as one document, and rows that share only
    the id as several, in an order of their own.  Columns, other than the text, and the
    number of rows do not change.
    """
    k = window_lines
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("id"), F.split(text_col, "\n", -1).alias("lines")).where(F.size("lines") >= k)
    at = [lambda i, j=j: F.get("lines", i + j) for j in range(k)]
    hashes = F.transform(F.sequence(F.lit(0), F.size("lines") - k), lambda i: F.struct(
        i.alias("pos"), F.xxhash64(*[f(i) for f in at]).alias("h"), F.hash(*[f(i) for f in at]).alias("g"),
        (F.trim(F.concat(*[f(i) for f in at])) == "").alias("blank")))
    runs = lines.select("id", F.inline(hashes)).where("not blank").drop("blank")
    repeated = (runs.groupBy("h", "g").agg(F.min(F.struct("id", "pos")).alias("first"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    later = (runs.join(repeated, ["h", "g"]).where(F.struct("id", "pos") > F.col("first"))
             .groupBy("id").agg(F.sort_array(F.collect_set("pos")).alias("__starts")))
    # Kept lines lie before the first removed run, between two runs and after the last one.
    bounds = F.concat(F.array(F.lit(-k)), "__starts")
    ends = F.concat("__starts", F.array(F.size("__lines")))
    gaps = F.transform(F.arrays_zip(bounds.alias("a"), ends.alias("b")), lambda g: F.slice(
        "__lines", g["a"] + k + 1, F.greatest(F.lit(0), g["b"] - g["a"] - k)))
    later = later.select(F.col("id.id").alias("__id"), F.col("id.text").alias("__hash"), "__starts")
    joined = docs.join(later, (F.col(id_col) == F.col("__id")) & (F.xxhash64(text_col) == F.col("__hash")), "left").withColumn(
        "__lines", F.when(F.col("__starts").isNotNull(), F.split(text_col, "\n", -1)))
    text = F.when(F.col("__starts").isNull() | F.col(text_col).isNull(), F.col(text_col)).otherwise(F.concat_ws("\n", F.flatten(gaps)))
    return joined.withColumn(text_col, text).select(*docs.columns)
