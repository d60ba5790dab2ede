"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next one's ``docs``.  So a lost executor or a stopped run costs
one stage.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgauge.llm import line_windows, neighbour_quality, queries, simhash_trie, slack_packing, source_budget
from fuelgauge.session import work_path
from fuelgauge.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that read like junk."""
    vote = neighbour_quality.fit_quality(docs, read_table(spark, base_dir, "labels"))
    return neighbour_quality.keep_good_texts(docs, vote)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out passages that stand in an earlier document."""
    columns = docs.columns
    return (line_windows.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_trie.drop_near_duplicates(docs, shingle_words=4, max_bits=4).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Move the corpus towards the mixture's weights by repeating what is short; every document stays."""
    return source_budget.mix_to_weights(docs, queries.mixture_levels(), queries.MIXTURE_WEIGHTS, budget_share=None,
                                        max_epochs=4, epoch_col=None)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut the documents into token pieces and pack them into sequences of 2048 tokens."""
    return slack_packing.pack_pieces(slack_packing.cut_documents(docs))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's output stays below the session's shared folder."""
    docs, folder = read_table(spark, base_dir, "documents"), work_path(spark, "corpus", uuid.uuid4().hex)
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
