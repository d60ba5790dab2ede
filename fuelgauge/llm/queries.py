"""The corpus jobs: each takes (spark, base_dir), reads its tables there and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgauge.llm import (block_labeller, host_reputation, kdtree_search, line_windows, neighbour_quality, quantised_pairs,
                           simhash_trie, slack_packing, source_budget, toxic_passages, whitening)
from fuelgauge.sources.tables import read_table

#: (verdict, host, path start): sites whose pages are always taken or never.
URL_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/"))
#: The largest source is a broad crawl; the others are chosen collections.
CRAWLED_SOURCES = ("src0",)
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
#: All further languages, and texts without one, share the weight of one language beside English.
OTHER_LANGUAGES, OTHER_WEIGHT = "other", 0.15
MIXTURE_WEIGHTS = {("crawl",): 0.4, ("collection",): 0.6,
                   **{(domain, lang): weight for domain in ("crawl", "collection")
                      for lang, weight in (*LANGUAGE_WEIGHTS.items(), (OTHER_LANGUAGES, OTHER_WEIGHT))}}


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies that it belongs to."""
    groups = simhash_trie.near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors of largest inner product for every fiftieth vector."""
    vectors = kdtree_search.with_codes(read_table(spark, base_dir, "embeddings"))
    return kdtree_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from the labels learnt."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    vote = neighbour_quality.fit_quality(docs, labels.where(~held_out))
    return neighbour_quality.score_quality(docs, vote).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token pieces and their places in training sequences of 2048 tokens."""
    return slack_packing.pack_pieces(slack_packing.cut_documents(read_table(spark, base_dir, "documents")))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors of one label that point almost the same way, with one kept of each group."""
    return quantised_pairs.near_duplicate_vectors(read_table(spark, base_dir, "embeddings"), threshold=0.98)


def unrepeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the passages of three or more lines that stand in an earlier document."""
    return line_windows.drop_repeated_lines(read_table(spark, base_dir, "documents")).withColumn("n_chars", F.length("text"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to take each page, by site rules and else by how its host's labelled documents fared.

    A page's path ends in the number of the document made from it.
    """
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    labels = (read_table(spark, base_dir, "labels").where("doc_id is not null")
              .groupBy("doc_id").agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")))
    number = F.regexp_extract(host_reputation.url_path("url"), r"/(\d{1,18})(\.\w+)?/?$", 1)
    outcomes = pages.withColumn("doc_id", number.try_cast("bigint")).join(
        labels, "doc_id").select("url", "good")
    return host_reputation.judge_urls(pages, outcomes, URL_RULES)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of a training mixture as large as the corpus, repeated up to four times to meet the weights."""
    docs = read_table(spark, base_dir, "documents")
    mixed = source_budget.mix_to_weights(docs, mixture_levels(), MIXTURE_WEIGHTS, max_epochs=4)
    return mixed.select("doc_id", "lang", "source", "epoch")


def mixture_levels() -> dict:
    """The mixture's tree: kind of collection, language, source."""
    domain = F.when(F.col("source").isin(*CRAWLED_SOURCES), "crawl").otherwise("collection")
    lang = F.when(F.col("lang").isin(*LANGUAGE_WEIGHTS), F.col("lang")).otherwise(OTHER_LANGUAGES)
    return {"domain": domain, "lang": lang, "source": F.col("source")}


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, base_dir, "pages")
    texts = block_labeller.extract_main_text(pages, block_labeller.fit_labeller(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from the labels learnt."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxic_passages.fit_toxicity(docs, labels.where(~held_out))
    return toxic_passages.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector on the 16 main components of all vectors, each scaled to variance 1."""
    white = whitening.whiten_vectors(read_table(spark, base_dir, "embeddings"), components=16)
    return white.withColumn("deviation", F.col("deviation").cast("bigint"))
