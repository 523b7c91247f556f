"""The corpus jobs over stored tables: each takes (spark, tables_dir) and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    embedding_dedup,
    exact_dedup,
    html_text,
    lm_scoring,
    mixing,
    near_dedup,
    packing,
    personal_data,
    quality,
    sharding,
    token_alignment,
    token_counts,
    whitening,
)
from starmart.llm.storage import materialize
from starmart.session import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score from 0 to 1 for every document."""
    return quality.score_documents(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and its group."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of identical texts and whether it stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document under a word model and an attention model."""
    return lm_scoring.score_likelihood(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-identical texts and whether it stays."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_table(spark, tables_dir, "pages"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shard and its place there, after a uniform shuffle."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents as often as a mix of sources reads them, which reads none more than twice."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("document.doc_id", "document.source", "mix.*")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document line up, with a digest of their groups."""
    aligned = token_alignment.align_tokens(_table(spark, tables_dir, "documents"))
    has_tokens = F.col("n_a") > 0
    digest = F.when(has_tokens, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    # A group closes where tokens of both sides end together, so each holds exactly one link.
    groups = F.col("n_links").alias("n_groups")
    links = aligned.select("doc_id", "n_a", "n_b", groups, "n_links", digest, "same_links", "other_links")
    return token_alignment.with_link_statistics(materialize(links, "aligned-tokens"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's first eight whitened components, a row for each."""
    whitened = whitening.whiten(_table(spark, tables_dir, "embeddings"))
    place = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of")
    return whitened.select("vec_id", "n", "deviation", "identity_error", place).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        "of.whitened",
        "of.explained",
        "identity_error",
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document, with a digest of what the fixed formats find."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    return found.withColumn("base_sha256", F.sha2("fixed", 256)).drop("fixed")
