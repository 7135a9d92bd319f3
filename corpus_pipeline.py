"""Corpus pipeline: from raw documents to a deduplicated, mixed and tokenised training set.

Each stage takes (spark, docs, data folder) and returns the documents it keeps with
their columns; the last one returns token ids. ``run`` writes every stage's result as
Parquet under the shared folder, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import byte_bpe, exact_dedup, kneser_ney, mixing, ngram_join
from cohortlens.llm.common import picked, saved, table


def drop_disfluent(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for trusted text of their language."""
    verdicts = saved(kneser_ney.classify(docs, kneser_ney.trusted_ids(spark, data_dir)), "verdicts")
    return picked(docs, verdicts.where("not kept"), "left_anti", "doc_id")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every group linked by 80% equal five-word shingles."""
    groups = saved(ngram_join.similar_groups(docs, n=5, percent=80), "near-copies")
    return picked(docs, groups.where("id != component_id"), "left_anti", "doc_id")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn to the target share of their source; a document drawn twice has two rows."""
    return mixing.mix_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, n_tokens and token ids of every document of the mix."""
    return byte_bpe.encode_texts(docs).select(F.col("id").alias("doc_id"), F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", drop_disfluent),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
