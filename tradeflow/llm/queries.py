"""The corpus operators applied to the landed tables.

Each function takes (spark, data_dir), where ``data_dir`` holds ``documents``,
``pages``, ``labels`` and ``benchmark`` as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.llm import decontamination, mixture, near_dedup, page_text, passage_dedup, personal_data, secrets
from tradeflow.llm import text_search, token_counts, toxicity

QUERY_EVERY = 50
"""Documents whose id is divisible by this are the queries of the similarity search."""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    return personal_data.personal_data(table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or nearly so."""
    return decontamination.leaked_items(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture by source weights takes."""
    return mixture.mixture(table(spark, data_dir, "documents"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, access keys and other credentials."""
    return secrets.leaked_secrets(table(spark, data_dir, "documents"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens of the default vocabulary each document has."""
    return token_counts.token_counts(table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, with a hash of the rest."""
    return passage_dedup.without_repeated_passages(table(spark, data_dir, "documents")).drop("kept_text")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, as the labels understand it."""
    return toxicity.toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def search_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all documents for every fiftieth one."""
    documents = table(spark, data_dir, "documents")
    return text_search.similar_documents(documents, documents.where(f"doc_id % {QUERY_EVERY} = 0"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same text, and the one to keep of each."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.main_text(table(spark, data_dir, "pages"))
