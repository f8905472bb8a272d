"""From raw documents to a training mixture, in five stages.

Each stage takes (spark, docs, data_dir): what the stage before it kept, and the
folder of the other tables.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.decontamination import leaked_items
from tradeflow.llm.mixture import mixed_text
from tradeflow.llm.near_dedup import near_duplicates
from tradeflow.llm.queries import table
from tradeflow.llm.secrets import without_secrets
from tradeflow.llm.stored import few, stored
from tradeflow.llm.toxicity import toxicity_scores

SIMILARITY_PERCENT = 80
"""Documents whose five-word shingles are so much alike count as the same text."""


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    scores = toxicity_scores(docs, table(spark, data_dir, "labels"))
    toxic = stored(scores.where("predicted = 1").select("doc_id"), "toxic-documents")
    return docs.join(few(toxic), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with nearly the same text, and one of equal rows."""
    copies = near_duplicates(docs, SIMILARITY_PERCENT).where("not kept").select(F.col("doc_id").alias("copy_id"), "text_key")
    copies = stored(copies.distinct(), "near-copies")
    same = (docs["doc_id"] == copies["copy_id"]) & (F.xxhash64(docs["text"].cast("string")) == copies["text_key"])
    kept = docs.join(copies, same, "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of a benchmark."""
    leaks = leaked_items(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(few(stored(leaks, "leaking-documents")), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts, and count the characters again."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take text from each source in proportion to its weight, dealt over output shards."""
    return mixed_text(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing what each one returns."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
