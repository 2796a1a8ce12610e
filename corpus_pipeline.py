"""Turn raw documents into token ids for training a language model.

Each stage takes the documents that the stage before it kept, and decides on all of them. `run` writes
every stage's result as Parquet in the cluster's shared folder and reads it again for the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.llm import bpe, contamination, language, near_duplicates, secrets
from batchwise.llm.queries import table, vocabulary
from batchwise.tables.warehouse import checkpoint_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: those without text or without any letter.

    If no document has a language label, there is nothing to learn from, and letters alone decide.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(docs, model)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = contamination.find_contamination(docs, table(spark, data_dir, "benchmark"))
    return found.where(~contamination.contaminated()).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a mask, and count the characters of changed texts anew."""
    found = secrets.find_secrets(docs)
    clean = found.withColumn("text", secrets.masked(F.col("text"), F.col("secrets")))
    changed = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", changed).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    tokens = bpe.add_tokens(docs.select("doc_id", "lang", "source", "text"), vocabulary(), drop=("text",))
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
