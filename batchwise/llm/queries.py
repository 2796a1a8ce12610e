"""The operators applied to whole tables of a data folder.

Each function reads `documents` (or `embeddings`) and what else it needs from the folder, calls its
operator with production settings, and returns one row per document or query with digests of the
operator's full output.
"""

from __future__ import annotations

import os
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.llm import bpe, contamination, language, licenses, near_duplicates, pieces, quality, repeats, secrets, top_k, toxicity
from batchwise.llm.texts import held_out

#: The vocabulary of words in the folder that the environment variable TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
#: The model of pieces in the same folder.
PIECES = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(path: str | None = None) -> bpe.Vocabulary:
    return bpe.Vocabulary.read(path or str(PurePosixPath(os.environ["TOKENIZER_DIR"]) / VOCABULARY))


def document_pieces(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Number of pieces of each document, with digests of their ids and of the text decoded from them."""
    model = pieces.Pieces.read(path or str(PurePosixPath(os.environ["TOKENIZER_DIR"]) / PIECES))
    return pieces.piece_digests(table(spark, data_dir, "documents").select("doc_id", "text"), model, drop=("text",))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: how many of each form, where, and a digest of the places."""
    found = secrets.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, kind)) for kind in range(len(secrets.KINDS))]
    return found.select(
        "doc_id",
        *(count.cast("long").alias(f"n_{name}") for count, name in zip(counts, secrets.KINDS, strict=True)),
        F.sha2(secrets.listed(base).cast("binary"), 256).alias("base_sha256"),
        secrets.listed(F.col("secrets")).alias("spans"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document, and whether they make up a twentieth of its words."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, table(spark, data_dir, "benchmark"), drop=("text",))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        contamination.contaminated().alias("contaminated"),
        *contamination.MATCH,
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its token ids and of the text decoded from them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.token_digests(docs, vocabulary(), drop=("text",))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = near_duplicates.group_near_duplicates(table(spark, data_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document. A quarter of the documents is held out from learning."""
    docs = table(spark, data_dir, "documents")
    apart = held_out("doc_id", 4, 2)
    model = language.fit_language_model(docs.where(~apart))
    found = language.identify_languages(docs.select("doc_id", "text"), model, drop=("text",))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in each document: how many, which licences, the best likeness and the places."""
    found = licenses.find_licenses(table(spark, data_dir, "documents").select("doc_id", "text"), drop=("text",))
    places = F.transform("notices", lambda n: F.concat_ws(":", n["licence"], n["first_word"], n["end_word"]))
    return found.select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("notices.licence")), ",").alias("licences"),
        F.array_max("notices.likeness").alias("likeness"),
        F.array_join(places, ",").alias("places"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document. A third of the documents is held out from learning."""
    docs, apart = table(spark, data_dir, "documents").select("doc_id", "text"), held_out("doc_id", 3, 1)
    labels = table(spark, data_dir, "labels").where(~apart).select("doc_id", "quality")
    model = quality.fit_quality_model(docs.join(labels, "doc_id"))
    return _scored(quality.score_quality(docs, model, drop=("text",)), apart)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document. A fifth of the documents is held out from learning."""
    docs, apart = table(spark, data_dir, "documents").select("doc_id", "text"), held_out("doc_id", 5, 0)
    labels = table(spark, data_dir, "labels").where(~apart).select("doc_id", "toxic")
    model = toxicity.fit_toxicity_model(docs.join(labels, "doc_id"))
    return _scored(toxicity.score_toxicity(docs, model, drop=("text",)), apart)


def _scored(scores: DataFrame, apart: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select("doc_id", apart.alias("held_out"), "score", predicted.alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products for every twentieth vector, over components in whole 64ths."""
    vectors = table(spark, data_dir, "embeddings")
    whole = vectors.select("vec_id", top_k.whole_components(F.col("embedding")).alias("vector"))
    return top_k.top_inner_products(whole, F.col("vec_id") % 20 == 0)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that stand in the corpus twice or more."""
    return repeats.remove_repeats(table(spark, data_dir, "documents"))
