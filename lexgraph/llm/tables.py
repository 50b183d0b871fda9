"""The operators of this package over the Parquet tables of a folder.

Each function takes ``(spark, folder)`` and returns one row for each document,
with long texts and lists condensed to digests that are easy to compare.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexgraph.llm import fingerprints, language_id, language_model, line_quality, manifest, toxicity, vector_codes
from lexgraph.llm.boilerplate import without_boilerplate
from lexgraph.llm.decontaminate import with_contamination
from lexgraph.llm.html_text import with_visible_text
from lexgraph.llm.near_duplicates import near_duplicates
from lexgraph.llm.pieces import with_pieces
from lexgraph.llm.sharding import into_shards
from lexgraph.llm.training import fold

PIECE_MODEL = "piece_bpe_32k.model"  # a file of the folder that TOKENIZER_DIR names
TOXIC = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark passages, and how much of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = with_contamination(docs, _table(spark, folder, "benchmark")).select("doc_id", "contamination.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and which one of each group to keep."""
    return near_duplicates(_table(spark, folder, "documents"))


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    dealt = into_shards(_table(spark, folder, "documents"), 16)
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def boilerplate_free_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that many sites share."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return without_boilerplate(docs).select("doc_id", "removed_lines", "text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(3) == 1
    model = toxicity.fit(docs, _table(spark, folder, "labels").filter(~held_out))
    scored = toxicity.with_toxicity(docs, model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """The best segmentations of every document, and whether decoding gives back its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    coded = with_pieces(_table(spark, folder, "documents").select("doc_id", "text"), model)
    return coded.select("doc_id", "pieces.*")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(5) == 0
    model = line_quality.fit(docs, _table(spark, folder, "labels").filter(~held_out))
    scored = line_quality.with_quality(docs, model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are.

    For every twentieth id, ``n_near`` counts the documents with nearly the same fingerprint.
    """
    marked = fingerprints.with_neighbours(_table(spark, folder, "documents")).checkpoint()
    near = fingerprints.count_near(marked.filter("doc_id % 20 = 0"), marked)
    asked = F.when(F.col("doc_id") % 20 == 0, F.col("n_near"))
    return marked.join(near, ["high", "low"], "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.hexadecimal("high", "low").alias("fingerprint"),
        fingerprints.hexadecimal("edited_high", "edited_low").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
        asked.alias("n_near"),
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, learnt from six sevenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(7) == 2
    model = language_model.fit(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return with_visible_text(_table(spark, folder, "pages")).select("page_id", "url", "text")


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of those that name theirs."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold(3) == 1
    model = language_id.fit(docs.filter(~held_out))
    found = language_id.with_language(docs.drop("lang"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.language").alias("lang_pred"), "language.score")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 16-byte code of every embedding, its error, and the error of all embeddings of its label."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.fit(vectors, "vec_id", "embedding")
    coded = vector_codes.with_codes(vectors, "embedding", books).select("vec_id", "label", "coded.*")
    entries = "" if books is None else ",".join(map(str, books.entries.reshape(-1).tolist()))
    of_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(entries), 256).alias("codebooks_sha256"),
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, and whether it notices that every fifth one was lower-cased."""
    docs = _table(spark, folder, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(fold(5) == 0, manifest.digest_of([*fields, lowered]))
    leaves = docs.select("doc_id", "source", manifest.digest_of([*fields, F.col("text")]).alias("leaf"), changed.alias("changed"))
    proven = manifest.with_proofs(leaves, "source", ["doc_id"], "leaf")
    siblings = F.array_join(F.transform("path", lambda step: step["others"]), "")
    folded = manifest.fold(F.coalesce("changed", "leaf"), F.col("path"))
    proven = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
