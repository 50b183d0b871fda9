"""From raw documents to token ids: the stages that prepare a training corpus.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)``, where ``folder``
holds the tables ``labels`` and ``benchmark``, and works on all that its predecessor kept.
``run`` writes every stage's result to the shared folder and reads it back for the next, so
a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexgraph.llm import toxicity
from lexgraph.llm.boilerplate import without_boilerplate
from lexgraph.llm.decontaminate import with_contamination
from lexgraph.llm.near_duplicates import near_duplicates
from lexgraph.llm.pieces import with_pieces
from lexgraph.llm.tables import PIECE_MODEL, TOXIC
from lexgraph.session import new_run_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.with_toxicity(docs, model, "__toxicity").filter(F.col("__toxicity") < TOXIC).select(docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many sites share, and the documents that consist of nothing else."""
    cleaned = without_boilerplate(docs)
    emptied = (F.col("removed_lines") > 0) & (F.trim("text") == "")
    changed = F.when(F.col("removed_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    kept = cleaned.filter(~F.coalesce(emptied, F.lit(False)))
    return kept.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    copies = near_duplicates(docs).filter(~F.col("kept")).select(F.col("doc_id").alias("__copy"))
    return docs.join(copies, F.col("doc_id") == F.col("__copy"), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold too much benchmark text."""
    found = with_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), "__found")
    return found.filter(~F.col("__found.contaminated")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn every text into piece ids, with the next best segmentations."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return with_pieces(docs.select("doc_id", "text"), model).select("doc_id", "pieces.*")


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; one row of ids for each kept document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
