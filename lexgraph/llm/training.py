"""What the classifiers share: labelled samples and the split that keeps test rows out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int, key: str = "doc_id") -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id``, ``text`` and the integer ``label`` of about ``most`` labelled documents at most.

    A hash of the id picks them, so a sample is the same in every run and spread over the
    whole table.  Labels that are null or contradict each other are left out.
    """
    known = labels.groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
    known = known.filter("label = other and doc_id is not null").select("doc_id", F.col("label").cast("int"))
    share = most / max(known.count(), most)
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # At most about ``most`` short rows, whatever the size of the tables.
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
