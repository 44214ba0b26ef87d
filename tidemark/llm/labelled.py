"""Split documents into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_labels(labels: DataFrame, label: str, folds: int, fold: int) -> DataFrame:
    """(doc_id, label) of usable labels outside the held-out fold, one row per document.

    Null labels are left out; of contradicting ones the larger counts.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)")
    return usable.where(~held_out(folds, fold)).groupBy("doc_id").agg(F.max("label").alias("label"))
