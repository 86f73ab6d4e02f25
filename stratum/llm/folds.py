"""Splitting documents into training and held-out rows by their id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_fold(doc_id: str, remainder: int, folds: int = 5) -> Column:
    """Whether the CRC-32 of the id's text leaves ``remainder``; true for NULL ids, which are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == remainder, F.lit(True))
