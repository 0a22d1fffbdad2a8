"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_hash(rows: DataFrame, id_col: str, bound: int) -> DataFrame:
    """At most ``bound`` rows, the same ones on every run, independent of the ids' order."""
    return rows.orderBy(F.xxhash64(id_col), id_col).limit(bound)


def hash_fold(id_col: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds`` (NULL ids: -1)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(-1)).cast("int")
