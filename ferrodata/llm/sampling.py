"""Repeatable samples of bounded size, for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1 << 30


def fold(key: Column, folds: int) -> Column:
    """Which of `folds` parts a row belongs to: crc32 of the key's text, modulo `folds`."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def drawn(key: Column, share, salt: str) -> Column:
    """True for about `share` of all keys; the same keys in every run."""
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(SCALE)) < F.lit(SCALE) * share


def bounded_sample(rows: DataFrame, key: str, most: int, salt: str) -> DataFrame:
    """About `most` rows picked by a hash of `key`, or all if there are no more."""
    total = rows.count()
    return rows if total <= most else rows.where(drawn(F.col(key), most / total, salt))
