"""Bounded training samples, equally large for every class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 1 << 30


def class_sample(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every value of ``label``, or all where it has fewer.

    Rows are picked by a hash of ``key``, so reruns pick the same ones. Only one
    count per class reaches the driver. Rows without a label are never picked.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    picked = F.lit(False)
    for value, count in sorted(counts.items()):
        below = min(SPREAD, SPREAD * per_class // count)
        picked = picked | ((F.col(label) == value) & (F.pmod(F.xxhash64(key), F.lit(SPREAD)) < below))
    return rows.where(picked)
