"""Deterministic one-row-per-key selection.

A plain ``dropDuplicates`` keeps an arbitrary row; these operators fix the pick by a total
order, so reruns and retried tasks give identical output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order``; remaining columns break leftover ties.

    ``row_number() == 1`` lets Spark insert a partial window-group limit before the shuffle,
    so repeated rows are thinned map-side.
    """
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order, *rest)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
