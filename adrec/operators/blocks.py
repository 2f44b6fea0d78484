"""Blocked pairwise computation: rows are split into blocks and each pair of blocks meets once
in a cogrouped pandas task, where numpy computes the dense block product.

This is blocked matrix multiplication: per task the work is a (block x block) product and only
the reduced result (top-k per row, or non-zero cells) leaves the task. Each block is shipped to
``n_blocks`` tasks, so the shuffle is ``2 * n_blocks * rows``; pick the block size so that a block
pair fits a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_count(rows: int, block_rows: int) -> int:
    return max(1, -(-rows // block_rows))


def cogroup_block_pairs(left: DataFrame, right: DataFrame, n_blocks: int, fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                        schema: str, symmetric: bool = False, keys: Sequence[str] = ()) -> DataFrame:
    """Run ``fn(left_block, right_block)`` for every pair of blocks.

    Both inputs carry an integer column ``blk`` in [0, n_blocks). With ``symmetric`` only pairs
    a <= b are formed (for self-products whose result is symmetric). Extra ``keys`` columns,
    present on both sides, split each block pair further (for example by a chunk of the inner
    dimension), and only rows with equal keys meet.
    """
    # fresh column identities so a frame can be paired with itself
    left = left.select(*[F.col(c).alias(c) for c in left.columns])
    right = right.select(*[F.col(c).alias(c) for c in right.columns])
    l = left.withColumn("_pb", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    r = right.withColumn("_pa", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    if symmetric:
        l = l.where(F.col("blk") <= F.col("_pb"))
        r = r.where(F.col("_pa") <= F.col("blk"))
    lg = l.withColumnRenamed("blk", "_a").withColumnRenamed("_pb", "_b").groupBy("_a", "_b", *keys)
    rg = r.withColumnRenamed("_pa", "_a").withColumnRenamed("blk", "_b").groupBy("_a", "_b", *keys)
    drop = ["_a", "_b", *keys]

    def run(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if len(a) == 0 or len(b) == 0:
            return pd.DataFrame({f.split()[0]: [] for f in schema.split(",")})
        return fn(a.drop(columns=drop), b.drop(columns=drop))

    return lg.cogroup(rg).applyInPandas(run, schema)
