"""Session-level helpers: lineage cuts, size-checked broadcasts, deterministic seeds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there, so a lost executor only recomputes the last round.
    The folder must be on storage every executor can reach; it is never invented here.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder to cut lineage"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the shared checkpoint folder (eager)."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder.

    A checkpoint keeps what the optimizer knows about its columns. In loops that rewrite the same columns this
    grows with each round and slows planning down; a table starts afresh.
    """
    path = f"{checkpoint_folder(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged and Spark plans a shuffle join
    (AQE may still convert it at run time from measured sizes).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def uniform01(*cols, seed: int = 0):
    """Deterministic pseudo-random number in [0, 1) from a seed and key columns.

    Built from ``xxhash64`` so the value depends only on the row's key, never on partitioning
    or task retries: a lost executor recomputes exactly the same draw.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
