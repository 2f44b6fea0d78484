"""Order-dependent numbering without a single-task window.

A window ``row_number() OVER (ORDER BY ...)`` without PARTITION BY, or partitioned by a key that
may hold a third of all rows, moves those rows into one task. These helpers instead
range-partition the data by the sort key (balanced by sampling), number rows inside each
partition, and add per-partition offsets computed from a table with one row per partition.
The numbered frame is checkpointed so both passes see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrec.session import cut_lineage

_SHIFT = 1 << 33  # monotonically_increasing_id = partition id * 2^33 + row index in the partition


def global_positions(df: DataFrame, order: Sequence[Column], out: str = "_pos") -> DataFrame:
    """Add ``out``: 0-based position of each row in the total order ``order`` (ties broken arbitrarily
    but stably)."""
    ranked = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ranked = ranked.withColumn("_pid", (F.col("_mid") / _SHIFT).cast("long"))
    ranked = cut_lineage(ranked)
    sizes = ranked.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
    )
    # one row per partition: a bounded broadcast
    return ranked.join(F.broadcast(offsets), "_pid").select(
        *[F.col(c) for c in df.columns],
        (F.col("_off") + F.col("_mid") - F.col("_pid") * _SHIFT).alias(out),
    )


def group_positions(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str = "pos") -> DataFrame:
    """Add ``out``: 1-based position of each row within its group in ``order``, plus ``group_rows``.

    Rows are numbered globally in (group, order); a group's first number is its minimum, taken by
    a map-side combined aggregation, so even a group holding a third of the data spreads over many
    tasks.
    """
    g = [F.col(c).asc_nulls_first() for c in group]
    numbered = global_positions(df, [*g, *order], "_gpos")
    firsts = numbered.groupBy(*group).agg(F.min("_gpos").alias("_first"), F.count("*").alias("group_rows"))
    return numbered.join(firsts, list(group)).select(
        *[F.col(c) for c in df.columns],
        (F.col("_gpos") - F.col("_first") + 1).alias(out),
        "group_rows",
    )


def running_sums(df: DataFrame, order: Sequence[Column], values: Sequence[str], prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``values`` over the total order ``order`` (global, distributed).

    Each partition of the range-sorted data is summed in place (pandas cumsum inside the task);
    partition totals form a one-row-per-partition table whose running sum gives the offsets.
    """
    import pandas as pd  # used inside tasks

    ranked = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ranked = ranked.withColumn("_pid", (F.col("_mid") / _SHIFT).cast("long"))
    ranked = cut_lineage(ranked)
    schema = T.StructType(list(ranked.schema.fields) + [T.StructField(f"{prefix}{v}", T.DoubleType()) for v in values])

    def local_cumsum(batches):
        carry = {v: 0.0 for v in values}
        for pdf in batches:
            pdf = pdf.sort_values("_mid", kind="stable")
            for v in values:
                cs = pd.to_numeric(pdf[v]).fillna(0).astype("float64").cumsum() + carry[v]
                pdf[f"{prefix}{v}"] = cs
                if len(cs):
                    carry[v] = float(cs.iloc[-1])
            yield pdf

    local = ranked.mapInPandas(local_cumsum, schema)
    totals = ranked.groupBy("_pid").agg(*[F.sum(F.col(v).cast("double")).alias(f"_t_{v}") for v in values])
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{v}").over(w), F.lit(0.0)).alias(f"_o_{v}") for v in values])
    j = local.join(F.broadcast(offsets), "_pid")
    return j.select(*[F.col(c) for c in df.columns],
                    *[(F.col(f"{prefix}{v}") + F.col(f"_o_{v}")).alias(f"{prefix}{v}") for v in values])
