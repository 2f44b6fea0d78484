"""Structured Streaming plumbing shared by the streaming jobs.

* ``stream_table`` reads a table folder (or file) as a file stream with its declared schema.
* ``versioned_sink`` is a ``foreachBatch`` writer that puts each micro-batch into its own ``batch_id``
  partition with dynamic partition overwrite, so a batch replayed after a failure replaces its own
  earlier attempt instead of adding rows.
* ``recomputing_sink`` stores the facts of each batch in the same way and computes the days that they
  touch anew; ``read_parts`` reads its result.
* ``run_available`` runs a query over everything that has arrived and waits for it to finish.

Offsets and operator state live in the query's checkpoint folder, so a restarted query resumes
after its last committed batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from adrec.session import checkpoint_folder
from adrec.sources.tables import DECLARED, table_path


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_table(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """File stream over the parquet files of ``path`` with the declared schema of table ``name``.

    ``path`` is a folder that new files land in; a table stored as one file is streamed from its
    folder with a file-name filter. ``files_per_batch`` bounds how many new files a micro-batch takes.
    """
    schema = DECLARED.get(name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder or "/")
    return reader.parquet(path)


def source_path(folder: str, name: str) -> str:
    return table_path(folder, name)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's output and checkpoint, under the shared checkpoint folder."""
    return f"{checkpoint_folder(spark).rstrip('/')}/streams/{job}/{uuid.uuid4().hex}"


def versioned_sink(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch's rows into partition ``batch_id``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def _by_day(rows: DataFrame, path: str, *columns: str) -> None:
    """Write ``rows`` in partitions, in place of those partitions' earlier rows; large ones are split over tasks."""
    (
        rows.hint("rebalance", *columns).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)
    )


def recomputing_sink(facts: str, result: str, to_facts: Callable[[DataFrame], DataFrame],
                     to_result: Callable[[DataFrame, list[str]], DataFrame]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that keeps a result by ``day`` right for rows in any order.

    ``to_facts`` shrinks a batch to what the result needs, with a column ``day``. These facts are stored by day and
    batch. ``to_result`` then gets all facts so far and the days of this batch, and returns the result's rows for
    every ``day`` that they change. These days must only ever gain rows or change them, never lose all.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        new = to_facts(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        _by_day(new, facts, "day", "batch_id")
        # the declared schema keeps days as text
        known = batch.sparkSession.read.schema(new.schema).parquet(facts)
        days = [r["day"] for r in known.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        if days:
            _by_day(to_result(known.drop("batch_id"), days), result, "day")

    return write


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema`` of a result kept by day; no rows where none has been written yet."""
    columns = T.StructType.fromDDL(schema).fieldNames()
    declared = schema if "day" in columns else f"{schema}, day string"
    if not _exists(spark, path):
        return spark.createDataFrame([], declared).select(*columns)
    return spark.read.schema(declared).parquet(path).select(*columns)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start ``writer`` on everything available now and wait for it to finish, however long that takes.

    A failure of the query is raised here.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
