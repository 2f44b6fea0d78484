"""From raw documents to token ids of a clean training corpus.

Each stage takes the documents that its predecessor kept and returns those it keeps, as a table with the
same columns; the last one returns their token ids. ``run`` applies all stages to a folder's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrec.llm import dart_minhash, decontaminate, substring_dedup, toxicity, tree_bpe, words
from adrec.session import checkpoint_folder
from adrec.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the classifier, learnt from the folder's labels, finds toxic."""
    scored = toxicity.score(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")), toxicity.corpus_model(spark, folder))
    return scored.where(F.col("score") < toxicity.PREDICT_AT).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies; rows without an id stay."""
    copies = dart_minhash.near_duplicates(docs).where("doc_id IS NOT NULL AND NOT kept").select("doc_id").distinct()
    rest = docs.join(copies, "doc_id", "left_anti")
    repeated = rest.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = rest.join(repeated, "doc_id", "left_anti")
    return once.unionByName(rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of 50 words that an earlier document holds, and leave out documents of which nothing else is left."""
    return substring_dedup.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of the folder's benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return tree_bpe.encode_documents(docs, tree_bpe.vocabulary_text(), extra=("ids",))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_text),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages; each one's result is written to the shared folder and read by the next."""
    target = f"{checkpoint_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = words.documents(spark, folder)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
