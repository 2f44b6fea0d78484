"""One numbered graph of interactions and knowledge triples for knowledge-aware recommenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrec.operators.ids import dense_ids
from adrec.plans.dataset import interaction_dataset_prep
from adrec.session import cut_lineage
from adrec.sources.tables import read_table

INTERACTION = "[UI-Relation]"


def joined_graph(inter: DataFrame, triples: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(edges, nodes, relations) of prepared interactions, triples (head_id, relation_id, tail_id) and links (item_id, entity_id).

    An entity that is linked to an item of the interactions becomes this item, the smallest of several. Users keep
    their numbers 1 to u, and u + 1 is left for padding. From u + 2 on follow items without a link, items with one, both by their own
    number, and the other entities by text. Relations are numbered by text, the interactions' own last. ``edges`` holds every
    interaction in both directions and every distinct triple, ``nodes`` is (kind, token, idx), ``relations`` (relation, idx).
    """
    inter, triples = cut_lineage(inter), triples.select("head_id", "relation_id", "tail_id").distinct()
    users = inter.select(F.col("user_id").alias("token"), F.col("user_idx").alias("idx")).distinct()
    items = inter.select("item_id", "item_idx").distinct()
    entities = triples.select(F.col("head_id").alias("entity_id")).unionByName(triples.select(F.col("tail_id").alias("entity_id"))).distinct()
    counting = cut_lineage(links.join(items, "item_id", "left_semi").join(entities, "entity_id", "left_semi"))
    as_item = counting.groupBy("entity_id").agg(F.min("item_id").alias("item"))
    named = cut_lineage(entities.join(as_item, "entity_id", "left").select("entity_id", F.coalesce("item", "entity_id").alias("token")))

    linked = counting.select("item_id").distinct().withColumn("linked", F.lit(1))
    item_nodes = items.join(linked, "item_id", "left").select(F.col("item_id").alias("token"), F.coalesce("linked", F.lit(0)).alias("grp"), "item_idx")
    rest = named.select("token").distinct().join(item_nodes, "token", "left_anti").select("token", F.lit(2).alias("grp"), F.lit(0).cast("long").alias("item_idx"))
    first = (users.agg(F.max("idx")).first()[0] or 0) + 2
    others = cut_lineage(dense_ids(item_nodes.unionByName(rest), [F.col("grp"), F.col("item_idx"), F.col("token")], first, "idx"))
    nodes = users.select(F.lit("user").alias("kind"), "token", "idx").unionByName(
        others.select(F.when(F.col("grp") < 2, "item").otherwise("entity").alias("kind"), "token", "idx"))

    relations = dense_ids(triples.select(F.col("relation_id").alias("relation")).distinct(), [F.col("relation")], out="idx")
    own = relations.agg((F.coalesce(F.max("idx"), F.lit(0)) + 1).alias("idx")).select(F.lit(INTERACTION).alias("relation"), "idx")
    relations = cut_lineage(relations.unionByName(own))

    def end(column: str, side: str) -> DataFrame:
        return named.join(others, "token").select(F.col("entity_id").alias(column), F.col("token").alias(side), F.col("idx").alias(f"{side}_idx"))

    known = triples.join(end("head_id", "src"), "head_id").join(end("tail_id", "dst"), "tail_id").select(
        "src", F.col("relation_id").alias("relation"), "dst", "src_idx", "dst_idx")
    liked = inter.join(others.select(F.col("token").alias("item_id"), "idx"), "item_id").select(
        F.col("user_id").alias("src"), F.lit(INTERACTION).alias("relation"), F.col("item_id").alias("dst"), F.col("user_idx").alias("src_idx"), F.col("idx").alias("dst_idx"))
    back = liked.select(F.col("dst").alias("src"), "relation", F.col("src").alias("dst"), F.col("dst_idx").alias("src_idx"), F.col("src_idx").alias("dst_idx"))
    # a relation of the triples may have the same name as the interactions' own
    numbered = known.join(relations.where(F.col("idx") < own.select("idx").scalar()), "relation").unionByName(
        liked.unionByName(back).withColumn("idx", own.select("idx").scalar()))
    edges = numbered.select("src_idx", F.col("idx").alias("relation_idx"), "dst_idx", "src", "relation", "dst").distinct()
    return edges, nodes, relations


def collaborative_knowledge_graph(spark: SparkSession, folder: str) -> DataFrame:
    """All edges of the joined graph of prepared interactions and knowledge triples."""
    return joined_graph(interaction_dataset_prep(spark, folder), read_table(spark, folder, "kg_triples"), read_table(spark, folder, "item_links"))[0]


def write_graph(edges: DataFrame, nodes: DataFrame, relations: DataFrame, path: str) -> None:
    """Write the edges with the dictionaries of nodes and relations; earlier ones there are replaced."""
    for name, table in (("edges", edges), ("nodes", nodes), ("relations", relations)):
        table.write.mode("overwrite").parquet(f"{path}/{name}")
