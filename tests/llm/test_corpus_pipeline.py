import random

import corpus_pipeline
import pyarrow as pa

from adrec.llm import tree_bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, docs, labels, items):
    spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    rng = random.Random(8)

    def text(n):
        return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))

    # invented insults mark every fourth document as toxic
    docs = [(i, text(60) + (" blorfhead zinkwit " + text(5)) * (i % 4 == 0)) for i in range(600)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(600)]
    passage, item, before, after = text(70), text(14), text(20), text(20)
    docs += [docs[1], (1001, f"{docs[1][1]} more"), (1002, f"{text(20)} {passage} {text(20)}"), (1003, f"{before} {passage}  {after}"),
             (1004, f"{text(30)} {item.upper()} {text(30)}"), (1005, None), (1006, ""), (None, text(40)), (1007, passage)]
    write(spark, tmp_path, docs, labels, [("a", item), ("b", None)])
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = [i for i in range(600) if i % 4] + [1002, 1003, 1005]
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == kept and len(found) == len(kept) + 1
    encoder = tree_bpe.TreeEncoder(tree_bpe.vocabulary_text())
    cut = next(r for r in found if r.doc_id == 1003)
    assert cut.ids == encoder.encode(pa.array([f"{before} {after}"]))[1].tolist()


def test_empty_tables(spark, tmp_path):
    write(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
