"""What the corpus pipeline keeps of a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _hash string"


def test_the_pipeline_keeps_clean_documents_once(spark, scratch):
    rng = random.Random(5)
    good = [f"word{i}" for i in range(60)]
    junk = [f"{i}$$" for i in range(60)]
    texts = {i: " ".join(rng.choices(junk if i % 4 == 0 else good, k=rng.randrange(60, 120))) for i in range(400)}
    item = " ".join(rng.choices(good, k=12))
    texts |= {1001: texts[1], 1002: texts[1], 1003: texts[2] + " " + item, 1004: f"{texts[5]} {item.upper()} {texts[6]}"}
    rows = [(i, t, "en", "src", len(t), "clash") for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).repartition(4).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(400)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([("item", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()) == [i for i in range(400) if i % 4]
