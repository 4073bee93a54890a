"""The corpus pipeline keeps the order that the mixing stage gives, up to the shards."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from creaseline.llm.mixing import curriculum
from creaseline.session import fresh_folder
from tests.llm.rows import documents, words


def test_shards_keep_the_training_order(spark):
    docs = documents(spark, [(i, " ".join(words(i, 20 + i % 30)), f"src{i % 3}") for i in range(900)])
    mixed = fresh_folder(spark, "mixed")
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(mixed)
    stored = spark.read.parquet(mixed)
    assert stored.columns == docs.columns
    sharded = fresh_folder(spark, "sharded")
    corpus_pipeline.cut_into_shards(spark, stored, "").write.parquet(sharded)
    found = spark.read.parquet(sharded).orderBy("position").collect()
    assert [r.position for r in found] == list(range(stored.count()))

    # The same order as the curriculum's own positions, and so the sources' changing shares.
    readings = curriculum(docs).select("key", "size", F.explode("passes").alias("p")).filter("2 * p.words >= size").orderBy("p.position", "key")
    assert [r.doc_id for r in found] == [r.key for r in readings.collect()]
    tenth = len(found) // 10
    share = lambda part: sum(r.source == "src0" for r in part) / len(part)
    assert abs(share(found[:tenth]) - share(found[-tenth:])) > 0.05
