"""From raw documents to training shards.

Each stage takes the session, the documents that the stage before it kept and
the folder of the source tables. ``run`` applies the stages in order and writes
each one's result, so that a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.llm.decontamination import without_leaks
from creaseline.llm.mixing import training_order, with_stored_order
from creaseline.llm.sharding import assign_shards
from creaseline.llm.simhash import keep_one_of_each
from creaseline.llm.toxicity import train, with_toxicity
from creaseline.session import fresh_folder
from creaseline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.3, by a model trained on the labelled ones."""
    model = train(docs, read_table(spark, sf_dir, "labels"))
    return with_toxicity(docs, model).filter("score < 0.3").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked at two bits or fewer."""
    return keep_one_of_each(docs, words=3, distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training order, repeated as the sources' targets ask."""
    return training_order(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents by shard, each of at most 64 MB of text, with their position in training.

    Each shard's documents lie together, in training order.
    """
    kept = [f"row.`{c}`" for c in docs.columns if c.lower() not in ("shard", "position")]
    placed = assign_shards(with_stored_order(docs), 64 << 20).select(*kept, "shard", "row.position")
    return placed.repartition("shard").sortWithinPartitions("shard", "position")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded training documents; stage results stay in the session's shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
