"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input schema. Documents upsampled during source mixing appear as
duplicate rows downstream. The first stage filters out texts that are null, empty or contain no
letters, and the second removes duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from plumecast.llm.corpus import materialize, read_table
from plumecast.llm.decontamination import Decontaminator
from plumecast.llm.language import filter_by_language, fit_profiles
from plumecast.llm.mixing import mix_documents, round_robin_weights
from plumecast.llm.near_duplicates import NearDuplicateDetector
from plumecast.llm.queries import MAX_REPEATS, MIX_BUDGET, NUM_SHARDS, SOURCE_WEIGHTS
from plumecast.llm.sharding import shuffle_into_shards


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the language profiles fitted on the corpus labels."""
    return filter_by_language(docs, fit_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return NearDuplicateDetector().drop(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return Decontaminator().drop(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each source's target share of the word budget."""
    return mix_documents(
        docs, round_robin_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_REPEATS
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows into equal-sized shards, adding the `shard` and `slot` columns."""
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
