"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and processes the full
output of the previous stage. Every stage accepts an empty table, treats null text as empty, and preserves columns
outside the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.llm import decontamination, queries, sharding, simhash
from cardsieve.llm.corpus import read_table
from cardsieve.storage import scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows at or above their language's toxicity threshold. Duplicates and rows with a null ID are scored too."""
    return queries.train_toxicity_filter(spark, sf_dir).keep_clean(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID per SimHash group. Rows with a null ID are kept."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of any document that contains a benchmark item. Rows with a null ID are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. A document appears zero to two times, trimmed to its sampled blocks.

    Rows with the same ID count as one document. Empty documents and rows with a null ID are dropped.
    """
    return queries.build_training_mix(docs).documents(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a ``shard`` column. Duplicates of a document share a shard, as do rows with a null ID."""
    return sharding.assign_shards(docs, queries.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to shared storage as Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs
