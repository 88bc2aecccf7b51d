"""Queries that run each corpus operator on a full table with its production parameters.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as ``<table>.parquet``.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from cardsieve.llm import (
    decontamination,
    exact_dedup,
    licenses,
    mixing,
    sharding,
    simhash,
    substring_dedup,
)
from cardsieve.llm.corpus import read_table
from cardsieve.llm.license_templates import NAMES
from cardsieve.llm.token_counts import count_tokens
from cardsieve.llm.toxicity import DEFAULT_THRESHOLD, ToxicityFilter
from cardsieve.llm.warc import pages
from cardsieve.storage import scratch

REPEAT_WINDOW = 20
SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4
SOURCE_WEIGHTS = (5, 2, 1)
RECIPE = mixing.MixConfig(share=1.5, max_epochs=2)
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARDS = 64
# Hold out 20% of the documents from training to evaluate the classifier.
IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def train_toxicity_filter(spark: SparkSession, data_dir: str) -> ToxicityFilter:
    """Train a toxicity filter on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(f"NOT {IS_HELD_OUT}")
    return ToxicityFilter.fit(read_table(spark, data_dir, "documents"), labels)


def build_training_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the corpus size, with round-robin weights 5, 2, 1 and at most two epochs per source."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.mix_sources(
        sizes, mixing.assign_weights_round_robin(sizes, SOURCE_WEIGHTS), RECIPE
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence.

    Returns each document's total and removed word counts, and the SHA-256 of its remaining text.
    """
    cleaned = substring_dedup.remove_duplicate_passages(
        read_table(spark, data_dir, "documents"), REPEAT_WINDOW
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license ``labels`` and best match ``score`` (0 if nothing matches).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only matches of the four common license names.
    """
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "*", f"filter(matches, found -> found.template < {len(NAMES)}) AS names"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.first_word) AS first_word",
        "array_max(names.first_word) AS last_word",
        "array_join(array_sort(array_distinct(names.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0) AS score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``.

    ``predicted`` uses a fixed threshold of 0.5, while ``rejected`` uses the per-language ``threshold``.
    """
    scored = train_toxicity_filter(spark, data_dir).judge(
        read_table(spark, data_dir, "documents")
    )
    predicted = f"int(score >= {DEFAULT_THRESHOLD}) AS predicted"
    return scored.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest ``doc_id`` in each group as kept."""
    duplicate_groups = exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )
    return duplicate_groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document is ``contaminated`` by a verbatim or reparameterized benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash ``fingerprint`` and the smallest ``doc_id`` in its near-duplicate cluster."""
    grouped = simhash.group_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return grouped.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document, with its source's size and target."""
    return build_training_mix(read_table(spark, data_dir, "documents")).usage()


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_chunks",
    )


def page_archive(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive (in a scratch directory by default) and return its per-page index."""
    archive_dir = archive_dir or scratch.new_folder(spark)
    pages.archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return pages.index_pages(spark, archive_dir).drop("file", "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 64 shards."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
