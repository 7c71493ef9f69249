"""Queries that run each operator with production settings on its full input table in a data directory.

The queries report digests and counts. For texts, spans, ids and files, call the operators directly.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
)

from foliowalk.llm import (
    bpe,
    jaccard_join,
    language_id,
    mixing,
    quality,
    sharding,
    suffix_dedup,
    top_k,
)
from foliowalk.llm.bpe_model import BpeModel
from foliowalk.llm.crf import Crf
from foliowalk.llm.token_counts import count_tokens
from foliowalk.llm.url_filter import UrlRule, classify_urls
from foliowalk.sources.tables import table_path
from foliowalk.storage.files import exists
from foliowalk.storage.workspace import materialize

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
N_SHARDS = 8
QUERY_STRIDE = 100
BPE_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def cycling_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [position % 3 + 1 for position in range(len(sources))]


def build_line_labeller(spark: SparkSession, data_dir: str) -> Crf:
    """Train a line labeller on the corpus, or warn and return the all-content labeller if ``labels`` is missing."""
    if not exists(spark, table_path(data_dir, "labels")):
        log.warning(
            "%s has no labels, so only length and repetition decide on quality",
            data_dir,
        )
        return quality.ALL_CONTENT_LABELLER
    return quality.train_line_labeller(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL filter verdict for each page, with the matching rule or terms."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    terms = concat_ws(",", "strict_hits", "soft_hits").alias("terms")
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", terms, "soft_weight"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents, selected by id hash, is held out from training."""
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train_language_model(docs.filter(~held_out))
    return language_id.identify_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model
    ).drop("text")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path(PIECE_FILE, tokenizer_dir)).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, excluding self-matches."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"))
    return top_k.search(
        top_k.build_index(vectors), vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot in a topology of 2 regions x 2 racks x 2 shards.

    ``grown_shard`` is the assignment after adding a third region with one shard. Null text is treated as empty,
    giving size 1 and checksum 0.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = (length(text_bytes).cast("bigint") + 1).alias("size")
    checksum = crc32(text_bytes).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", size, checksum, lit("key").alias("law")
    )
    # A range sort scans its input twice, so materialize the sizes and checksums first.
    sharded_df = sharding.assign_shards(
        materialize(docs), sharding.build_uniform_topology(N_SHARDS)
    )
    return sharded_df.withColumn(
        "grown_shard",
        sharding.shard_for_key("doc_id", sharding.build_uniform_topology(N_SHARDS + 1)),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts (50-byte minimum match) and a digest of the retained bytes."""
    repeats_df = suffix_dedup.find_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return repeats_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = BpeModel.load(tokenizer_path(BPE_FILE, tokenizer_dir))
    tokenized_df = bpe.encode_and_decode(docs, bpe.compile_lexicon(docs, model))
    return tokenized_df.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    usage_df = mixing.plan_mix(docs, mixing.MixConfig(cycling_weights)).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter flags, using a line labeller trained on ``labels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    quality_df = quality.evaluate_quality(docs, build_line_labeller(spark, data_dir))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )
