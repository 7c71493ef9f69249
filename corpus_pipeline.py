"""Convert raw documents to token ids: quality filtering, deduplication, source mixing and BPE tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory. All stages but the last return the columns of ``documents``. Every stage processes texts without truncation,
passes extra columns through regardless of their names, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from foliowalk.llm import bpe, jaccard_join, mixing, quality, suffix_dedup
from foliowalk.llm.bpe_model import BpeModel
from foliowalk.llm.queries import (
    BPE_FILE,
    cycling_weights,
    build_line_labeller,
    read_table,
    tokenizer_path,
)
from foliowalk.storage.files import require_absent
from foliowalk.storage.workspace import materialize, save_parquet, temporary_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate, as learned from the labelled documents.

    Null and empty texts count as too short. Only the text is checked, so other nulls and duplicate rows are kept.
    """
    return quality.drop_low_quality(docs, build_line_labeller(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null ids sort last, and identical rows are deduplicated. Null and empty texts are never clustered and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 bytes or more, keeping each only in the first document that contains it.

    Documents that become empty are dropped. Null and empty texts and rows with a null id pass through unchanged, and
    rows that share an id are not deduplicated against each other. ``n_chars`` is recomputed.
    """
    return _recompute_n_chars(suffix_dedup.remove_repeats(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears once per epoch that includes all or part of it.

    Null is treated as its own source, and duplicate rows count separately. Null and empty texts contribute no words.
    ``n_chars`` is recomputed.
    """
    return _recompute_n_chars(
        mixing.plan_mix(docs, mixing.MixConfig(cycling_weights)).documents()
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its BPE ``ids``, the token count ``n_tokens`` and the digest ``decoded_sha256``.

    Null and empty texts produce no ids, and duplicate rows are kept. Existing columns with these names are overwritten,
    and any column named ``decoded`` is dropped.
    """
    model = BpeModel.load(tokenizer_path(BPE_FILE))
    encoded = bpe.encode_and_decode(docs, bpe.compile_lexicon(docs, model))
    summary_columns = {
        "n_tokens": size("ids").cast("bigint"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded.withColumns(summary_columns).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_dedup", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, write the result to a new directory and clean up the intermediate tables."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the encoded documents"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    require_absent(spark, args.output)
    with temporary_steps(spark):
        save_parquet(run(spark, args.data), args.output)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


if __name__ == "__main__":
    main()
