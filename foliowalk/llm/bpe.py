"""BPE encoding and decoding. Encoding uses a memory-mapped lexicon of the corpus's most frequent words.

The lexicon is a minimal transducer from words to token ids. Words missing from it fall back to pairwise merging, so
the ids match those of the tokenizers library regardless of the lexicon's contents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from foliowalk.llm.batches import (
    Batches,
    BatchTransform,
    concat_lists,
    to_list_array,
    lengths_to_offsets,
    slice_batches,
    with_computed_columns,
)
from foliowalk.llm.bpe_merges import BpeMerger
from foliowalk.llm.bpe_model import BpeModel, PreTokenizer
from foliowalk.llm.transducer import MAX_WORD_BYTES, Transducer
from foliowalk.storage.files import resolve_hadoop_path, publish_bytes
from foliowalk.storage.workspace import materialize, scratch_path

# Slice sizes for counting and encoding. Larger slices deduplicate more words but use more memory.
_COUNT_SLICE_BYTES = 16 * 1024**2
_ENCODE_SLICE_BYTES = 4 * 1024**2


@dataclass(frozen=True)
class Lexicon:
    """A BPE model and the ``path`` of its compiled transducer, which Spark distributes to every executor."""

    model: BpeModel
    path: str


def compile_lexicon(
    docs_df: DataFrame, model: BpeModel, max_words: int = 100_000
) -> Lexicon:
    """Compile a lexicon of the most frequent words in the ``text`` column.

    Chunks are counted across all documents, with partial aggregation in each task. The most frequent chunks that occur
    more than once are pre-tokenized and merged on the executors, and at most ``max_words`` short words are collected
    with their token ids. Input without such words produces an empty lexicon, which can still encode any text.
    """

    def count_chunks(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _COUNT_SLICE_BYTES):
            chunks, counts = (
                model.chunks(batch["text"]).flatten().value_counts().flatten()
            )
            is_short = pc.less_equal(pc.binary_length(chunks), MAX_WORD_BYTES)
            yield pa.record_batch({"item": chunks, "n": counts}).filter(is_short)

    def tokenize_chunks(batches: Batches) -> Batches:
        pre_tokenizer = PreTokenizer(model)
        merger = BpeMerger(model)
        for batch in batches:
            words = pre_tokenizer(batch["item"].cast(pa.binary()))
            counts = batch["n"].take(words.value_parent_indices())
            yield pa.record_batch(
                {
                    "item": words.flatten(),
                    "n": counts,
                    "ids": _to_token_id_lists(*merger(words.flatten())),
                }
            )

    total_count = F.sum("n").alias("n")
    counts_df = (
        docs_df.select("text")
        .mapInArrow(count_chunks, "item binary, n bigint")
        .groupBy("item")
        .agg(total_count)
    )
    chunks_df = _select_most_frequent(
        materialize(counts_df.filter(col("n") > 1)), max_words
    )
    words_df = (
        chunks_df.mapInArrow(tokenize_chunks, "item binary, n bigint, ids array<int>")
        .groupBy("item", "ids")
        .agg(total_count)
    )
    entries = (
        words_df.filter(length("item") <= MAX_WORD_BYTES)
        .orderBy(desc("n"), "item")
        .limit(max_words)
        .toArrow()
    )
    transducer = Transducer.compile(
        dict(zip(entries["item"].to_pylist(), entries["ids"].to_pylist(), strict=True))
    )

    spark = docs_df.sparkSession
    # Qualify the path: without a URI scheme, Spark would look on the local disk instead of the default file system.
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_path(spark, "lexicon"))
    path = fs.makeQualified(hadoop_path).toString()
    publish_bytes(spark, path, transducer.to_bytes())
    spark.sparkContext.addFile(path)
    return Lexicon(model, path)


def encode(docs_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Tokenize the full ``text`` column into ``ids`` in one pass without a shuffle, replacing any existing ``ids``.

    Special tokens are recognized where they appear literally in the text, and none are added. Null and empty texts
    produce empty lists. Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    """
    return with_computed_columns(
        docs_df,
        "text",
        "ids array<int>",
        lambda: _Encoder(lexicon),
        _ENCODE_SLICE_BYTES,
    )


def decode(df: DataFrame, model: BpeModel) -> DataFrame:
    """Decode the ``ids`` column into ``decoded``, including special tokens and replacing any existing ``decoded``.

    A byte-level model reconstructs the text. A model without a decoder returns its tokens joined by spaces, as the
    tokenizers library does. Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    return with_computed_columns(
        df, "ids", "decoded string", lambda: _make_decoder(model)
    )


def encode_and_decode(docs_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Apply :func:`encode` followed by :func:`decode`, using one Python worker instead of two."""

    def make_transform() -> BatchTransform:
        encoder = _Encoder(lexicon)
        decoder = _make_decoder(lexicon.model)

        def round_trip(texts: pa.Array) -> list[pa.Array]:
            (ids,) = encoder(texts)
            return [ids, *decoder(ids)]

        return round_trip

    return with_computed_columns(
        docs_df,
        "text",
        "ids array<int>, decoded string",
        make_transform,
        _ENCODE_SLICE_BYTES,
    )


def _select_most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``n``.

    The threshold comes from a histogram, which avoids merging every partition's top rows in a single task.
    """
    histogram = counts_df.groupBy("n").count().orderBy(desc("n")).take(limit)
    n_bins = bisect_right(list(accumulate(n_items for _, n_items in histogram)), limit)
    return (
        counts_df.filter(col("n") >= histogram[n_bins - 1].n)
        if n_bins
        else counts_df.limit(0)
    )


def _make_decoder(model: BpeModel) -> BatchTransform:
    # Out-of-range ids are clipped to the trailing None sentinel.
    tokens = pa.array([*model.spellings(), None], pa.binary())
    separator = b"" if model.decodes_bytes else b" "
    is_known = tokens.is_valid().to_numpy(zero_copy_only=False)

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        ids = np.clip(id_lists.flatten().fill_null(-1).to_numpy(), -1, len(tokens) - 1)
        offsets = lengths_to_offsets(is_known[ids])[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            to_list_array(tokens.take(ids[is_known[ids]]), offsets), separator
        )
        return [
            pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        ]

    return decode_batch


class _Encoder:
    """Encodes slices of texts. Per slice, each distinct chunk is split once and each distinct word is encoded once."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.model = model = lexicon.model
        self.transducer = Transducer.open(
            SparkFiles.get(lexicon.path.rpartition("/")[2])
        )
        self.split = PreTokenizer(model)
        self.merge = BpeMerger(model)
        self.specials = pa.array(list(model.special_tokens), pa.binary())
        self.special_ids = pa.array(
            [[token_id] for token_id in model.special_tokens.values()],
            pa.list_(pa.int32()),
        )

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        return [_encode_distinct_items(self.model.chunks(texts), self._encode_chunks)]

    def _encode_chunks(self, chunks: pa.BinaryArray) -> pa.ListArray:
        ids = _encode_distinct_items(self.split(chunks), self._encode_words)
        indices = pc.coalesce(
            pc.index_in(chunks, self.specials),
            len(self.specials) + np.arange(len(chunks)),
        )
        return pa.concat_arrays([self.special_ids, ids]).take(indices)

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        in_lexicon, *lookup_result = self.transducer.look_up(words)
        indices = np.where(
            in_lexicon, np.arange(len(words)), len(words) + np.cumsum(~in_lexicon) - 1
        )
        return pa.concat_arrays(
            [
                _to_token_id_lists(*lookup_result),
                _to_token_id_lists(*self.merge(words.filter(~in_lexicon))),
            ]
        ).take(indices)


def _encode_distinct_items(
    lists: pa.ListArray, encode_items: Callable[[pa.BinaryArray], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct item once and return the concatenated token ids for each list."""
    items = lists.flatten().dictionary_encode()
    return concat_lists(
        encode_items(items.dictionary).take(items.indices), lists.offsets
    )


def _to_token_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return to_list_array(ids.astype(np.int32), offsets)
