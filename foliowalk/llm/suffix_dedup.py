"""Exact substring deduplication: remove substrings that also occur in an earlier document (Lee et al., 2022).

A full suffix array would shuffle about 40 times the corpus size. A sparse suffix array gives the same result:

1. Pack documents into compressed, size-bounded blocks in read order. Placement does not depend on a key, which
   avoids key skew.
2. Consider only the suffixes at anchors, about one in thirteen (:mod:`foliowalk.llm.anchors`).
3. Compare four-byte anchor fingerprints across blocks. A suffix with a unique fingerprint cannot be a duplicate and
   is pruned before sorting. A hash collision only adds an extra candidate.
4. Sort the candidates within each block, shuffle them as front-coded runs and merge them
   (:mod:`foliowalk.llm.suffix_sort`). Every removal is decided in this step by exact byte comparison.
5. Send the duplicate spans back to their blocks and remove them from the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from foliowalk.llm.anchors import AnchorScheme, AnchoredSpans
from foliowalk.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_batches,
)
from foliowalk.llm.rows import rename_by_position, group_round_robin
from foliowalk.llm.sorted_runs import LOCATION_DTYPE, SortedRun
from foliowalk.llm.suffix_sort import MESSAGE_SCHEMA, SPAN_DTYPE, SuffixSort
from foliowalk.operators.ordering import rank_within
from foliowalk.storage.workspace import materialize

# Caps the number of splitters sent to each task. Past this limit, ranges grow in size rather than in number.
MAX_RANGES = 2**20

_SAMPLES_PER_BLOCK = 64
_RESULT_SCHEMA = "removed array<struct<start: bigint, end: bigint>>, kept binary"


@dataclass(frozen=True)
class SuffixDedupConfig:
    """Deduplication settings. ``length`` is the minimum match length in bytes; the others only affect performance.

    A task holds one block of ``block_bytes`` of text, one oversized document, or a range with as many suffixes.
    """

    length: int = 50
    block_bytes: int = 4 * 1024**2
    fan_out: int = 1024


def find_repeats(
    docs: DataFrame, config: SuffixDedupConfig = SuffixDedupConfig()
) -> DataFrame:
    """Find the bytes of ``text`` covered by a substring that also occurs in a document with a smaller ``doc_id``.

    Adds or replaces ``removed``, the maximal duplicate spans as UTF-8 byte offsets ``start, end``, and ``kept``, the
    remaining bytes. Matches may overlap, never cross document boundaries, and are computed on the original input.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with a
    null id are excluded from matching. Empty input returns an empty DataFrame.
    """
    docs = docs.drop("removed", "kept")
    return _compute_repeats(docs, config, whole_characters=False).toDF(
        *docs.columns, "removed", "kept"
    )


def remove_repeats(
    docs: DataFrame, config: SuffixDedupConfig = SuffixDedupConfig()
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text`` and drop rows that become empty.

    A character is removed only if all of its bytes are duplicates, so the text remains valid UTF-8. Null and empty
    input texts, and all other columns, are unchanged.
    """
    text_col = f"_{docs.columns.index('text')}"
    has_repeats = size("removed") > 0
    retained_df = _compute_repeats(docs, config, whole_characters=True).filter(
        ~has_repeats | (F.length("kept") > 0)
    )
    deduped_df = retained_df.withColumn(
        text_col, when(has_repeats, col("kept").cast("string")).otherwise(col(text_col))
    )
    return deduped_df.drop("removed", "kept").toDF(*docs.columns)


def _compute_repeats(
    docs: DataFrame, config: SuffixDedupConfig, whole_characters: bool
) -> DataFrame:
    """Return the input columns, renamed by position, followed by ``removed`` and ``kept``."""
    layout = _BlockLayout(
        AnchorScheme(config.length),
        docs.columns.index("doc_id"),
        docs.columns.index("text"),
    )
    positional_df = rename_by_position(docs)
    blocks_df = _materialize_blocks(positional_df, layout, config.block_bytes)
    stats = blocks_df.select(
        F.sum("n_bytes"), F.sum(size("samples")), F.max("writer") + 1, F.max("turn") + 1
    ).first()
    n_bytes, n_samples, n_writers, max_blocks_per_writer = (
        value or 1 for value in stats
    )
    blocks_df = blocks_df.withColumn("block", col("turn") * n_writers + col("writer"))
    n_blocks = n_writers * max_blocks_per_writer
    n_partitions = math.ceil(n_bytes / config.block_bytes)
    splitters = _compute_range_bounds(
        blocks_df, n_samples, min(n_partitions, MAX_RANGES), layout.anchoring.key_bytes
    )
    sorter = SuffixSort(layout.anchoring, splitters, config.fan_out)

    def start_sort(block: pa.Table, match_flags: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        return sorter.submit(
            _find_candidate_spans(
                layout, _deserialize_block(block), block_id, match_flags, n_partitions
            ),
            block_id,
        )

    def deduplicate_block(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        table = _deserialize_block(block)
        spans = flatten_bytes(duplicates["spans"])[0].view(SPAN_DTYPE)
        removed_spans, retained_bytes = _remove_spans(
            *flatten_bytes(table.column(layout.text)), spans, whole_characters
        )
        return table.append_column("removed", removed_spans).append_column(
            "kept", retained_bytes
        )

    grouped_blocks = group_round_robin(
        blocks_df.select("block", "rows"), "block", n_blocks
    )
    match_flags_df = _compare_fingerprints(blocks_df, layout, n_partitions)
    messages = grouped_blocks.cogroup(
        group_round_robin(match_flags_df, "origin", n_blocks)
    ).applyInArrow(start_sort, MESSAGE_SCHEMA)
    grouped_duplicates = group_round_robin(sorter.repeats(messages), "target", n_blocks)
    schema = StructType(
        [*positional_df.schema.toNullable(), *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return grouped_blocks.cogroup(grouped_duplicates).applyInArrow(
        deduplicate_block, schema
    )


@dataclass(frozen=True)
class _BlockLayout:
    """The anchor scheme and the ``doc_id`` and ``text`` column indices used to read a block."""

    anchoring: AnchorScheme
    doc_id: int
    text: int

    def stretches(
        self, table: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, AnchoredSpans]:
        """Return the concatenated bytes of all texts and the anchored spans of rows with a non-null id."""
        data, offsets = flatten_bytes(table.column(self.text))
        spans = self.anchoring.stretches(data, offsets)
        return data, spans.take(
            np.asarray(table.column(self.doc_id).is_valid())[spans.row]
        )

    def addresses(
        self, data: np.ndarray, spans: AnchoredSpans, n_buckets: int
    ) -> np.ndarray:
        """Return a hash per anchor, with its bucket in the high 32 bits and its fingerprint in the low 32 bits."""
        return self.anchoring.fingerprints(data, spans) % np.uint64(n_buckets << 32)


def _materialize_blocks(
    df: DataFrame, layout: _BlockLayout, block_bytes: int
) -> DataFrame:
    """Pack rows into compressed blocks, returning ``rows, n_bytes, samples, writer, turn`` for each block.

    ``writer`` is the partition id and ``turn`` is the block's index within that partition. Blocks are materialized
    so that offsets within a block are stable for all downstream tasks.
    """

    def serialize_blocks(batches: Batches) -> Batches:
        for batch in slice_batches(batches, layout.text, block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write(batch)
            data, spans = layout.stretches(batch)
            n_samples = min(
                len(spans.row), math.ceil(_SAMPLES_PER_BLOCK * len(data) / block_bytes)
            )
            sample_indices = np.random.default_rng(len(data)).choice(
                len(spans.row), n_samples
            )
            samples = [
                key.tobytes()
                for key in layout.anchoring.keys(data, spans.take(sample_indices))
            ]
            yield pa.record_batch(
                {
                    "rows": [zstandard.compress(sink.getvalue().to_pybytes())],
                    "n_bytes": [len(data)],
                    "samples": pa.array([samples], pa.list_(pa.binary())),
                }
            )

    blocks_df = df.mapInArrow(
        serialize_blocks, "rows binary, n_bytes bigint, samples array<binary>"
    )
    # The low 33 bits of monotonically_increasing_id are the row index within the partition.
    id_cols = {
        "writer": spark_partition_id(),
        "turn": monotonically_increasing_id() % 2**33,
    }
    return materialize(blocks_df.withColumns(id_cols))


def _deserialize_block(block: pa.Table | pa.RecordBatch) -> pa.Table:
    return pa.ipc.open_stream(zstandard.decompress(block["rows"][0].as_py())).read_all()


def _compute_range_bounds(
    blocks_df: DataFrame, n_samples: int, n_ranges: int, width: int
) -> np.ndarray:
    """Select fewer than ``n_ranges`` splitters that partition all spans, and thus candidates, into bounded ranges."""
    if n_ranges == 1:
        return np.empty((0, width), np.uint8)
    ranked_df = rank_within(
        blocks_df.select(explode("samples").alias("key")), [], ["key"]
    )
    is_splitter = (col("rank") % math.ceil(n_samples / n_ranges) == 0) & (
        col("rank") < n_samples
    )
    keys = ranked_df.filter(is_splitter).select("key").toArrow()["key"].unique().sort()
    return flatten_bytes(keys)[0].reshape(-1, width)


def _compare_fingerprints(
    blocks_df: DataFrame, layout: _BlockLayout, n_buckets: int
) -> DataFrame:
    """Return ``origin, bucket, flags``: bitmaps marking each block's distinct fingerprints found in another block."""

    def emit_fingerprints(batches: Batches) -> Batches:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            hashes = np.sort(
                layout.addresses(
                    *layout.stretches(_deserialize_block(block)), n_buckets
                )
            )
            hashes = hashes[run_offsets(hashes)[:-1]]
            offsets = run_offsets(hashes >> 32)
            yield pa.record_batch(
                {
                    "origin": np.repeat(block["block"].to_numpy(), len(offsets) - 1),
                    "bucket": (hashes[offsets[:-1]] >> 32).astype(np.int64),
                    "prints": to_binary_array(hashes.astype(np.uint32), offsets),
                }
            )

    def flag_duplicates(bucket: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(bucket["prints"])
        fingerprints = data.view(np.uint32)
        counts = np.diff(offsets) // 4
        order = np.argsort(fingerprints)
        frequencies = np.diff(run_offsets(fingerprints[order]))
        positions, byte_offsets = _bit_positions(counts)
        bits = np.zeros(8 * byte_offsets[-1], bool)
        bits[positions[order[np.repeat(frequencies > 1, frequencies)]]] = True
        return bucket.select(["origin", "bucket"]).append_column(
            "flags", to_binary_array(np.packbits(bits), byte_offsets)
        )

    fingerprints_df = blocks_df.select("block", "rows").mapInArrow(
        emit_fingerprints, "origin bigint, bucket bigint, prints binary"
    )
    return group_round_robin(fingerprints_df, "bucket", n_buckets).applyInArrow(
        flag_duplicates, "origin bigint, bucket bigint, flags binary"
    )


def _bit_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit positions and byte offsets of concatenated, byte-aligned bitmaps with the given bit counts."""
    byte_offsets = lengths_to_offsets((counts + 7) // 8)
    return concat_ranges(8 * byte_offsets[:-1], counts), byte_offsets


def _find_candidate_spans(
    layout: _BlockLayout,
    table: pa.Table,
    block_id: int,
    match_flags: pa.Table,
    n_buckets: int,
) -> SortedRun:
    """Return a sorted run of the spans whose fingerprints occur in another block or in multiple rows of this one."""
    data, spans = layout.stretches(table)
    hashes = layout.addresses(data, spans, n_buckets)
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    positions, _ = _bit_positions(
        np.diff(run_offsets(hashes[order[offsets[:-1]]] >> 32))
    )
    in_other_block = (
        np.unpackbits(flatten_bytes(match_flags.sort_by("bucket")["flags"])[0])[
            positions
        ]
        == 1
    )
    first_rows, last_rows = (
        ufunc.reduceat(spans.row[order], offsets[:-1])
        for ufunc in (np.minimum, np.maximum)
    )
    candidates = spans.take(
        np.sort(
            order[
                np.repeat(in_other_block | (first_rows < last_rows), np.diff(offsets))
            ]
        )
    )

    locations = np.empty(len(candidates.row), LOCATION_DTYPE)
    locations["doc_id"] = (
        table.column(layout.doc_id).fill_null(0).to_numpy()[candidates.row]
    )
    locations["block"], locations["start"] = block_id, candidates.start
    return SortedRun.sort(layout.anchoring.keys(data, candidates), locations)


def _remove_spans(
    data: np.ndarray, offsets: np.ndarray, spans: np.ndarray, whole_characters: bool
) -> tuple[pa.ListArray, pa.BinaryArray]:
    """Merge overlapping spans within each text and remove them. Return the merged spans and the retained bytes."""
    spans = spans[np.argsort(spans["start"])]
    starts = spans["start"].astype(np.int64)
    max_ends, rows = (
        np.maximum.accumulate(starts + spans["size"]),
        np.searchsorted(offsets, starts, "right") - 1,
    )
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    starts, ends, rows = (
        starts[is_boundary[:-1]],
        max_ends[is_boundary[1:]],
        rows[is_boundary[:-1]],
    )
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts, ends = (
                starts + is_continuation_byte[starts],
                ends - is_continuation_byte[ends],
            )
        starts, ends, rows = (column[starts < ends] for column in (starts, ends, rows))

    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    is_retained = np.repeat(
        np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
    )
    retained_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
    return to_list_array(removed_spans, span_offsets), to_binary_array(
        data[is_retained], retained_offsets
    )
