"""Distributed suffix merge sort that finds byte spans duplicated from an earlier document.

Tasks exchange messages, each holding either a front-coded run for a ``node`` to merge or a block's confirmed duplicate
``spans``, which pass through unchanged. Whenever a run is created or merged, each key is retained for its earliest
document only and its occurrences in other documents are emitted as duplicates. As with a map-side combine, each task
then forwards a hot key only once, even if it occurs in a third of all documents.

When there are more key ranges than ``fan_out``, runs are routed through multiple merge levels, as in a butterfly
network. No node splits its run into more than ``fan_out`` partitions, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foliowalk.llm.anchors import AnchorScheme, hash_rows
from foliowalk.llm.batches import to_binary_array, run_offsets
from foliowalk.llm.rows import group_round_robin
from foliowalk.llm.sorted_runs import SortedRun, as_fixed_width_strings, merge_runs

SPAN_DTYPE = np.dtype([("start", "<i4"), ("size", "u1")])
MESSAGE_SCHEMA = "node bigint, run binary, target bigint, spans binary"

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"node": pa.int64(), "run": pa.binary(), "target": pa.int64(), "spans": pa.binary()}
)
_SPAN_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class SuffixSort:
    """Sorts anchored spans into range partitions. ``splitters`` holds the boundary keys in ascending order."""

    anchoring: AnchorScheme
    splitters: np.ndarray
    fan_out: int

    @property
    def n_ranges(self) -> int:
        return len(self.splitters) + 1

    def strides(self) -> list[int]:
        """Return the number of ranges that a node covers at each merge level."""
        n_levels = max(1, math.ceil(math.log2(self.n_ranges) / math.log2(self.fan_out)))
        radix = math.ceil(self.n_ranges ** (1 / n_levels))
        return [radix**level for level in reversed(range(n_levels))]

    def submit(self, run: SortedRun, block_id: int) -> pa.Table:
        """Build the initial sort messages for a block's anchored spans."""
        return _concat_messages(
            self._pass_on(run, run.common_prefixes(), block_id, self.strides()[0])
        )

    def repeats(self, messages: DataFrame) -> DataFrame:
        """Merge the messages from all blocks and return each block's duplicate spans as ``target, spans``."""
        messages = self._exchange(
            messages, self.anchoring.key_bytes, self._finish_stretches
        )
        messages = self._exchange(
            messages, self.anchoring.length, lambda *merged: [self._settle(*merged)[1]]
        )
        return messages.select("target", "spans")

    def _exchange(
        self, messages: DataFrame, width: int, finalize: Callable[..., list[pa.Table]]
    ) -> DataFrame:
        """Shuffle and merge runs level by level, then call ``finalize`` on each range."""

        def make_merge_fn(next_stride: int | None) -> Callable[[pa.Table], pa.Table]:
            def merge(incoming: pa.Table) -> pa.Table:
                node = incoming["node"][0].as_py()
                runs = incoming["run"].drop_null().to_pylist()
                outgoing = [
                    incoming.select(_MESSAGE_ARROW_SCHEMA.names).filter(
                        incoming["run"].is_null()
                    )
                ]
                if runs:
                    merged = *merge_runs(sorted(runs), width), node
                    outgoing += (
                        self._pass_on(*merged, next_stride)
                        if next_stride
                        else finalize(*merged)
                    )
                return _concat_messages(outgoing)

            return merge

        for next_stride in [*self.strides()[1:], None]:
            messages = group_round_robin(messages, "node", self.n_ranges).applyInArrow(
                make_merge_fn(next_stride), MESSAGE_SCHEMA
            )
        return messages

    def _settle(
        self, run: SortedRun, lcps: np.ndarray, node: int
    ) -> tuple[np.ndarray, pa.Table]:
        """Return a mask of each key's occurrences in its earliest document, and duplicate spans for the rest."""
        doc_ids = run.places["doc_id"]
        group_starts = np.flatnonzero(lcps < run.keys.shape[1])
        is_first = doc_ids == np.repeat(
            np.minimum.reduceat(doc_ids, group_starts),
            np.diff(group_starts, append=len(doc_ids)),
        )

        duplicates = np.flatnonzero(~is_first)
        duplicates = run.take(
            duplicates[np.argsort(run.places["block"][duplicates], kind="stable")]
        )
        spans = np.empty(len(duplicates.keys), SPAN_DTYPE)
        spans["start"] = duplicates.places["start"]
        spans["size"] = (
            self.anchoring.length
            if self._holds_windows(run)
            else self.anchoring.sizes(duplicates.keys)
        )
        offsets = run_offsets(duplicates.places["block"])
        targets = duplicates.places["block"][offsets[:-1]]
        nodes = np.full(len(targets), node % self.n_ranges)
        return is_first, pa.table(
            [nodes, pa.nulls(len(nodes)), targets, to_binary_array(spans, offsets)],
            _MESSAGE_ARROW_SCHEMA.names,
        )

    def _pass_on(
        self, run: SortedRun, lcps: np.ndarray, node: int, stride: int
    ) -> list[pa.Table]:
        """Deduplicate a run and partition the remaining keys into one run per node at the next level."""
        is_first, duplicate_spans = self._settle(run, lcps, node)
        run = run.take(is_first)
        if self._holds_windows(run):
            # Only equal windows must be co-located, so hash partition them to avoid skew from hot anchors.
            range_ids = (hash_rows(run.keys) % self.n_ranges).astype(np.int64)
        else:
            range_ids = np.searchsorted(
                as_fixed_width_strings(self.splitters),
                as_fixed_width_strings(run.keys),
                "right",
            )
        nodes = range_ids // stride * stride + node % stride
        order = np.argsort(nodes, kind="stable")
        offsets = run_offsets(nodes[order])
        encoded_runs = [
            run.take(order[start:end]).encode()
            for start, end in zip(offsets[:-1], offsets[1:], strict=True)
        ]
        nulls = pa.nulls(len(encoded_runs))
        return [
            duplicate_spans,
            pa.table(
                [nodes[order[offsets[:-1]]], encoded_runs, nulls, nulls],
                _MESSAGE_ARROW_SCHEMA.names,
            ),
        ]

    def _finish_stretches(
        self, run: SortedRun, lcps: np.ndarray, node: int
    ) -> list[pa.Table]:
        """Deduplicate identical spans, then the windows shared by distinct spans with the same anchor.

        Spans with the same anchor are adjacent in sort order. A hot anchor can cover many ranges, so spans at a
        batch boundary may have matches outside the batch. Their windows go through a second shuffle.
        """
        is_first, duplicate_spans = self._settle(run, lcps, node)
        run = run.take(is_first)
        anchor_ids = np.cumsum(lcps < self.anchoring.anchor_bytes)[is_first]
        outgoing = [duplicate_spans]
        for start in range(0, len(anchor_ids), _SPAN_BATCH_SIZE):
            rows = slice(start, start + _SPAN_BATCH_SIZE)
            batch = run.take(rows)
            batch_anchors = anchor_ids[rows]
            is_boundary = (batch_anchors == batch_anchors[0]) | (
                batch_anchors == batch_anchors[-1]
            )
            doc_ids = batch.places["doc_id"]
            in_multiple_docs = np.isin(
                batch_anchors,
                batch_anchors[1:][
                    (batch_anchors[1:] == batch_anchors[:-1])
                    & (doc_ids[1:] != doc_ids[:-1])
                ],
            )

            interior_windows = self.anchoring.windows(
                batch.take(in_multiple_docs & ~is_boundary)
            )
            outgoing.append(
                self._settle(
                    interior_windows, interior_windows.common_prefixes(), node
                )[1]
            )
            boundary_windows = self.anchoring.windows(batch.take(is_boundary))
            outgoing += self._pass_on(
                boundary_windows,
                boundary_windows.common_prefixes(),
                node,
                self.strides()[0],
            )
        return outgoing

    def _holds_windows(self, run: SortedRun) -> bool:
        return run.keys.shape[1] == self.anchoring.length


def _concat_messages(messages: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(
        table.cast(_MESSAGE_ARROW_SCHEMA) for table in messages
    ).combine_chunks()
