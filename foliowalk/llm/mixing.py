"""Mix sources to target weights, in blocks of a fixed number of words.

The documents of each source are concatenated in pseudorandom order, and this stream is split into blocks. Each
output shard samples how many of its slots go to each source. A source's slots, numbered across all shards, are mapped
through a new permutation of its blocks for every pass over it, called an *epoch*. Blocks and slots are then joined
by index. Only counts are shuffled until the texts of the mix are requested.

A source's partial last block ends each epoch, and its final slot is truncated to match its target word count exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from foliowalk.llm.batches import Batches, concat_ranges, mix64
from foliowalk.llm.mixing_draws import (
    compute_capped_targets,
    sample_slot_counts,
    permute,
)
from foliowalk.llm.rows import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    pack_row_struct,
    digest,
    word_count,
)
from foliowalk.operators.ordering import sort_into_partitions, with_running_sums
from foliowalk.operators.skew import repartition_by_keys
from foliowalk.storage.workspace import literal_table, materialize

# The weight of each source, or a function that returns the weights of all sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

MAX_SOURCES = 100_000

# Shards are sampled in groups, one task per group. This bounds the table of counts by group and source.
_MAX_GROUP_COUNTS = 2**20
_SOURCES_SCHEMA = (
    "source string, source_index int, weight double, source_size bigint, target double"
)
_SLOTS_SCHEMA = "shard bigint, slot bigint, source_index int, epoch bigint, block bigint, n_words bigint"


@dataclass(frozen=True)
class MixConfig:
    """The mix targets ``scale`` times the input word count, and samples each word at most ``max_epochs`` times."""

    weights: Weights
    scale: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    blocks_per_shard: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.scale < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "scale must not be negative, and max_epochs, block and shard sizes must be positive"
            )

    def weights_of(self, sources: Sequence[str | None]) -> list[float]:
        """Return the weight of each source. Sources missing from a weight mapping default to 0."""
        weights = (
            self.weights(sources)
            if callable(self.weights)
            else [self.weights.get(name, 0) for name in sources]
        )
        if not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("weights must be finite and not negative")
        return list(map(float, weights))


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of ``docs``.

    ``sources`` has each source's weight, size and target. ``layout`` has each row's ``start`` in its source's stream.
    ``slots`` maps each ``slot`` of each ``shard`` to a source, epoch and ``block``.
    """

    docs: DataFrame
    recipe: MixConfig
    sources: DataFrame
    layout: DataFrame
    slots: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target, taken`` for every input row.

        ``taken`` is the number of words sampled from the row, summed over all epochs.
        """
        sampled_counts = (
            self._pieces()
            .groupBy("source_index", "start")
            .agg(F.sum("span.n_words").alias("taken"))
        )
        nonempty_rows = self.layout.filter(col("size") > 0).join(
            sampled_counts, ["source_index", "start"], "left"
        )
        all_rows = nonempty_rows.unionByName(
            self.layout.filter(col("size") == 0), allowMissingColumns=True
        ).fillna({"taken": 0})
        enriched_rows = all_rows.join(broadcast(self.sources), "source_index")
        return enriched_rows.select(
            "doc_id", "source", "size", "source_size", "target", "taken"
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per document and epoch in which it is sampled.

        A fully sampled document is unchanged. Otherwise ``text`` holds the sampled words in their original order,
        each with its trailing whitespace.
        """
        spans = sort_array(collect_list("span")).alias("spans")
        is_whole = (F.sum("span.n_words") == col("size")).alias("is_whole")
        doc_spans = (
            self._pieces().groupBy("key", "start", "size", "epoch").agg(spans, is_whole)
        )

        def select_sampled_words(words: Column) -> Column:
            return flatten(
                transform(
                    "spans",
                    lambda span: F.slice(words, span["first"] + 1, span["n_words"]),
                )
            )

        partial_text = array_join(
            _apply_to_words(
                col("row.text"),
                f"{WORD_PATTERN}{WHITESPACE_PATTERN}*",
                select_sampled_words,
            ),
            "",
        )
        text = when(col("is_whole"), col("row.text")).otherwise(partial_text)
        return (
            self._rows()
            .join(doc_spans, "key")
            .select(col("row").withField("text", text).alias("row"))
            .select("row.*")
        )

    def blocks(self) -> DataFrame:
        """Return the mix as training blocks: ``shard, slot, source, doc_ids, words``."""
        assignments = collect_list(
            struct("shard", "slot", "source_index", "span")
        ).alias("uses")
        sampled_docs = self._rows().join(
            self._pieces().groupBy("key", "start").agg(assignments), "key"
        )

        def slice_spans(words: Column) -> Column:
            def attach_words(assignment: Column) -> Column:
                return assignment.withField(
                    "words",
                    F.slice(
                        words,
                        assignment["span"]["first"] + 1,
                        assignment["span"]["n_words"],
                    ),
                )

            return transform("uses", attach_words)

        segments = sampled_docs.select(
            "start",
            "row.doc_id",
            inline(_apply_to_words(col("row.text"), WORD_PATTERN, slice_spans)),
        )
        sorted_segments = sort_array(
            collect_list(struct("start", "doc_id", "words"))
        ).alias("parts")
        packed_blocks = segments.groupBy("shard", "slot", "source_index").agg(
            sorted_segments
        )
        doc_ids = col("parts.doc_id").alias("doc_ids")
        words = flatten("parts.words").alias("words")
        return packed_blocks.join(broadcast(self.sources), "source_index").select(
            "shard", "slot", "source", doc_ids, words
        )

    def _rows(self) -> DataFrame:
        """Return the deduplicated input rows. Duplicates have their own layout offsets but share this content."""
        return _with_row_key(self.docs).dropDuplicates(["key"])

    def _pieces(self) -> DataFrame:
        """Return one row per slot and document in its block, with the ``span`` of words sampled from the document."""
        block_size = self.recipe.block_words
        start = col("start")
        end = col("start") + col("size")
        block_range = sequence(
            expr(f"start div {block_size}"),
            expr(f"(start + size - 1) div {block_size}"),
        )
        doc_blocks = self.layout.filter(col("size") > 0).withColumn(
            "block", explode(block_range)
        )
        span_start = greatest(start, col("block") * block_size)
        n_words = least(end, col("block") * block_size + col("n_words")) - span_start
        span = struct(
            (span_start - start).cast("int").alias("first"),
            n_words.cast("int").alias("n_words"),
        )
        return (
            doc_blocks.join(self.slots, ["source_index", "block"])
            .filter(n_words > 0)
            .withColumn("span", span)
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of rows with ``doc_id``, ``source`` and ``text``. The plan does not depend on row order.

    Null is treated as its own source. A null or blank text has no words and is never sampled. Duplicate rows and null
    ids get no special handling, and extra columns are passed through. Empty input returns an empty mix. One total per
    source is collected to the driver, so more than ``MAX_SOURCES`` sources raise ``ValueError``. Each source's layout
    is computed across many tasks, so a source can be any size.
    """
    spark = docs.sparkSession
    doc_sizes = materialize(
        _with_row_key(docs).select(
            "key", "row.doc_id", "row.source", word_count("row.text").alias("size")
        )
    )
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"the column source has more than {MAX_SOURCES} values; group them first"
        )

    names = [name for name, _ in totals]
    sizes = [size for _, size in totals]
    weights = config.weights_of(names)
    targets = compute_capped_targets(
        sizes, weights, config.scale * sum(sizes), config.max_epochs
    )
    sources = literal_table(
        spark,
        zip(names, range(len(names)), weights, sizes, map(float, targets)),
        _SOURCES_SCHEMA,
    )

    source_lookup = sources.select(col("source").alias("name"), "source_index")
    indexed_docs = doc_sizes.join(
        broadcast(source_lookup), col("source").eqNullSafe(col("name"))
    ).drop("source", "name")
    sorted_docs = sort_into_partitions(
        indexed_docs,
        ["source_index"],
        [xxhash64("doc_id", "size", lit(config.seed)), "key"],
    )
    end_offsets = with_running_sums(sorted_docs, ["source_index"], {"end": col("size")})
    layout = materialize(
        end_offsets.withColumn("start", col("end") - col("size")).drop("end")
    )
    slots = _sample_slots(
        spark,
        np.array(sizes, np.int64),
        np.array(list(map(round, targets)), np.int64),
        config,
    )
    return MixPlan(docs, config, sources, layout, slots)


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Pack the columns into a ``row`` struct and add a content hash ``key`` that only identical rows share."""
    return pack_row_struct(docs).withColumn("key", digest(to_json("row")))


def _apply_to_words(
    text: Column, pattern: str, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to the words of a text. Binding them first avoids re-tokenizing the text inside a lambda."""
    return transform(array(regexp_extract_all(text, lit(pattern), 0)), func)[0]


def _sample_slots(
    spark: SparkSession, sizes: np.ndarray, targets: np.ndarray, config: MixConfig
) -> DataFrame:
    """Assign a block to every slot of every shard, given each source's size and target in words."""
    block_size = config.block_words
    shard_size = config.blocks_per_shard
    blocks_per_epoch = -(-sizes // block_size)
    full_epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
    quotas = full_epochs * blocks_per_epoch + -(-remainder // block_size)

    n_shards = math.ceil(quotas.sum() / shard_size)
    group_size = max(
        1, math.isqrt(n_shards), math.ceil(n_shards * len(sizes) / _MAX_GROUP_COUNTS)
    )
    rng, allocated, groups = (
        np.random.default_rng(config.seed),
        np.zeros_like(quotas),
        [],
    )
    for first_shard in range(0, n_shards, group_size):
        counts = sample_slot_counts(rng, quotas - allocated, group_size * shard_size)
        groups.append((first_shard, allocated, counts))
        allocated = allocated + counts

    def build_shard(
        shard: int, allocated: np.ndarray, counts: np.ndarray, rng: np.random.Generator
    ) -> pa.RecordBatch:
        source = np.repeat(np.arange(len(counts)), counts)
        epoch, position = np.divmod(
            concat_ranges(allocated, counts), blocks_per_epoch[source]
        )
        keys = mix64(
            mix64((source << 32 | epoch).astype(np.uint64)) + np.uint64(config.seed)
        )
        remaining_words = (
            np.minimum(sizes[source], targets[source] - epoch * sizes[source])
            - position * block_size
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": rng.permutation(len(source)),
                "source_index": source.astype(np.int32),
                "epoch": epoch,
                "block": permute(position, sizes[source] // block_size, keys),
                "n_words": np.minimum(remaining_words, block_size),
            }
        )

    def generate_shards(batches: Batches) -> Batches:
        for group in (group for batch in batches for group in batch.to_pylist()):
            shard = group["first_shard"]
            allocated = np.array(group["used"])
            remaining = np.array(group["counts"])
            while remaining.any():
                rng = np.random.default_rng([config.seed, 1, shard])
                counts = sample_slot_counts(rng, remaining, shard_size)
                yield build_shard(shard, allocated, counts, rng)
                shard = shard + 1
                allocated = allocated + counts
                remaining = remaining - counts

    groups_df = literal_table(
        spark, groups, "first_shard bigint, used array<bigint>, counts array<bigint>"
    )
    return materialize(
        repartition_by_keys(groups_df, "first_shard").mapInArrow(
            generate_shards, _SLOTS_SCHEMA
        )
    )
