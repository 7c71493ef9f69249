"""Shard rows by weighted rendezvous hashing over regions, racks and shards, using only built-in Spark functions.

At each level of the tree, every child gets an exponentially distributed score from a hash of the row's key and the
child's name. The score is divided by the child's weight and the lowest is selected (CRUSH straw buckets, Weil et al.,
2006). Selection probability is proportional to weight, and a child's score is independent of its siblings. When
weights change, rows therefore only move into or out of the reweighted subtrees, never between unchanged siblings.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from foliowalk.functions.numbers import as_column
from foliowalk.llm.rows import pack_row_struct
from foliowalk.operators.ordering import rank_within

# Region name -> rack name -> shard number -> weight.
Topology = Mapping[str, Mapping[str, Mapping[int, float]]]

_SHARDS_TYPE = "array<struct<name: string, weight: double, shard: int>>"
_RACKS_TYPE = f"array<struct<name: string, weight: double, children: {_SHARDS_TYPE}>>"
_REGIONS_TYPE = f"array<struct<name: string, weight: double, children: {_RACKS_TYPE}>>"


def build_uniform_topology(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> Topology:
    """Build a topology of equally weighted shards 0 to ``n_shards - 1``, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region increases the
    region's weight, so some rows also move to the region's other shards.
    """
    regions: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(n_shards):
        region, rack = divmod(shard // shards_per_rack, racks_per_region)
        regions.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[
            shard
        ] = 1.0
    return regions


def shard_for_key(key: Column | str, topology: Topology, seed: int = 0) -> Column:
    """Return the shard for ``key``, hashed as a string. Null is a valid key. Zero-weight shards receive no rows."""
    regions = _build_weighted_nodes(topology, "")
    if not regions:
        raise ValueError("the topology needs a shard of positive weight")
    key = as_column(key).cast("string")

    def select_child(children: Column) -> Column:
        def score_child(child: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(lit(seed), child["name"], key), 12) + 0.5
            ) / 2.0**52
            return struct(
                (-log(uniform) / child["weight"]).alias("wait"), child.alias("child")
            )

        return array_min(transform(children, score_child))["child"]

    region = select_child(from_json(lit(json.dumps(regions)), _REGIONS_TYPE))
    rack = select_child(region["children"])
    return select_child(rack["children"])["shard"]


def assign_shards(
    df: DataFrame, topology: Topology, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the zero-based row number within the shard in key order.

    Rows with equal keys, including nulls, get the same shard and consecutive slots. Other columns pass through
    unchanged. Slots are computed with a range sort, so even a large shard is numbered in parallel. Empty input
    returns an empty DataFrame.
    """
    sharded_df = pack_row_struct(
        df.drop("shard", "slot"), key=col(key), shard=shard_for_key(key, topology, seed)
    )
    ranked_df = rank_within(sharded_df, ["shard"], ["key", xxhash64(to_json("row"))])
    return ranked_df.select("row.*", "shard", (col("rank") - 1).alias("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``. File names within a shard sort in slot order."""
    sharded_df.orderBy("shard", "slot").write.parquet(
        path, mode="error", partitionBy="shard"
    )


def _build_weighted_nodes(subtree: Mapping, parent_path: str) -> list[dict]:
    """Recursively build the child nodes with positive weight. A subtree's weight is the sum of its shard weights."""
    nodes = []
    for label, value in subtree.items():
        name = f"{parent_path}/{label}"
        if isinstance(value, Mapping):
            children = _build_weighted_nodes(value, name)
            weight = math.fsum(child["weight"] for child in children)
            nodes.append({"name": name, "weight": weight, "children": children})
        elif 0 <= value < math.inf:
            nodes.append({"name": name, "weight": float(value), "shard": label})
        else:
            raise ValueError(
                f"the weight of shard {name} must be finite and not negative"
            )
    return [node for node in nodes if node["weight"] > 0]
