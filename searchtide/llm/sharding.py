"""Size-balanced sharding that keeps groups together, using Karmarkar-Karp differencing.

Each group starts as a partial partition with one non-empty subset. The two partial partitions with
the largest spread are merged, pairing the heaviest subset of one with the lightest of the other,
until only one remains. Each task runs this on a block with a bounded number of groups. The few
unusually heavy groups are assigned first, and each block offsets its share of the resulting
imbalance by treating it as an extra partial partition.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from searchtide.operators.joins import find_hot_keys, skew_join
from searchtide.operators.tasks import register_pickle_by_value
from searchtide.scratch import discard, materialize, materialize_with_metrics

register_pickle_by_value(__name__)

# A group is heavy if it exceeds N times the mean size, so at most 1 in N groups can be heavy.
_HEAVY_GROUP_FACTOR = 16
_SLOT_BUCKETS = 1024


def assign_shards(
    rows: DataFrame,
    shards: int,
    *,
    size: Column,
    group: Column,
    block_groups: int = 32_768,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard``, and a contiguous zero-based ``slot`` within the shard.

    Rows with the same ``group``, including null, share a shard. A null or negative size counts as
    0. Duplicate rows get separate slots, and existing columns with the three output names are
    replaced. Ties are broken on the group value, so the result is independent of input order.
    Each task holds up to about ``block_groups`` groups, which should be several hundred times
    ``shards``.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    row = struct("*")
    items = rows.select(
        row.alias("row"),
        greatest(size.cast("bigint"), lit(0)).alias("size"),
        group.alias("group"),
        xxhash64(row.cast("string")).alias("draw"),
    )
    items = materialize(items, "items")
    groups = items.groupBy("group").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    groups = materialize(groups, "groups")
    group_shards = _place(groups.drop("rows"), shards, block_groups).select(
        "group", "shard"
    )
    assigned = materialize(
        skew_join(items, group_shards, "group", hot=find_hot_keys(groups, "group")),
        "placed",
    )
    discard(items, groups)
    output_row = col("row")
    for name in ("size", "shard", "slot"):
        output_row = output_row.withField(name, col(name))
    return _with_slots(assigned).select(output_row.alias("row")).select("row.*")


def write_shards(
    assigned: DataFrame, path: str, file_bytes: int = 256 << 20
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory and return its manifest.

    ``path/rows`` has one partition directory per non-empty shard. Multiple tasks can write a shard;
    each file holds consecutive slots in order, with a total ``size`` of at most ``file_bytes`` on
    average. ``path/manifest`` is written last, from the stored files. It lists each file's
    ``shard``, ``file`` (relative to ``path/rows``), ``first_slot``, ``rows`` and ``size``.
    """
    spark = assigned.sparkSession
    assigned, metrics = materialize_with_metrics(assigned, "slots", size=F.sum("size"))
    num_partitions = max(1, math.ceil((metrics["size"] or 0) / file_bytes))
    partitioned = assigned.repartitionByRange(
        num_partitions, "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    partitioned.write.partitionBy("shard").parquet(f"{path}/rows")
    discard(assigned)

    stored = spark.read.schema("size bigint, slot bigint, shard int").parquet(
        f"{path}/rows"
    )
    file_path = format_string("shard=%d/%s", "shard", "_metadata.file_name").alias(
        "file"
    )
    manifest = stored.groupBy("shard", file_path).agg(
        F.min("slot").alias("first_slot"),
        count("*").alias("rows"),
        F.sum("size").alias("size"),
    )
    manifest.write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def text_size(text: Column | str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 if null), plus one byte for a separator."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


def text_digest(text: Column | str = "text") -> Column:
    """Return the text's binary SHA-256 digest, treating null as an empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def largest_differencing(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Return a shard index for each item in ``sizes``, given the shards' existing ``loads``."""
    num_shards = len(loads)

    def make_heap_entry(
        subsets: list[tuple[float, int]],
    ) -> tuple[float, list[tuple[float, int]]]:
        subsets.sort(reverse=True)
        return (subsets[-1][0] if len(subsets) == num_shards else 0) - subsets[0][
            0
        ], subsets

    # A partial partition lists its non-empty subsets as (load, id). The lowest ids are the shards.
    heap = [make_heap_entry([(size, num_shards + i)]) for i, size in enumerate(sizes)]
    heap.append(make_heap_entry([(load, shard) for shard, load in enumerate(loads)]))
    heapq.heapify(heap)
    parents = list(range(num_shards + len(sizes)))
    while len(heap) > 1:
        first = heapq.heappop(heap)[1]
        second = heapq.heappop(heap)[1]
        subsets = first[: num_shards - len(second)] + second[: num_shards - len(first)]
        pairs = zip(first[num_shards - len(second) :], reversed(second))
        for (load, subset_id), (other_load, other_id) in pairs:
            parents[max(subset_id, other_id)] = min(subset_id, other_id)
            subsets.append((load + other_load, min(subset_id, other_id)))
        heapq.heappush(heap, make_heap_entry(subsets))
    for subset_id, parent in enumerate(parents):
        parents[subset_id] = parents[parent]
    return parents[num_shards:]


def _place(groups: DataFrame, shards: int, block_groups: int) -> DataFrame:
    """Add a ``shard`` column to ``(group, size)`` rows, assigning the heavy groups first."""
    num_groups, total_size, max_size = groups.agg(
        count("*"), F.sum("size"), F.max("size")
    ).first()
    heavy_threshold = (
        _HEAVY_GROUP_FACTOR * total_size // num_groups if num_groups else 0
    )
    heavy_groups, loads = None, [0] * shards
    if num_groups and max_size > heavy_threshold:
        heavy_groups = _place(
            groups.filter(col("size") > heavy_threshold), shards, block_groups
        )
        heavy_groups = materialize(heavy_groups, "heavy")
        for shard, load in heavy_groups.groupBy("shard").sum("size").collect():
            loads[shard] = load
    light_total = (total_size or 0) - sum(loads)

    def assign_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("draw", "ascending")])
        sizes = block["size"].to_pylist()
        block_fraction = sum(sizes) / max(light_total, 1)
        shard_ids = largest_differencing(
            sizes, [load * block_fraction for load in loads]
        )
        return block.select(["group", "size"]).append_column(
            "shard", pa.array(shard_ids, pa.int32())
        )

    num_blocks = max(1, math.ceil(num_groups / block_groups))
    light_groups = (
        groups.filter(col("size") <= heavy_threshold)
        .withColumn("draw", xxhash64("group"))
        .withColumn("block", pmod("draw", lit(num_blocks)).cast("int"))
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            assign_block, groups.withColumn("shard", lit(None).cast("int")).schema
        )
    )
    return (
        light_groups if heavy_groups is None else light_groups.unionByName(heavy_groups)
    )


def _with_slots(assigned: DataFrame) -> DataFrame:
    """Number each shard's rows in parallel hash buckets, offset by the earlier buckets' counts."""
    bucket_keys = ["shard", "lot"]
    assigned = assigned.withColumn("lot", pmod("draw", lit(_SLOT_BUCKETS)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lot")
    ) - col("count")
    offsets = (
        assigned.groupBy(bucket_keys)
        .count()
        .select(*bucket_keys, preceding_count.alias("start"))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(bucket_keys).orderBy("draw")) - 1
    )
    return assigned.join(offsets, bucket_keys).withColumn(
        "slot", col("start") + index_in_bucket
    )
