"""Spread documents over shards through fixed virtual slots.

Each document hashes into one of a fixed number of virtual slots. A small versioned table maps
slots to shards, balanced by the bytes that the slots hold. To rebalance, or to add shards, only
the map is edited: documents of slots that stay are never moved.

A null text has no bytes and counts 1, for its record separator. Null ids are hashed like any
value. Rows that repeat an id and a text share a slot. An empty table gives a map and no rows.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Virtual slots; the map and the per-slot sums never have more rows than this.
SLOTS = 4096


def to_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` of each document; size is UTF-8 bytes plus 1."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
            .withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int")))


def slot_bytes(slotted: DataFrame) -> dict[int, int]:
    """Bytes per virtual slot; at most one entry per slot reaches Spark's driver."""
    return {r["virtual_slot"]: r["bytes"] for r in slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}


def balance(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """A first slot-to-shard map: the largest slot goes to the emptiest shard, then the next."""
    heap = [(0, shard) for shard in range(shards)]
    out = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        held, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (held + sizes.get(slot, 0), shard))
    return out


def rebalance(current: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a map for ``shards`` shards: slots leave shards above the mean for the emptiest one.

    A slot moves only if that lowers the larger of the two shards, so a balanced map stays as it is.
    """
    out = dict(current)
    held = {shard: 0 for shard in range(shards)}
    for slot, shard in out.items():
        held[shard] = held.get(shard, 0) + sizes.get(slot, 0)
    mean = sum(held.values()) / shards
    for slot in sorted(out, key=lambda s: (-sizes.get(s, 0), s)):
        size, origin = sizes.get(slot, 0), out[slot]
        target = min(range(shards), key=lambda s: (held[s], s))
        if origin >= shards or size and held[origin] > mean and held[target] + size < held[origin]:
            out[slot] = target
            held[origin] -= size
            held[target] += size
    return out


def write_map(spark: SparkSession, slot_map: dict[int, int], path: str, version: int) -> DataFrame:
    """Store ``slot_map`` as a version of its own under ``path`` and return it; versions are never overwritten."""
    rows = spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int")
    target = f"{path.rstrip('/')}/version={int(version)}"
    rows.coalesce(1).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def read_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    """One stored version of a slot-to-shard map."""
    return {r["virtual_slot"]: r["shard"] for r in spark.read.parquet(f"{path.rstrip('/')}/version={int(version)}").collect()}


def place(slotted: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and the document's position ``slot`` in it, counted from 0 without gaps.

    Positions follow the virtual slots of a shard, and within one the ids. Only rows of one
    virtual slot are ranked together; the slots before it add their counts.
    """
    counts = slotted.groupBy("virtual_slot").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (slot_map.join(counts, "virtual_slot", "left")
               .withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (slotted.withColumn("rank", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), "virtual_slot")
            .withColumn("slot", (F.col("offset") + F.col("rank")).cast("long")).drop("offset", "rank"))
