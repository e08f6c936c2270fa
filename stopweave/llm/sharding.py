"""Sharding by fixed virtual slots.

Every record hashes into one of a fixed number of slots. Bytes are summed per
slot, and a versioned table maps slots to shards. To rebalance, only that small
map is edited: whole slots move (or trade places) between shards until their
sizes are as near to equal as slots allow; no record is hashed anew.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Slots are many times the shards, so that each is a small part of a shard.
SLOTS = 8192
#: Bytes that storing a record takes besides its text.
RECORD_OVERHEAD = 16

MAP_SCHEMA = "version int, slot int, shard int"


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a record: a function of its key alone, so it never changes."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame) -> DataFrame:
    """Total ``size`` per ``slot``; one row per slot at most, whatever the number of records."""
    return records.groupBy("slot").agg(F.sum("size").alias("bytes"))


def even_map(shards: int, slots: int = SLOTS) -> dict[int, int]:
    """The first map: slots dealt out in turn."""
    return {slot: slot % shards for slot in range(slots)}


def rebalance(slot_map: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a slot-to-shard map until no move or swap between the fullest and emptiest shard helps.

    Slots keep their shard unless moving them evens out the bytes. Slots of
    shards that no longer exist go to the emptiest shard, largest first. Ties go
    to the smaller number, so the same input gives the same map.
    """
    edited = dict(slot_map)
    owned: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    homeless = []
    for slot, shard in sorted(slot_map.items()):
        (owned[shard] if shard < shards else homeless).append((sizes.get(slot, 0), slot))
    totals = [sum(size for size, _ in own) for own in owned]
    for item in sorted(homeless, reverse=True):
        shard = min(range(shards), key=lambda s: (totals[s], s))
        owned[shard].append(item)
        totals[shard] += item[0]
    for own in owned:
        own.sort()

    def nearest(own: list[tuple[int, int]], size: float) -> list[tuple[int, int]]:
        at = bisect_left(own, (size, -1))
        return own[max(0, at - 1) : at + 1]

    while True:
        full = max(range(shards), key=lambda s: (totals[s], -s))
        # The emptiest shard that can still take something from the fullest one.
        for low in sorted(range(shards), key=lambda s: (totals[s], s)):
            gap = totals[full] - totals[low]
            best = (gap, None, None)
            for give in nearest(owned[full], gap / 2):
                best = min(best, (abs(gap - 2 * give[0]), give, None), key=lambda b: b[0])
            for take in owned[low]:
                for give in nearest(owned[full], take[0] + gap / 2):
                    best = min(best, (abs(gap - 2 * (give[0] - take[0])), give, take), key=lambda b: b[0])
            if best[0] < gap:
                break
        else:
            break
        _, give, take = best
        for item, source, target in ((give, full, low), (take, low, full)):
            if item is not None:
                owned[source].remove(item)
                owned[target].insert(bisect_left(owned[target], item), item)
                totals[source] -= item[0]
                totals[target] += item[0]
    for shard, own in enumerate(owned):
        edited.update((slot, shard) for _, slot in own)
    return edited


def store_map(spark: SparkSession, slot_map: dict[int, int], version: int, path: str) -> None:
    """Add one version of the map to the table at ``path``; older versions stay readable."""
    rows = [(version, slot, shard) for slot, shard in sorted(slot_map.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the stored map, the newest by default."""
    versions = spark.read.schema(MAP_SCHEMA).parquet(path)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version).select("slot", "shard")


def shard_records(records: DataFrame, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """Give every record a shard of nearly equal bytes and its position there.

    ``records`` has ``slot`` (see :func:`slot_of`) and ``size``; it is read twice,
    so let it be narrow. Adds ``shard`` and ``position``, which counts from 0
    without gaps in each shard. The map is stored at ``map_path`` as version 0
    (dealt in turn) and version 1 (rebalanced).

    Only per-slot totals (at most ``slots`` rows) reach the driver. Positions are
    numbered within each slot and shifted by the slot's place in its shard, so no
    task handles more than a slot.
    """
    spark = records.sparkSession
    totals = records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    first = even_map(shards, slots)
    store_map(spark, first, 0, map_path)
    store_map(spark, rebalance(first, {t["slot"]: t["bytes"] for t in totals}, shards), 1, map_path)

    # Both tables have one row per slot at most.
    rows = spark.createDataFrame([(t["slot"], t["rows"]) for t in totals], "slot int, n long")
    earlier = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        load_map(spark, map_path)
        .join(rows, "slot")
        .select("slot", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    )
    number = F.row_number().over(Window.partitionBy("slot").orderBy(*[c for c in records.columns if c != "slot"]))
    return (
        records.withColumn("position", number - 1)
        .join(F.broadcast(places), "slot")
        .withColumn("position", (F.col("position") + F.col("offset")).cast("long"))
        .drop("offset")
    )
