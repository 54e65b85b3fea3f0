"""Sharding: places rows on named shards so that few rows move when shards come or go.

Each shard has its own order of preference over the slots of a table whose
size is prime. The shards take turns, each claiming its next preferred slot
that is still free, until the table is full. Every shard so gets an equal part
of it, and a change of shards leaves most slots as they were. A row's key
hashes to a slot, and a broadcast of the table gives the shard.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

# A prime over a hundred times the usual number of shards; also the most rows ever broadcast.
TABLE_SIZE = 65_537


def slot_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the position of its shard in ``shards``; ``size`` is prime."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, at least one")
    if size < len(shards) or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime not below the number of shards")
    at = [xxhash.xxh64_intdigest(name, seed=1) % size for name in shards]
    step = [xxhash.xxh64_intdigest(name, seed=2) % (size - 1) + 1 for name in shards]
    table = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while table[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % size
        table[at[shard]] = shard
    return table


def assign_shards(df: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Adds ``slot`` and ``shard`` to every row, without moving any.

    Rows with the same key share a shard. A null key names nothing, so such
    rows are spread by their other columns, maps left out. Input columns
    called ``slot`` or ``shard`` are replaced.
    """
    df = df.drop(*(c for c in ("slot", "shard") if c != key))
    others = [F.col(f"`{f.name}`") for f in df.schema.fields if f.name != key and not isinstance(f.dataType, MapType)]
    hashed = F.when(F.col(f"`{key}`").isNotNull(), F.xxhash64(F.col(f"`{key}`").cast("string"))).otherwise(F.xxhash64(F.lit(0), *others))
    table = df.sparkSession.createDataFrame([(i, shards[s]) for i, s in enumerate(slot_table(shards, size))], "slot int, shard string")
    placed = df.withColumn("slot", F.pmod(hashed, F.lit(size)).cast("int"))
    return placed.join(F.broadcast(table), "slot", "left").select(*df.columns, "slot", "shard")


def write_shards(df: DataFrame, path: str) -> None:
    """Writes placed rows as Parquet, a folder for each shard with files of even size."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
