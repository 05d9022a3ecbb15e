"""Shards by jump consistent hashing (Lamping and Veach, "A Fast, Minimal
Memory, Consistent Hash Algorithm", 2014).

A row's key and the number of shards decide its shard; there is no table of
ring positions to keep. When a shard is appended, only the rows that it takes
move, and each shard gives up an equal share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.common import running_total

MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards - 1``, of each unsigned 64-bit key."""
    state, shard, jump = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * MULTIPLIER + np.uint64(1)
        step = float(1 << 31) / ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump[moving] = ((shard[moving] + 1) * step).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of ``key`` as a column; rows whose key is null share one shard."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def column(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64).view(np.uint64), shards), dtype="int32")
    return column(F.xxhash64(key))


def assign_shards(rows: DataFrame, key_col: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to ``rows``.

    ``slot`` numbers the rows of a shard from 0 without gaps, in an order that
    mixes the keys; ``grown_shard`` is the shard after one more is appended.
    Equal keys go to the same shard and get slots of their own.
    """
    placed = rows.withColumns({"shard": shard_of(F.col(key_col), shards), "grown_shard": shard_of(F.col(key_col), shards + 1),
                               "_order": F.xxhash64(F.lit("slot"), F.col(key_col)), "_one": F.lit(1).cast("long")})
    return running_total(placed, ["shard"], "_order", "_one", "slot").drop("_order", "_one")
