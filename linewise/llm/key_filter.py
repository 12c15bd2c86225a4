"""A bounded set of 64-bit keys that every task can look up.

The set is a bit table of at most ``MAX_BITS`` bits, whatever the number of
keys. Each key has two bits. A key in the set is always found; another key is found by
chance with a probability of about the square of the share of set bits. Callers therefore use it to pass
over rows early and join the rest exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 28
MIN_BITS = 1 << 24


def bits_for(keys: int, per_key: int = 16) -> int:
    """A power of two with ``per_key`` bits for each key, between the bounds."""
    return min(MAX_BITS, max(MIN_BITS, 1 << (max(keys, 1) * per_key - 1).bit_length()))


def key_filter(keys: DataFrame, column: str, per_key: int = 16) -> Broadcast:
    """Set the bits of every value of a bigint column (nulls set none) and send the table to all tasks."""
    key = F.col(column)
    both = keys.select(F.explode(F.array(key, F.shiftrightunsigned(key, 32))).alias("key"))
    return bit_table(both, bits_for(keys.count(), per_key))


def contains(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit keys a table made by ``key_filter`` may hold."""
    result = found(table, keys)
    result[result] = found(table, keys[result] >> np.uint64(32))
    return result


def bit_table(keys: DataFrame, bits: int) -> Broadcast:
    """The bits ``key mod bits`` of a frame with a bigint column ``key``, as a broadcast table."""
    spot = F.col("key").bitwiseAND(F.lit(bits - 1))
    words = (keys.where("key is not null")
             .groupBy(F.shiftright(spot, 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast((key & {bits - 1}L) & 63 as int))")).alias("bits"))
             .toArrow())
    table = np.zeros(bits // 64, np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(table)


def found(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit keys have their bit set."""
    spot = keys & np.uint64(len(table) * 64 - 1)
    return (table[(spot >> np.uint64(6)).astype(np.int64)] >> (spot & np.uint64(63))) & np.uint64(1) > 0
