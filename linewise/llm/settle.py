"""Find later occurrences of repeated pieces without gathering a piece's copies.

A task first settles the copies within its own chunk of documents: all but the
earliest are known to be repeats. Only the earliest of each chunk meet those of
other chunks, so a piece that occurs in a third of all documents sends one
row per chunk, not one per copy.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def document_order(ids, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each document of a chunk by id (null first), and which rows are the first with their key."""
    values = ids.to_numpy(zero_copy_only=False)
    missing = ids.is_null().to_numpy(zero_copy_only=False)
    order = np.lexsort([keys, np.where(missing, 0, values), ~missing])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    first = np.zeros(len(order), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return rank, first


def earliest(pieces: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each piece (a hash), whether it is the one with the least ``order`` among its equals."""
    by_order = np.argsort(order, kind="stable")
    chosen = np.zeros(len(pieces), bool)
    chosen[by_order[np.unique(pieces[by_order], return_index=True)[1]]] = True
    return chosen


def later_occurrences(rows: DataFrame, piece: list[str], place: list[str]) -> DataFrame:
    """Rows that are settled as repeats, or have an equal ``piece`` at a lesser ``place``.

    ``settled`` rows are spread by their place, as nothing is left to compare.
    """
    spread = F.when(F.col("settled"), F.xxhash64(*place)).otherwise(0)
    equal = Window.partitionBy("settled", "spread", *piece)
    return (rows.withColumn("spread", spread)
            .withColumn("least", F.min(F.struct(*place)).over(equal))
            .where(F.col("settled") | (F.struct(*place) > F.col("least"))).drop("spread", "least"))
