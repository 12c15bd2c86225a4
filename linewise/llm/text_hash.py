"""Vectorised hashes of the words of Arrow text columns.

Functions here run inside ``mapInArrow`` tasks. They work on a few megabytes of
text at a time and use the same constants everywhere, so equal words get equal
hashes in every task, run and process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes that end a word: space and the ASCII controls from tab to carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
#: The same and all other ASCII characters but digits and letters.
NON_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())

CHUNK_BYTES = 2 << 20
#: Rows that Spark sends to a Python worker at once.
BATCH_ROWS = 1000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = x + _ODD
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))


def row_key() -> Column:
    """A hash of ``doc_id`` and ``text`` that tells rows apart if ids are null or repeated."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def map_texts(rows: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``rows.mapInArrow`` with at most ``BATCH_ROWS`` rows in a batch.

    Spark's usual 10,000 rows are many megabytes of text, held several times over by the
    executor and its workers. The limit is a setting of the session and stays; a lower one is kept.
    """
    conf, limit = rows.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(limit)) <= BATCH_ROWS:
        conf.set(limit, BATCH_ROWS)
    return rows.mapInArrow(function, schema)


class Words(NamedTuple):
    """The words of a chunk of texts; text i has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``max_bytes`` of text each; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, size = 0, 0
        for i, n in enumerate(sizes.tolist()):
            if size and size + n > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < len(sizes):
            yield batch.slice(start)


def split_words(texts: pa.Array, separators: bytes = BLANKS) -> Words:
    """Find and hash the words of each text; null texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    ends_word = np.zeros(256, bool)
    ends_word[list(separators)] = True
    inside = np.concatenate([~ends_word[data], [False]])
    opens = offsets[:-1]
    before = np.concatenate([[False], inside[:-1]])
    before[opens] = False
    after = np.concatenate([inside[1:], [False]])
    after[opens[opens > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, first, data)
    sizes = ends - starts
    at = np.cumsum(sizes) - sizes
    place = np.arange(at[-1] + sizes[-1]) - np.repeat(at, sizes)
    powers = np.cumprod(np.full(sizes.max(), _STEP))
    hashes = np.add.reduceat(_BYTE_VALUES[data[inside[:-1]]] * powers[place], at)
    return Words(mix(hashes + sizes.astype(np.uint64)), starts, ends, first, data)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies in one text."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _STEP + words.hashes[i:i + n]
    last = np.repeat(words.first[1:], words.counts)[:n]
    at = np.flatnonzero(np.arange(n) + size <= last)
    return at, mix(total[at])


def text_hashes(words: Words) -> np.ndarray:
    """One hash per text over its words in order; texts without words get the same one."""
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
    powers = np.cumprod(np.full(words.counts.max(initial=0), _STEP))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hashes * powers[place])]).astype(np.uint64)
    return mix(sums[words.first[1:]] - sums[words.first[:-1]] + words.counts.astype(np.uint64))


def id_hashes(ids: pa.Array) -> np.ndarray:
    """A hash per integer id; all null ids share one."""
    values = pc.fill_null(ids.cast(pa.int64()), -1).to_numpy(zero_copy_only=False).view(np.uint64)
    return mix(mix(values) + ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint64))


def signed(hashes: np.ndarray) -> pa.Array:
    """Hashes as the bigint values that Spark stores."""
    return pa.array(np.ascontiguousarray(hashes).view(np.int64))


def lists(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """An array column from flat values; row i holds ``offsets[i]`` to ``offsets[i + 1]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column from flat numbers; row i holds ``offsets[i]`` to ``offsets[i + 1]``."""
    ends = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, ends.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))])
