"""Remove passages of 20 words or more that already occurred earlier in the corpus.

A count-min sketch first tells which windows may repeat. Windows are
counted by their anchor, the eight-word run in them with the least hash: equal
windows have equal anchors, so a window's estimate is never below its count.
Partial sketches of all tasks are added up; a second pass groups only windows whose
estimate is two or more, by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import text_hash as th
from linewise.llm.key_filter import bit_table, bits_for, found
from linewise.llm.settle import document_order, earliest, later_occurrences
from linewise.tables import read_table

WINDOW = 20
ANCHOR = 8
#: Low bits of an anchor's sort key that hold its position; ties go to the first position.
_PLACE_BITS = np.uint64(28)


def window_anchors(words: th.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each window, place of its anchor among ``runs``, and the runs' hashes."""
    at = th.window_hashes(words, WINDOW)[0] if len(words.hashes) >= WINDOW else np.zeros(0, np.int64)
    n = len(words.hashes) - ANCHOR + 1
    if not len(at):
        return at, at, np.zeros(0, np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(ANCHOR):
        runs = runs * np.uint64(0xD1342543DE82EF95) + words.hashes[i:i + n]
    runs = th.mix(runs)
    least = (runs >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, dtype=np.uint64)
    span, reach = WINDOW - ANCHOR + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return at, (least[at] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64), runs


def _sketch_rows(cells: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in th.chunks(batches):
            words = th.split_words(batch.column("text"))
            _, anchors, runs = window_anchors(words)
            cell, n = np.unique(runs[np.unique(anchors)] & np.uint64(cells - 1), return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": th.signed(cell), "n": pa.array(n, pa.int64())})
    return rows


def _window_rows(sketch):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in th.chunks(batches):
            words = th.split_words(batch.column("text"))
            at, anchors, runs = window_anchors(words)
            keys = batch.column("key").to_numpy()
            rank, first = document_order(batch.column("doc_id"), keys)
            text = words.text_of()[at]
            likely = first[text] & found(sketch.value, runs)[anchors] if len(at) else np.zeros(0, bool)
            at, text = at[likely], text[likely]
            hashes = _hashes_at(words, at)
            place = at - words.first[text]
            open_ = earliest(hashes, (rank[text] << 32) + place)
            # Settled windows that follow one another become one row.
            row = np.flatnonzero(open_ | (np.diff(at, prepend=-2) != 1) | np.roll(open_, 1)
                                 | (np.diff(text, prepend=-1) != 0))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(text[row])),
                "key": pa.array(keys[text[row]]),
                "hash": th.signed(np.where(open_[row], hashes[row], np.uint64(0))),
                "place": pa.array(place[row], pa.int32()),
                "n": pa.array(np.diff(np.append(row, len(at))), pa.int32()),
                "settled": pa.array(~open_[row]),
            })
    return rows


def _hashes_at(words: th.Words, at: np.ndarray) -> np.ndarray:
    total = np.zeros(len(at), np.uint64)
    for i in range(WINDOW):
        total = total * np.uint64(0xD1342543DE82EF95) + words.hashes[at + i]
    return th.mix(total)


def _keep_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in th.chunks(batches):
        total, removed, texts = [], [], []
        for text, places, sizes in zip(batch.column("text"), batch.column("places"), batch.column("sizes")):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            if places.is_valid:
                starts = places.values.to_numpy()
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + sizes.values.to_numpy() + WINDOW - 1, -1)
                words = list(compress(words, np.cumsum(edges[:-1]) == 0))
            removed.append(total[-1] - len(words))
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_words": pa.array(total, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.string())})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Drop from ``docs`` (doc_id, text) each word of a 20-word window that also starts earlier.

    Earlier is a smaller doc_id (null is least), or a smaller position in the same
    document. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words
    joined by one space. Windows are judged on the input, so overlapping repeats all
    go. Rows equal in id and text are one document: none is a
    repeat of another. Null and empty texts give an empty text; other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = bits_for(size // 40, per_key=8)
    counted = docs.mapInArrow(_sketch_rows(cells), "key bigint, n bigint")
    repeated = counted.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    rows = docs.mapInArrow(_window_rows(bit_table(repeated, cells)),
                           "doc_id bigint, key bigint, hash bigint, place int, n int, settled boolean")
    gone = (later_occurrences(rows, ["hash"], ["doc_id", "key", "place"]).groupBy("key")
            .agg(F.collect_list(F.struct("place", "n")).alias("gone"))
            .select("key", F.col("gone.place").alias("places"), F.col("gone.n").alias("sizes")))
    return (docs.join(gone, "key", "left").select("doc_id", "text", "places", "sizes")
            .mapInArrow(_keep_rows, "doc_id bigint, n_words bigint, n_removed bigint, text string"))


def passage_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document, with a digest of the text that is left."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
