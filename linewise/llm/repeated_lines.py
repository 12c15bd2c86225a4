"""Remove groups of lines that already occurred earlier in the corpus.

Every two neighbouring lines are looked up, wherever they stand. A group of two
lines or more that occurs again consists of such pairs, so it is found whole,
whatever surrounds it. Pairs that recur are compared byte by byte and all but the
first are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import text_hash as th
from linewise.llm.key_filter import contains, key_filter
from linewise.llm.settle import document_order, earliest, later_occurrences
from linewise.tables import read_table


def line_pairs(texts: pa.Array) -> tuple[th.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Lines of the texts, and the first line, number of lines and hash of each pair of neighbours.

    If one line fills three places or more in a row, its second pair overlaps an equal
    one and is not listed; the first pair then stands for three lines. So the
    first occurrence of a pair never removes a part of itself.
    """
    lines = th.split_words(texts, b"\n")
    first, hashes = th.window_hashes(lines, 2)
    equal = np.zeros(len(lines.hashes) + 2, bool)
    equal[first] = lines.hashes[first] == lines.hashes[first + 1]
    opens = equal & ~np.roll(equal, 1)
    second = equal & np.roll(opens, 1)
    listed = ~second[first]
    return lines, first[listed], 2 + second[first[listed] + 1], hashes[listed]


def _pair_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in th.chunks(batches):
        hashes, n = np.unique(line_pairs(batch.column("text"))[3], return_counts=True)
        yield pa.RecordBatch.from_pydict({"hash": th.signed(hashes), "n": pa.array(n, pa.int64())})


def _repeat_rows(repeated):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in th.chunks(batches):
            lines, first, n, hashes = line_pairs(batch.column("text"))
            keys = batch.column("key").to_numpy()
            rank, once = document_order(batch.column("doc_id"), keys)
            text = lines.text_of()[first]
            likely = contains(repeated.value, hashes) & once[text]
            first, n, text = first[likely], n[likely], text[likely]
            raw = lines.data.tobytes()
            ends = (lines.starts[first], lines.ends[first], lines.starts[first + 1], lines.ends[first + 1])
            pieces = [raw[a:b] + b"\n" + raw[c:d] for a, b, c, d in zip(*(x.tolist() for x in ends))]
            numbers = {}
            same = np.array([numbers.setdefault(piece, len(numbers)) for piece in pieces], np.int64)
            open_ = earliest(same, (rank[text] << 32) + first)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(text, pa.int64())),
                "key": pa.array(keys[text]),
                "piece": pa.array([piece if o else None for piece, o in zip(pieces, open_)], pa.binary()),
                "place": pa.array(first - lines.first[text], pa.int32()),
                "n": pa.array(n, pa.int32()),
                "settled": pa.array(~open_),
            })
    return rows


def _keep_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines, removed, texts = [], [], []
        for text, gone in zip(batch.column("text"), batch.column("gone")):
            parts = (text.as_py() or "").split("\n")
            full = [i for i, line in enumerate(parts) if line]
            drop = {i for piece in gone.as_py() or () for i in full[piece["place"]:piece["place"] + piece["n"]]}
            lines.append(len(full))
            removed.append(len(drop))
            texts.append("\n".join(line for i, line in enumerate(parts) if i not in drop) if text.is_valid else None)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_lines": pa.array(lines, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.string())})


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Drop from ``docs`` (doc_id, text) each group of two lines or more that occurs earlier, too.

    Earlier is a smaller doc_id (null is least), or a smaller line of the same
    document. Returns ``doc_id``, ``n_lines`` (lines that are not empty), ``n_removed`` and the
    ``text`` that is left. Rows equal in id and text are one document: none is a
    repeat of another. Single lines are never removed, however common. Empty lines
    between others do not count and stay. Null texts stay null; other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    counts = docs.select("text").mapInArrow(_pair_hashes, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    rows = docs.mapInArrow(_repeat_rows(key_filter(counts.where("n > 1"), "hash")),
                           "doc_id bigint, key bigint, piece binary, place int, n int, settled boolean")
    gone = (later_occurrences(rows, ["piece"], ["doc_id", "key", "place"]).groupBy("key")
            .agg(F.collect_list(F.struct("place", "n")).alias("gone")))
    return (docs.join(gone, "key", "left").select("doc_id", "text", "gone")
            .mapInArrow(_keep_rows, "doc_id bigint, n_lines bigint, n_removed bigint, text string"))


def line_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the groups of lines that occur earlier."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))
