"""Draw documents that resemble a target text collection.

Runs of neighbouring words fall into buckets by their CRC. A bucket that is more
frequent in the target than in the documents has a positive gain; a document's
weight is the mean gain of its runs. Random noise of the Gumbel distribution is added to the weights, so
the documents with the highest scores are a draw without replacement in which heavier ones are likelier.

Texts are split once. The bucket numbers of their runs are kept in a table, from which both the
histogram and the weights are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import text_hash as th
from linewise.operators.ranking import global_rank
from linewise.session import cut_lineage
from linewise.tables import read_table

#: Words are runs of anything but the ASCII characters that are neither digits nor letters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NO_WORD = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
#: Bytes that are split at once; a long text is cut where no word is.
PIECE_BYTES = 1 << 20
BUCKETS = 10_000
MAX_WORDS = 2
MIN_WORDS = 20
PERCENT = 25
SEED = 7
_CELL = "<u4"


@lru_cache(maxsize=1)
def _splitter():
    from tokenizers import Regex, pre_tokenizers
    return pre_tokenizers.Split(Regex(WORD), "removed", invert=True)


def split_words(data: bytes) -> list[bytes]:
    """The words of a UTF-8 text in lower case (A to Z only).

    Each byte is passed to the splitter as one character, so that the offsets it returns count bytes.
    """
    data, words, start = data.lower(), [], 0
    while start < len(data):
        gap = _NO_WORD.search(data, start + PIECE_BYTES)
        piece = data[start:gap.start() if gap else len(data)]
        words += [piece[a:b] for _, (a, b) in _splitter().pre_tokenize_str(piece.decode("latin-1"))]
        start += len(piece)
    return words


def run_buckets(words: list[bytes], max_words: int, buckets: int) -> np.ndarray:
    """The bucket of every run of 1 to ``max_words`` words, joined by single spaces."""
    found, codes = [], [0] * len(words)
    for size in range(max_words):
        # A run's checksum goes on from that of the run one word shorter.
        codes = list(map(crc32, words[size:], map(crc32, repeat(b" "), codes) if size else codes))
        found.append(np.array(codes, np.int64) % buckets)
    return np.concatenate(found).astype(_CELL)


def bucketed(texts: DataFrame, keep: list[str], max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """The columns ``keep`` of ``texts``, ``n_words`` and ``cells``: the buckets of a text's runs as packed integers."""
    schema = texts.select(*keep, F.lit(0).cast("bigint").alias("n_words"), F.lit(b"").alias("cells")).schema

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in th.chunks(batches):
            split = [split_words(text or b"") for text in batch.column("text").cast(pa.binary()).to_pylist()]
            cells = [run_buckets(words, max_words, buckets).tobytes() for words in split]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), pa.array(map(len, split), pa.int64()),
                                              pa.array(cells, pa.binary())], [*keep, "n_words", "cells"])

    return th.map_texts(texts.select(*keep, "text"), rows, schema)


def _cells(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed integers, and how many each row has."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), _CELL), np.array([len(row) // 4 for row in rows], np.int64)


def bucket_totals(cells: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """How many runs lie in each ``bucket``: ``n``. Each task sends at most one row per bucket."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_cells(batch.column("cells"))[0], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(at, pa.int64()), "n": pa.array(total[at])})

    return th.map_texts(cells.select("cells"), sums, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(totals: DataFrame, target_totals: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Thousandfold log ratio of each bucket's share in the target to that in the documents, with 1 added to each count."""
    both = (totals.select("bucket", F.col("n").alias("s"), F.lit(0).alias("t"))
            .union(target_totals.select("bucket", F.lit(0), "n"))
            .union(totals.sparkSession.range(buckets).select("id", F.lit(0), F.lit(0)))
            .groupBy("bucket").agg(F.sum("s").cast("double").alias("s"), F.sum("t").cast("double").alias("t")))
    sizes = both.agg(F.sum("s").alias("all_s"), F.sum("t").alias("all_t"))
    ratio = (F.col("t") + 1) * (F.col("all_s") + buckets) / ((F.col("s") + 1) * (F.col("all_t") + buckets))
    return both.crossJoin(sizes).select("bucket", F.floor(1000 * F.log(ratio)).alias("gain"))


def _weigh(cells: DataFrame, gains: np.ndarray) -> DataFrame:
    """``cells`` with the number of its runs and the mean of their gains, rounded down, in place of the packed buckets."""
    keep = [name for name in cells.columns if name != "cells"]
    schema = cells.select(*keep, F.lit(0).cast("bigint").alias("n_features"), F.lit(0).cast("bigint").alias("weight")).schema

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = _cells(batch.column("cells"))
            sums = np.concatenate([[0], np.cumsum(gains[values])])[np.concatenate([[0], np.cumsum(counts)])]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), pa.array(counts),
                                              pa.array(np.diff(sums) // np.maximum(counts, 1))], [*keep, "n_features", "weight"])

    return th.map_texts(cells, rows, schema)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` % of the documents with ``min_words`` or more, likelier the more they resemble ``target``.

    ``docs`` has doc_id and text, ``target`` has text. Returns a row for each document: ``doc_id``, ``row_key`` (see
    ``text_hash.row_key``), ``n_features`` (runs of words), ``weight``, ``score`` and ``rank`` (1 for the highest
    score; null if not drawn). Texts that are null or have no word have no runs and a weight of 0. Rows with equal ids share
    their noise, as null ids do; ties go to the smaller id, null last. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), th.row_key(), "text")
    cells = cut_lineage(bucketed(rows, ["doc_id", "row_key"], max_words, buckets), "runs")
    gains = bucket_gains(bucket_totals(cells, buckets), bucket_totals(bucketed(target, [], max_words, buckets), buckets), buckets)
    table = np.array([row.gain for row in gains.orderBy("bucket").collect()], np.int64)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    scored = cut_lineage(_weigh(cells, table).withColumn("score", F.col("weight") + noise), "scores")
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row_key")]
    ranked = global_rank(scored.where(F.col("n_words") >= min_words), order, "rank", "eligible")
    wanted = F.floor(F.col("eligible") * percent / 100)
    columns = ["doc_id", "row_key", "n_features", "weight", "score"]
    return (ranked.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
            .union(scored.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("bigint"))))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of all documents, drawn for their likeness to the benchmark."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
