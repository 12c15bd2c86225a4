"""Find documents that contain passages of benchmark items, changed words included.

Spaced seeds look at some words of a span and ignore the others, by fixed
masks. A seed of a document that equals one of an item is a hit even if the
ignored words differ. Around each hit the item is laid against the document
word by word, and the overlap counts if enough words in a row of 13 agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import text_hash as th
from linewise.llm.key_filter import contains, key_filter
from linewise.session import cut_lineage
from linewise.tables import read_table

#: Word positions that each seed looks at (1) and ignores (0), by the least words of the items that use them.
#: Whichever words an overlap allows to differ, a seed at some place ignores them all.
MASKS = {11: ("111010111", "11010011011", "110011100101"), 7: ("0110111", "1101110", "1011101", "1111011"),
         6: ("111111",), 5: ("11111",)}
#: Shorter items are not looked for.
MIN_ITEM_WORDS = min(MASKS)
#: Of so many words in a row, at least this many must agree.
OVERLAP_WORDS, OVERLAP_EQUAL = 13, 11


def _words(texts: pa.Array) -> th.Words:
    """Words without regard to case and ASCII punctuation."""
    return th.split_words(pa.compute.utf8_lower(texts.cast(pa.large_string())), th.NON_ALPHANUMERIC)


def masks_for(item_words: int) -> tuple[str, ...]:
    """The masks for items of so many words."""
    return next(masks for least, masks in MASKS.items() if item_words >= least)


def seeds(words: th.Words, masks: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of each seed of the texts, for all masks."""
    places, hashes = [], []
    for mask in masks:
        at, _ = th.window_hashes(words, len(mask))
        total = np.full(len(at), th.mix(np.array([int("1" + mask, 2)], np.uint64))[0])
        for i in np.flatnonzero(np.array(list(mask)) == "1"):
            total = total * np.uint64(0xD1342543DE82EF95) + words.hashes[at + i]
        places.append(at)
        hashes.append(th.mix(total))
    return np.concatenate([np.zeros(0, np.int64), *places]), np.concatenate([np.zeros(0, np.uint64), *hashes])


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in th.chunks(batches):
        words = _words(batch.column("text"))
        yield pa.RecordBatch.from_pydict({
            "item_id": batch.column("item_id").cast(pa.int64()), "item": th.signed(th.text_hashes(words)),
            "n": pa.array(words.counts, pa.int64()), "words": th.blobs(words.hashes, words.first)})


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, blob in zip(batch.column("item").to_pylist(), batch.column("words").to_pylist()):
            hashes = np.frombuffer(blob, np.uint64)
            words = th.Words(hashes, None, None, np.array([0, len(hashes)]), None)
            at, seed = seeds(words, masks_for(len(hashes)))
            yield pa.RecordBatch.from_pydict({"item": pa.array([item] * len(at), pa.int64()), "seed": th.signed(seed),
                                              "item_place": pa.array(at, pa.int64())})


def _hit_rows(wanted, masks):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in th.chunks(batches):
            words = _words(batch.column("text"))
            at, seed = seeds(words, masks)
            hit = contains(wanted.value, seed)
            order = np.argsort(at[hit], kind="stable")
            at, seed = at[hit][order], seed[hit][order]
            text = words.text_of()[at]
            has = np.unique(text)
            bounds = np.searchsorted(text, np.append(has, len(batch)))
            row = batch.select(["doc_id", "row_key"]).take(pa.array(has, pa.int64()))
            parts = [words.hashes[words.first[i]:words.first[i + 1]] for i in has]
            sizes = np.cumsum([0, *(len(p) for p in parts)])
            yield pa.RecordBatch.from_pydict({
                "doc_id": row.column("doc_id").cast(pa.int64()),
                "row_key": row.column("row_key"),
                "words": th.blobs(np.concatenate([np.zeros(0, np.uint64), *parts]), sizes),
                "seeds": th.lists(th.signed(seed), bounds),
                "places": th.lists(pa.array(at - words.first[text], pa.int64()), bounds)})
    return rows


def _spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each seed of a document."""
    for batch in batches:
        seed, place = batch.column("seeds"), batch.column("places")
        at = pa.compute.list_parent_indices(seed)
        yield pa.RecordBatch.from_pydict({"row_key": batch.column("row_key").take(at), "seed": seed.flatten(), "place": place.flatten()})


def overlap(document: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """First document word, words and equal words of the overlap of an item laid ``shift`` words into a document.

    The overlap is what the qualifying rows of 13 words cover; without one, all are 0.
    """
    low, high = max(0, -shift), min(len(item), len(document) - shift)
    equal = document[low + shift:high + shift] == item[low:high]
    row = min(OVERLAP_WORDS, len(item))
    if len(equal) < row:
        return 0, 0, 0
    sums = np.convolve(equal, np.ones(row, int), "valid")
    good = np.flatnonzero(sums >= (OVERLAP_EQUAL if row == OVERLAP_WORDS else np.ceil(row * OVERLAP_EQUAL / OVERLAP_WORDS)))
    if not len(good):
        return 0, 0, 0
    first, end = int(good[0]), int(good[-1]) + row
    return first + low + shift, end - first, int(equal[first:end].sum())


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest overlap of each document and item over all shifts; of equally long ones that with more equal words, then the first."""
    for batch in batches:
        parts = []
        for words, item, shifts in zip(*(batch.column(name).to_pylist() for name in ("words", "item_words", "shifts"))):
            words, item = np.frombuffer(words, np.uint64), np.frombuffer(item, np.uint64)
            parts.append(max((overlap(words, item, shift) for shift in shifts), key=lambda part: (part[1], part[2], -part[0])))
        first, n, equal = (pa.array([p[i] for p in parts], pa.int64()) for i in range(3))
        out = pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "item_id": batch.column("item_id"), "first_word": first,
                                          "n_words": n, "n_equal": equal, "row_key": batch.column("row_key")})
        yield out.filter(pa.compute.greater(n, 0))


def benchmark_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Overlaps of ``docs`` (doc_id, text) with the benchmark ``items`` (item_id, text).

    Returns one row per document and item with an overlap: ``doc_id``, ``item_id``,
    ``first_word``, ``n_words`` and ``n_equal`` of the longest one, and ``row_key``, which tells
    documents apart if ids are null or repeated (see ``text_hash.row_key``). Case and ASCII
    punctuation do not count. Items with the same words are reported under
    their least id. Items of fewer than 13 words must occur whole, but for one word
    from 7 words on. Those under 5 words, null and empty ones are never found. Repeated rows
    give one result; other columns are ignored.
    """
    spark = docs.sparkSession
    known = cut_lineage(th.map_texts(
        items.select("item_id", "text"), _item_rows, "item_id bigint, item bigint, n bigint, words binary")
        .where(F.col("n") >= MIN_ITEM_WORDS)
        .groupBy("item", "n", "words").agg(F.min("item_id").alias("item_id")), "items")
    sizes = known.select(F.least("n", F.lit(max(MASKS))).alias("n")).distinct().collect()
    masks = tuple(sorted({mask for row in sizes for mask in masks_for(row.n)}))
    marks = cut_lineage(known.select("item", "words").mapInArrow(_item_seeds, "item bigint, seed bigint, item_place bigint"), "seeds")
    hits = cut_lineage(th.map_texts(
        docs.select("doc_id", "text", th.row_key()), _hit_rows(key_filter(marks, "seed"), masks),
        "doc_id bigint, row_key bigint, words binary, seeds array<bigint>, places array<bigint>"), "hits")
    spots = hits.select("row_key", "seeds", "places").mapInArrow(_spots, "row_key bigint, seed bigint, place bigint")
    # A document's words are sent once per item, however many shifts there are to try.
    pairs = (spots.join(marks, "seed").groupBy("row_key", "item")
             .agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts")))
    laid = (pairs.join(known.select("item", "item_id", F.col("words").alias("item_words")), "item")
            .join(hits.select("row_key", "doc_id", "words").dropDuplicates(["row_key"]), "row_key"))
    return laid.select("doc_id", "row_key", "item_id", "words", "item_words", "shifts").mapInArrow(
        _verify, "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, n_equal bigint, row_key bigint")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain passages of the benchmark, one row per document and item."""
    return benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
