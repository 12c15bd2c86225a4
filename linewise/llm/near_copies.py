"""Groups of near-copies by weighted min-hashing with darts.

A document is the multiset of its five-word runs (shingles); the similarity of
two documents is the weighted Jaccard similarity of these multisets. Each
shingle has an endless supply of darts, drawn from its hash alone, that fall on
a plane of weight by rank. A document catches the darts within its shingles'
weights and under a common rank, which takes time in proportion to the number
of shingles plus the number of darts caught. Per coordinate the lowest dart
caught is the signature; two documents agree there with a probability equal to
their similarity.

Documents that agree in a whole band of coordinates share a bucket. In a large
bucket, all are first compared with one of them, which joins most groups of
copies. Where that leaves several groups in a bucket, all pairs between them are
compared, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm import text_hash as th
from linewise.llm.components import connected_components
from linewise.llm.key_filter import contains, key_filter
from linewise.session import cut_lineage
from linewise.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 4
COORDINATES = BANDS * BAND_ROWS
#: In a bucket of up to this many members, all are compared with each other at once.
SMALL_BUCKET = 8
#: Shingles of a block of documents; a document counts as ``LEAST_SHINGLES`` at least, so that a block has 512 documents at most.
BLOCK_SHINGLES = 1 << 20
LEAST_SHINGLES = 1 << 11
#: Columns of the matrix of documents by shingles that are multiplied at once.
MATRIX_COLUMNS = 4096


def shingles(words: th.Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every shingle; a shorter text is one shingle of all its words."""
    at, hashes = th.window_hashes(words, size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    text = np.concatenate([words.text_of()[at], short])
    hashes = np.concatenate([hashes, th.text_hashes(words)[short]])
    order = np.argsort(text, kind="stable")
    return text[order], hashes[order]


def weigh(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their number of occurrences."""
    salted = hashes ^ th.mix(text.astype(np.uint64))
    _, at, weights = np.unique(salted, return_index=True, return_counts=True)
    return text[at], hashes[at], weights.astype(float)


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53


def dart_signatures(text: np.ndarray, elements: np.ndarray, weights: np.ndarray, texts: int,
                    coordinates: int = COORDINATES) -> np.ndarray:
    """The lowest dart of each text and coordinate, as an array of texts by coordinates.

    ``text``, ``elements`` and ``weights`` list the weighted elements of all
    texts; weights are positive and need not be whole. Texts without elements
    keep zeros.
    """
    result = np.zeros((texts, coordinates), np.uint64)
    totals = np.bincount(text, weights, texts)
    darts = coordinates * (np.log(coordinates) + 2)
    waiting = totals > 0
    while waiting.any():
        mine = waiting[text]
        limit = darts / np.where(totals > 0, totals, 1)
        best = np.full(texts * coordinates, np.inf)
        caught = list(_throw(text[mine], elements[mine], weights[mine], limit, coordinates))
        for cell, rank, _ in caught:
            np.minimum.at(best, cell, rank)
        for cell, rank, dart in caught:
            lowest = best[cell] == rank
            result.reshape(-1)[cell[lowest]] = dart[lowest]
        waiting &= np.isinf(best.reshape(texts, coordinates)).any(axis=1)
        darts *= 2
    return result


def _throw(text, elements, weights, limit, coordinates):
    """Darts that fall within the weights and under the limits: cell, rank and identity.

    The weight axis is cut into strips at 1, 2, 4, 8, ... In a strip, darts
    arrive in order of rank with exponential gaps, so few are drawn in vain.
    """
    low, high, strip = 0.0, 1.0, 0
    while len(text):
        state = th.mix(elements + np.uint64(strip * 0xA24BAED4963EE407 % 2**64))
        rank, at = np.zeros(len(text)), np.arange(len(text))
        while len(at):
            state = th.mix(state)
            rank = rank - np.log(_uniform(state)) / (high - low)
            under = rank <= limit[text[at]]
            state, rank, at = state[under], rank[under], at[under]
            height = low + (high - low) * _uniform(th.mix(state ^ np.uint64(0x5851F42D4C957F2D)))
            inside = height <= weights[at]
            dart = th.mix(state[inside] ^ np.uint64(0x2545F4914F6CDD1D))
            yield text[at[inside]] * coordinates + (dart % np.uint64(coordinates)).astype(np.int64), rank[inside], dart
        more = weights > high
        text, elements, weights = text[more], elements[more], weights[more]
        low, high, strip = high, high * 2, strip + 1


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in th.chunks(batches):
        words = th.split_words(batch.column("text"))
        whole = th.text_hashes(words)
        signatures = dart_signatures(*weigh(*shingles(words)), len(batch))
        # A band's key mixes its coordinates and number.
        keys = np.zeros((len(batch), BANDS), np.uint64)
        for i in range(BAND_ROWS):
            keys = th.mix(keys + signatures[:, i::BAND_ROWS])
        keys = th.mix(keys + np.arange(BANDS, dtype=np.uint64))
        full = words.counts > 0
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id").cast(pa.int64()),
            "row_key": batch.column("row_key"),
            "key": th.signed(th.mix(th.id_hashes(batch.column("doc_id")) ^ whole)),
            "content": th.signed(whole),
            "n_words": pa.array(words.counts, pa.int64()),
            "bands": th.lists(th.signed(keys[full].reshape(-1)), np.concatenate([[0], np.cumsum(full * BANDS)])),
        })


def _shingle_rows(wanted):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in th.chunks(batches):
            words = th.split_words(batch.column("text"))
            keys = th.mix(th.id_hashes(batch.column("doc_id")) ^ th.text_hashes(words))
            text, hashes = shingles(words)
            asked = contains(wanted.value, keys) & (words.counts > 0)
            sizes = np.bincount(text, minlength=len(batch))[asked]
            # Sorted four-byte hashes: two documents share one by accident about once in a million pairs of shingles.
            part = text[asked[text]].astype(np.uint64) << np.uint64(32) | hashes[asked[text]] >> np.uint64(32)
            part.sort()
            yield pa.RecordBatch.from_pydict({
                "key": th.signed(keys[asked]),
                "shingles": th.blobs(part.astype(np.uint32), np.concatenate([[0], np.cumsum(sizes)])),
            })
    return rows


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two sorted shingle lists."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    if min(len(x), len(y)) < SIMILARITY / 2 * max(len(x), len(y)):
        return 0.0
    ux, nx = np.unique(x, return_counts=True)
    uy, ny = np.unique(y, return_counts=True)
    _, i, j = np.intersect1d(ux, uy, assume_unique=True, return_indices=True)
    shared = np.minimum(nx[i], ny[j]).sum()
    return float(shared / (len(x) + len(y) - shared))


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist()
        alike = pa.array([similarity(x, y) >= SIMILARITY for x, y in zip(a, b)], pa.bool_())
        yield batch.select(["a", "b"]).filter(alike)


def shared_shingles(lists: list[bytes], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles, repeats counted, the documents ``left`` share with the documents ``right``."""
    sizes = np.array([len(x) // 4 for x in lists])
    row = np.repeat(np.arange(len(lists)), sizes)
    values = np.frombuffer(b"".join(lists), np.uint32).astype(np.uint64)
    # The second occurrence in a document can only be shared with a second one.
    place = np.arange(len(values))
    first = np.concatenate([[True], (row[1:] != row[:-1]) | (values[1:] != values[:-1])])
    occurrence = place - np.maximum.accumulate(np.where(first, place, 0))
    _, column, times = np.unique(values << np.uint64(32) | occurrence.astype(np.uint64), return_inverse=True, return_counts=True)
    row, column = row[times[column] > 1], column[times[column] > 1]
    column = np.unique(column, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(left), len(right)))
    for low in range(0, int(column.max(initial=-1)) + 1, MATRIX_COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + MATRIX_COLUMNS]))
        holds = np.zeros((len(lists), MATRIX_COLUMNS), np.float32)
        holds[row[part], column[part] - low] = 1
        shared += holds[left] @ holds[right].T
    return shared


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) of a boolean matrix that connect all that its links connect, without circles."""
    kept, rows, columns = [], np.ones(linked.shape[0], bool), np.ones(linked.shape[1], bool)
    for start in range(len(rows)):
        waiting = [start] if rows[start] else []
        rows[start] = False
        while waiting:
            i = waiting.pop()
            for j in np.flatnonzero(linked[i] & columns).tolist():
                columns[j] = False
                more = np.flatnonzero(linked[:, j] & rows).tolist()
                rows[more] = False
                kept += [(i, j), *((k, j) for k in more)]
                waiting += more
    return kept


def _block_links(members: pa.Table) -> pa.Table:
    """Links between the groups of two blocks of a bucket, as pairs of roots."""
    block, root = members["block"].to_numpy(), members["root"].to_numpy()
    left, right = (np.flatnonzero(block == members[side][0].as_py()) for side in ("left", "right"))
    lists = members["shingles"].to_pylist()
    sizes = np.array([len(x) // 4 for x in lists])
    shared = shared_shingles(lists, left, right)
    alike = shared / (sizes[left][:, None] + sizes[right] - shared) >= SIMILARITY
    links = np.array(spanning_links(alike & (root[left][:, None] != root[right])), np.int64).reshape(-1, 2)
    return pa.table({"a": root[left[links[:, 0]]], "b": root[right[links[:, 1]]]})


def _bucket_pairs(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of documents to compare first, from rows of ``key`` and ``band``; also the keys of large buckets.

    In small buckets each meets each; in a large one, all meet the one with the least key.
    """
    buckets = members.groupBy("band").agg(F.count("*").alias("n"), F.min("key").alias("hub")).where("n > 1")
    shared = cut_lineage(members.join(buckets, "band"), "buckets")
    few = shared.where(F.col("n") <= SMALL_BUCKET).groupBy("band").agg(F.collect_list("key").alias("keys"))
    each = few.select("keys", F.explode("keys").alias("a")).select("a", F.explode("keys").alias("b")).where("a < b")
    large = shared.where(F.col("n") > SMALL_BUCKET)
    central = large.where("key <> hub").select(F.col("hub").alias("a"), F.col("key").alias("b"))
    return each.union(central).distinct(), large.select("key").distinct()


def _links_between_groups(signed: DataFrame, roots: DataFrame, shingled: DataFrame) -> DataFrame:
    """Links between documents of a large bucket that are in different groups so far, as pairs of roots.

    Members are put into blocks by group, and every two blocks that hold more than one group are compared in
    a task of their own. A bucket whose members are all in one group has nothing left to find.
    """
    members = (signed.join(roots.withColumnRenamed("node", "key"), "key", "left")
               .select("key", "n_words", F.coalesce("root", "key").alias("root"), F.explode("bands").alias("band")))
    groups = (F.min("root").alias("low"), F.max("root").alias("high"))
    mixed = members.groupBy("band").agg(F.count("*").alias("n"), *groups).where((F.col("n") > SMALL_BUCKET) & (F.col("low") < F.col("high")))
    before = Window.partitionBy("band").orderBy("root", "key").rowsBetween(Window.unboundedPreceding, 0)
    block = F.floor(F.sum(F.greatest("n_words", F.lit(LEAST_SHINGLES))).over(before) / BLOCK_SHINGLES)
    placed = cut_lineage(members.join(mixed.select("band"), "band").select("band", "key", "root", block.alias("block")), "blocks")
    blocks = placed.groupBy("band", "block").agg(*groups)
    left = blocks.select("band", F.col("block").alias("left"), "low")
    right = blocks.select("band", F.col("block").alias("right"), "high")
    meetings = left.join(right, "band").where("left <= right and low < high")
    asked = meetings.select("band", "left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))
    return (placed.join(asked, ["band", "block"]).join(shingled, "key")
            .groupBy("band", "left", "right").applyInArrow(_block_links, "a bigint, b bigint"))


def near_copies(docs: DataFrame) -> DataFrame:
    """Give every row of ``docs`` (doc_id, text) the id of its group of near-copies.

    Returns ``doc_id``, ``class_id`` (the least doc_id of the group), ``is_first``
    (whether the row is the one to keep), ``n_words``, ``row_key`` (see ``text_hash.row_key``)
    and ``key``, which is equal for rows equal in id and words. Groups are the connected
    components of the links between documents with a similarity of 0.8 or
    more. Documents with equal words are always in one group. Texts that are
    null or have no word are never copies of another: each keeps its own id.
    Rows equal in id and words are one document, and all of them are marked
    first; a null id counts as least. Other columns are ignored.
    """
    spark = docs.sparkSession
    signed = cut_lineage(th.map_texts(
        docs.select("doc_id", "text", th.row_key()), _signature_rows,
        "doc_id bigint, row_key bigint, key bigint, content bigint, n_words bigint, bands array<bigint>"), "signatures")
    texts = cut_lineage(signed.where("n_words > 0").groupBy("content", "n_words")
                        .agg(F.min(F.struct("doc_id", "key")).alias("least"))
                        .select("content", "n_words", "least.doc_id", "least.key"), "texts")
    once = cut_lineage(signed.select("key", "n_words", "bands").join(texts.select("key"), "key", "left_semi")
                       .dropDuplicates(["key"]), "distinct")
    first, crowded = _bucket_pairs(once.select("key", F.explode("bands").alias("band")))
    pairs = cut_lineage(first, "pairs")
    ends = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).union(crowded).distinct()
    shingled = (th.map_texts(
        docs.select("doc_id", "text"), _shingle_rows(key_filter(ends, "key")), "key bigint, shingles binary")
        .join(ends, "key", "left_semi").groupBy("key").agg(F.first("shingles").alias("shingles")))
    shingled = cut_lineage(shingled, "shingles")
    links = (pairs.join(shingled.select(F.col("key").alias("a"), F.col("shingles").alias("of_a")), "a")
             .join(shingled.select(F.col("key").alias("b"), F.col("shingles").alias("of_b")), "b")
             .mapInArrow(_links, "a bigint, b bigint"))
    roots = connected_components(links)
    merged = connected_components(_links_between_groups(once, roots, shingled)).toDF("root", "merged")
    grouped = (texts.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
               .join(merged, "root", "left").withColumn("root", F.coalesce("merged", "root")))
    least = grouped.groupBy("root").agg(F.min(F.struct("doc_id", "key")).alias("least"))
    classes = cut_lineage(grouped.join(least, "root").select(
        "content", "n_words", F.col("least.doc_id").alias("class_id"), F.col("least.key").alias("first_key")), "classes")
    return (signed.join(classes, ["content", "n_words"], "left")
            .select("doc_id", F.when(F.col("first_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce(F.col("key") == F.col("first_key"), F.lit(True)).alias("is_first"), "n_words", "row_key", "key"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-copies."""
    return near_copies(read_table(spark, tables_dir, "documents")).drop("key")
