"""Token ids of documents in ORC files that readers can skip through.

Files follow the order of document ids. Ids are written as integer arrays,
which ORC run-length encodes; row indexes and Bloom filters on ``doc_id`` let a
reader skip row groups, and stripes are read in parallel. Each row also
carries its offset among the file part's tokens, so a document's place in the whole
stream follows from the parts' totals without reading the ids.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm import text_hash as th
from linewise.session import new_work_dir
from linewise.tables import read_table

END_ID = 2
SCHEMA = "doc_id bigint, part int, part_offset bigint, tokens array<int>"
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.row.index.stride": "1000",
               "orc.stripe.size": str(16 << 20), "compression": "zstd"}
#: Words remembered by a worker process; beyond it, the memory starts anew.
MEMORY_WORDS = 2_000_000


class WordEncoder(dict):
    """Token ids of words as 32-bit little-endian bytes; each word is encoded when first looked up.

    Encoding word by word holds for tokenizers that drop white space and never
    join across it. The steps are the tokenizer's own: it lowers case and sets letters
    apart from other characters, so a word of Latin letters is looked up in lower
    case and without the full stops and commas after it, and goes straight to the model.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(vocabulary)
        #: How the model's vocabulary spells the Latin letters beyond ASCII.
        self.letters = {code: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(code))[0][0]
                        for code in range(128, 256) if chr(code).isalpha()}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        core = text.rstrip(".,")
        if core.isalpha() and max(core) <= "\xff":
            plain = core.lower()
            if plain == text:
                ids = self._pack(token.id for token in self.tokenizer.model.tokenize(text.translate(self.letters)))
            else:
                ids = self[plain.encode()] + (self[text[len(core):].encode()] if len(core) < len(text) else b"")
        elif "<|" in text:
            ids = self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        else:
            text = self.tokenizer.normalizer.normalize_str(text)
            ids = self._pack(token.id for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
                             for token in self.tokenizer.model.tokenize(piece))
        self[word] = ids
        return ids

    @staticmethod
    def _pack(ids: Iterable[int]) -> bytes:
        return array("i", ids).tobytes()

    def encode(self, texts: list[bytes | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of UTF-8 texts with ``end`` after each, and where each text begins and the last ends."""
        if len(self) > MEMORY_WORDS:
            self.clear()
        closing = self._pack([end])
        parts = [b"".join(map(self.__getitem__, (text or b"").split())) + closing for text in texts]
        return np.frombuffer(b"".join(parts), np.int32), np.cumsum([0, *map(len, parts)]) // 4


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(vocabulary)


def _token_rows(vocabulary: str, end: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in th.chunks(batches):
            ids, bounds = _encoder(vocabulary).encode(batch.column("text").cast(pa.binary()).to_pylist(), end)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").cast(pa.int64()), "part": pa.array([part] * len(batch), pa.int32()),
                "part_offset": pa.array(bounds[:-1] + before, pa.int64()), "tokens": th.lists(pa.array(ids), bounds)})
            before += int(bounds[-1])
    return rows


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write them to a new folder in order of doc_id.

    Null ids come first; equal ids are in order of their text. A null or empty
    text is its end id alone. Other columns are not written.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    th.map_texts(ordered, _token_rows(vocabulary, end), SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        bounds = tokens.offsets.to_numpy()
        values = memoryview(np.ascontiguousarray(tokens.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
        sums = [zlib.crc32(values[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "part": batch.column("part"), "part_offset": batch.column("part_offset"),
            "n_tokens": pa.array(np.diff(bounds), pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: place, length and checksum of each document's ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian 32-bit integers).
    """
    rows = spark.read.schema(SCHEMA).orc(path)
    ends = rows.groupBy("part").agg(F.max(F.col("part_offset") + F.size("tokens")).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = ends.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    digests = th.map_texts(rows, _digests, "doc_id bigint, part int, part_offset bigint, n_tokens bigint, ids_crc32 bigint")
    return digests.join(bases, "part").select("doc_id", (F.col("base") + F.col("part_offset")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write the tokens of ``docs`` to a new shared folder and return its index.

    ``vocabulary`` is the tokenizer's file; by default it is word_bpe_49k.json in
    the folder that TOKENIZER_DIR names.
    """
    path = f"{new_work_dir(docs.sparkSession, 'tokens')}/tokens.orc"
    write_tokens(docs, path, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_index(docs.sparkSession, path)


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, read back."""
    return encode_documents(read_table(spark, tables_dir, "documents"))
