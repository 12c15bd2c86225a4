"""Pack examples into training sequences under several limits at once.

A sequence has room for a number of tokens, of segments (pieces of examples) and of tokens that bear loss. A
piece's demands and the room that is left are vectors; the piece with the largest dot
product of both goes in next, so pieces are chosen for what the sequence still has plenty of. When
no whole piece fits, one is cut. Towards the end of a task sequences get the length of
a power of two, which needs no padding either.

Each task packs the examples it has read, with a bounded number of pieces waiting; nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import text_hash as th
from linewise.tables import read_table

END_ID = 1
SPECIAL = "<|endoftext|>"
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The tokenizer never joins characters across these parts, so each can be encoded alone.
PARTS = re.compile(f" ?[A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\xff]+(?=[ !-&(-/\\n])|[{_SPACE}]?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])")
#: Parts remembered by a worker process, and the characters of the longest one; beyond the number, the memory starts anew.
MEMORY_PARTS, MEMORY_CHARS = 1_000_000, 40
#: Pieces that wait in a task. More give closer fits and cost more time per piece.
WAITING = 2048
SCHEMA = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, loss_tokens bigint, sequence_id bigint, "
          "offset bigint, ids binary")


class Limits(NamedTuple):
    """What one sequence may hold at most."""

    tokens: int = 2048
    segments: int = 1024
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """Tokens ``start`` and on of a document; ``loss[i]`` of the first i tokens bear loss."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray
    loss: np.ndarray

    def cut(self, tokens: int, loss_tokens: int) -> tuple[Piece, Piece]:
        """The longest head within the given room, and the rest."""
        n = min(tokens, int(np.searchsorted(self.loss, loss_tokens, "right")) - 1)
        return (self._replace(ids=self.ids[:n], loss=self.loss[:n + 1]),
                self._replace(start=self.start + n, ids=self.ids[n:], loss=self.loss[n:] - self.loss[n]))


class Packer:
    """Pieces that wait, with their demands for tokens and loss-bearing tokens; each also takes one segment."""

    def __init__(self, limits: Limits):
        self.limits, self.pieces, self.demands = limits, [], np.zeros((2, 0))

    def add(self, pieces: list[Piece]) -> None:
        self.pieces += pieces
        added = [[len(p.ids) for p in pieces], [int(p.loss[-1]) for p in pieces]]
        self.demands = np.concatenate([self.demands, np.array(added, float)], axis=1)

    def sequence(self, room: int) -> list[Piece]:
        """Take the pieces of one sequence of up to ``room`` tokens."""
        limits, loss_room, chosen = self.limits, self.limits.loss_tokens, []
        tokens, loss = self.demands
        waits = tokens > 0
        while room and len(chosen) < limits.segments and waits.any():
            fits = waits & (tokens <= room) & (loss <= loss_room)
            # Every piece takes one segment, which adds the same to each dot product and so is left out.
            likeness = tokens * (room / limits.tokens ** 2) + loss * (loss_room / limits.loss_tokens ** 2)
            at = int(np.argmax(likeness * fits))
            # The last segment has to fill what is left, so the longest piece goes there.
            if not fits[at] or len(chosen) == limits.segments - 1:
                at = int(np.argmax(tokens * waits))
            piece, rest = self.pieces[at], None
            if not fits[at]:
                piece, rest = piece.cut(room, loss_room)
                if not len(piece.ids):
                    break
            chosen.append(piece)
            room, loss_room = room - len(piece.ids), loss_room - int(piece.loss[-1])
            self.pieces[at], waits[at] = rest, False              # What is left of a cut piece goes to another sequence.
            self.demands[:, at] = (len(rest.ids), rest.loss[-1]) if rest else 0
        return chosen

    def sequences(self, waiting: int = 0) -> Iterator[list[Piece]]:
        """Pack until at most ``waiting`` pieces are left, or all if it is 0."""
        while np.count_nonzero(self.demands[0]) > waiting:
            left = int(self.demands[0].sum())
            yield self.sequence(min(self.limits.tokens, 1 << (left.bit_length() - 1)))
        self.pieces, self.demands = [p for p in self.pieces if p], self.demands[:, self.demands[0] > 0]


def pack(examples: Iterable[tuple[int | None, np.ndarray, np.ndarray]], limits: Limits) -> Iterator[list[Piece]]:
    """Sequences from examples (id, token ids, which of them bear loss)."""
    packer, fresh = Packer(limits), []
    for doc_id, ids, loss in examples:
        rest = Piece(doc_id, 0, len(ids), ids, np.concatenate([[0], np.cumsum(loss)]))
        while len(rest.ids) > limits.tokens or rest.loss[-1] > limits.loss_tokens:
            head, rest = rest.cut(limits.tokens, limits.loss_tokens)
            if len(head.ids) == limits.tokens:
                yield [head]
            else:
                fresh.append(head._replace(ids=head.ids.copy(), loss=head.loss.copy()))
        # Copies let go of the batch that the example came with.
        fresh.append(rest._replace(ids=rest.ids.copy(), loss=rest.loss.copy()))
        if len(fresh) >= WAITING:
            packer.add(fresh)
            fresh = []
            yield from packer.sequences(WAITING)
    packer.add(fresh)
    yield from packer.sequences()


def _packed_batches(examples: Iterable, limits: Limits) -> Iterator[pa.RecordBatch]:
    number, rows, size = TaskContext.get().partitionId() << 33, [], 0

    def batch() -> pa.RecordBatch:
        doc_ids, starts, lengths, totals, losses, sequences, offsets, ids = zip(*rows)
        columns = {"doc_id": doc_ids, "start": starts, "length": lengths, "doc_tokens": totals, "loss_tokens": losses,
                   "sequence_id": sequences, "offset": offsets}
        return pa.RecordBatch.from_pydict({name: pa.array(values, pa.int64()) for name, values in columns.items()}
                                          | {"ids": pa.array(ids, pa.binary())})

    for pieces in pack(examples, limits):
        offset = 0
        for p in pieces:
            rows.append((p.doc_id, p.start, len(p.ids), p.doc_tokens, int(p.loss[-1]), number, offset, p.ids.astype("<u4").tobytes()))
            offset += len(p.ids)
        number, size = number + 1, size + offset
        if size > 1 << 19:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


class TextEncoder(dict):
    """Packed token ids of the parts of a text; each part is encoded when first met."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.model = self.tokenizer.model
        #: How the vocabulary spells a space.
        self.space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ")[0][0]

    def __missing__(self, part: str) -> bytes:
        if part.isascii() and part.removeprefix(" ").isalpha():
            # A word of ASCII letters is never split, so it goes straight to the model.
            ids = array("i", [token.id for token in self.model.tokenize(part.replace(" ", self.space))]).tobytes()
        elif part[0] == "\n" and not part[1:2].isspace() and part != "\n":
            return self["\n"] + self[part[1:]]
        else:
            ids = array("i", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()
        if len(part) <= MEMORY_CHARS:
            self[part] = ids
        return ids

    def encode(self, text: str | None, end: int) -> np.ndarray:
        """The text's token ids, then ``end``."""
        if len(self) > MEMORY_PARTS:
            self.clear()
        found = []
        for i, plain in enumerate((text or "").split(SPECIAL)):
            found += [self[SPECIAL]] * (i > 0)
            found += map(self.__getitem__, PARTS.findall(plain))
        return np.frombuffer(b"".join(found) + array("i", [end]).tobytes(), np.int32)


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> TextEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(vocabulary)


def pack_texts(docs: DataFrame, vocabulary: str | None = None, limits: Limits = Limits(), end: int = END_ID) -> DataFrame:
    """Encode the texts of ``docs`` (doc_id, text), each with the id ``end`` after it, and pack them; all tokens bear loss.

    Returns a row per piece: ``doc_id``, ``start`` (tokens of its document before it), ``length``, ``doc_tokens``, ``loss_tokens``,
    ``sequence_id``, ``offset`` (place in the sequence) and ``ids`` (little-endian 32-bit integers). The pieces of a sequence
    follow each other. A null or empty text is its end id alone. Rows with null or equal ids are packed as
    documents of their own. Other columns are ignored. ``vocabulary`` is the file of a byte-level tokenizer,
    by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = _encoder(vocabulary)
        for batch in th.chunks(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text, end)
                yield doc_id, ids, np.ones(len(ids), bool)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return th.map_texts(rows, lambda batches: _packed_batches(examples(batches), limits), SCHEMA)


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack instruction data: rows of doc_id, tokens (array of int) and loss (array of boolean, which tokens bear loss).

    The result is that of ``pack_texts``. Rows whose tokens are null or empty have no piece; where ``loss`` is null, all tokens count.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, tokens, loss in zip(*(batch.column(name) for name in ("doc_id", "tokens", "loss"))):
                if len(tokens.values or []):
                    ids = tokens.values.to_numpy(zero_copy_only=False).astype(np.int32)
                    yield doc_id.as_py(), ids, (np.ones(len(ids), bool) if loss.values is None
                                                else loss.values.to_numpy(zero_copy_only=False))

    chosen = examples.select(F.col("doc_id").cast("bigint").alias("doc_id"), "tokens", "loss")
    return th.map_texts(chosen, lambda batches: _packed_batches(rows(batches), limits), SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: place and checksum of each piece."""
    packed = pack_texts(read_table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
