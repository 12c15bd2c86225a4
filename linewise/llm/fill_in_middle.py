"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut into units: runs of ASCII letters, and single other characters. One match
of ``(unit)*`` over the whole text keeps the end of every repetition, which gives both the number
of units and the place of each possible cut. The part between two cuts moves to
the end, behind marks that tell which part is which.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import text_hash as th
from linewise.tables import read_table

#: The repetition is possessive: a text always matches, so no way back has to be remembered.
UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 documents, those rearranged, and of 100 rearranged ones, those with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
SCHEMA = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def rearrange(text: str, draws: tuple[int, int, int, int], rearranged: int, suffix_first: int) -> tuple:
    """Number of units, form, length of prefix and middle (None if plain) and output of one text.

    The draws are evenly spread numbers: two choose the cuts, one whether the text stays as it is, one the order.
    """
    ends = [0, *UNITS.fullmatch(text).ends(1)] if text else [0]
    n = len(ends) - 1
    if not text or draws[2] % 100 >= rearranged or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    a, b = sorted(ends[draw % (n + 1)] for draw in draws[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def _draws(seed: int, doc_id: int | None) -> tuple[int, ...]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return tuple(int(digest[i:i + 8], 16) for i in range(0, 32, 8))


def fill_in_middle(docs: DataFrame, seed: int = 1, rearranged: int = REARRANGED,
                   suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Rearrange each text of ``docs`` (doc_id, text) by draws that depend on ``seed`` and its id only.

    Returns ``doc_id``, ``n`` (units), ``form`` (plain, psm: prefix, suffix, middle, or spm: suffix, prefix, middle), ``prefix_chars``
    and ``middle_chars`` (null if plain) and ``output``. Empty and null texts and those that hold a mark
    stay plain. Rows with equal ids are cut by the same draws; null ids share theirs. Other columns are ignored.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"doc_id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(),
                 "middle_chars": pa.int64(), "output": pa.string()}
        for batch in th.chunks(batches):
            ids = batch.column("doc_id").to_pylist()
            made = [(i, *rearrange(text or "", _draws(seed, i), rearranged, suffix_first))
                    for i, text in zip(ids, batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_pydict({name: pa.array(values, kind)
                                              for (name, kind), values in zip(types.items(), zip(*made))})

    return th.map_texts(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), rows, SCHEMA)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    in_order = lambda *places: F.concat(*(F.get(parts, F.lit(i)) for i in places))
    return F.when(form == "psm", in_order(1, 3, 2)).when(form == "spm", in_order(2, 3, 1)).otherwise(output)


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of all rearranged documents and of the texts restored from them."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
