"""Prepare a training corpus: from the documents table to token files.

Each stage takes (spark, docs, tables_dir) and returns a frame that is written as
Parquet and read again as the next stage's documents. All but the last keep the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.benchmark_overlap import benchmark_overlaps
from linewise.llm.near_copies import near_copies
from linewise.llm.source_mix import mix_sources
from linewise.llm.text_hash import row_key
from linewise.llm.text_language import UNKNOWN, learn_languages, predict_languages
from linewise.llm.token_files import encode_documents
from linewise.session import cut_lineage
from linewise.tables import read_table

#: Texts whose most likely language is less likely than this are rejected.
MIN_LANGUAGE_SCORE = 0.4


def _with_key(docs: DataFrame) -> DataFrame:
    """Each document as one column ``row``, so that its columns clash with none of a stage, and its ``row_key``."""
    return docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), row_key())


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and those that fit no language; ``lang`` becomes the predicted one.

    Where no document has a ``lang``, nothing can be learnt and all stay as they are. Repeated rows stay.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs
    numbered = {name: name if name == "text" else f"c{i}" for i, name in enumerate(docs.columns)}
    plain = docs.select(*(F.col(f"`{name}`").alias(own) for name, own in numbered.items()))
    predicted = predict_languages(plain, model, keep=plain.columns)
    kept = predicted.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return kept.select(*(F.col("lang_pred" if name == "lang" else own).alias(name) for name, own in numbered.items()))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-copies, and one of several rows equal in id and text.

    Null and empty texts are copies of no other text. A null id counts as least.
    """
    firsts = near_copies(docs).where("is_first").groupBy("key").agg(F.min("row_key").alias("row_key")).select("row_key")
    kept = _with_key(docs).join(firsts, "row_key", "left_semi")
    return kept.groupBy("row_key", "row.doc_id").agg(F.first("row").alias("row")).select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark; null and empty texts and repeated rows stay."""
    leaks = benchmark_overlaps(docs, read_table(spark, tables_dir, "benchmark")).select("row_key").distinct()
    return _with_key(docs).join(leaks, "row_key", "left_anti").select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share; a document taken twice is two rows.

    A null source is a source. Documents without words are taken as often as their source's others.
    """
    taken = mix_sources(docs).where("repeats > 0").select("row_key", F.col("source").alias("of"), "repeats").distinct()
    rows = _with_key(docs).join(taken, "row_key").where(F.col("row.source").eqNullSafe(F.col("of")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*")


def token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files and return their index: a null or empty text is its end id alone, a repeated row is written again."""
    return encode_documents(docs)


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("tokens", token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
