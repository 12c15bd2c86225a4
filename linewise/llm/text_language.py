"""Tell the language of texts from their words.

A known word counts by its frequency in each language. An unseen word falls
back to its character runs: the longest ones that are known anywhere, then shorter
ones. The language with the greatest sum wins.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from linewise.llm import text_hash as th
from linewise.tables import read_table

#: About so many documents are learnt from, chosen by a hash of their id; each language has an equal share.
SAMPLE_DOCUMENTS = 20_000
#: The model keeps so many (language, word) pairs, an equal share of the most frequent ones for each language.
MODEL_WORDS = 100_000
LONGEST_RUN = 4
UNKNOWN = "und"
#: Words remembered by a task; beyond it, the memory starts anew.
MEMORY_WORDS = 500_000

_WORD = re.compile(r"[^\W\d_]+")


class LanguageModel(NamedTuple):
    """Log frequencies per language: words and character runs name rows of ``table``."""

    languages: list[str]
    words: dict[str, int]
    runs: dict[str, int]
    table: np.ndarray

    def look_up(self, word: str) -> np.ndarray | None:
        """Log frequencies of a word, or the mean over its longest known runs; None if it has no letter."""
        if word in self.words:
            return self.table[self.words[word]]
        if not any(map(str.isalpha, word)):
            return None
        for size in range(LONGEST_RUN, 0, -1):
            known = [self.runs[run] for run in _runs(word, size) if run in self.runs]
            if known:
                return self.table[known].mean(axis=0)
        return np.zeros(len(self.languages))


def _runs(word: str, size: int) -> list[str]:
    padded = f" {word} " if size > 1 else word
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in th.chunks(batches):
        counts = defaultdict(Counter)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            counts[lang].update(_WORD.findall((text or "").lower()))
        rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
        lang, word, n = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_pydict({"lang": pa.array(lang, pa.string()), "word": pa.array(word, pa.string()),
                                          "n": pa.array(n, pa.int64())})


def learn_languages(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit the model on about ``sample`` of the rows of ``docs`` (doc_id, text, lang) with a lang.

    The sample is drawn by a hash of doc_id, so reruns agree. Each language has an equal share of the sample and of the
    words, so a rare one is learnt from all of its documents, if need be. Words are counted
    on the executors; the driver receives at most ``MODEL_WORDS`` counts. Without rows, the
    model knows no language.
    """
    docs = docs.where("lang is not null")
    sizes = docs.groupBy("lang").count().toPandas()     # one row per language, as many as the model has columns
    if sizes.empty:
        return LanguageModel([], {}, {}, np.zeros((0, 0), np.float32))
    limits = [(lang, math.ceil(min(1.0, sample / len(sizes) / n) * (1 << 20))) for lang, n in sizes.itertuples(index=False)]
    limits = docs.sparkSession.createDataFrame(limits, "lang string, below int")
    drawn = docs.join(F.broadcast(limits), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("below"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    rows = (th.map_texts(drawn.select("lang", "text"), _count_words, "lang string, word string, n bigint")
            .groupBy("lang", "word").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= max(1, MODEL_WORDS // len(sizes)))
            .select("lang", "word", "n").toPandas())
    languages = sorted(rows.lang.unique())
    words, runs = {lang: Counter() for lang in languages}, {lang: Counter() for lang in languages}
    for lang, word, n in rows.itertuples(index=False):
        words[lang][word] = n
        own = runs[lang]
        for size in range(1, LONGEST_RUN + 1):
            for run in _runs(word, size):
                own[run] += n
    word_rows, word_table = _log_shares(words)
    run_rows, run_table = _log_shares(runs, len(word_rows))
    return LanguageModel(languages, word_rows, run_rows, np.vstack([word_table, run_table]))


def _log_shares(counts: dict[str, Counter], first_row: int = 0) -> tuple[dict[str, int], np.ndarray]:
    """Number the keys from ``first_row`` on and give the log share of each in every language."""
    rows = {key: first_row + i for i, key in enumerate(sorted(set().union(*counts.values())))}
    table = np.array([[own[key] for own in counts.values()] for key in rows], float).reshape(len(rows), len(counts)) + 0.5
    return rows, np.log(table / table.sum(axis=0)).astype(np.float32)


def _predict(model, keep):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, look_up = model.value.languages, model.value.look_up
        nothing = np.full(len(languages), np.nan, np.float32)
        numbers: dict[str, int] = {}
        values = nothing[None][:0]
        for batch in th.chunks(batches):
            if len(numbers) > MEMORY_WORDS:
                numbers, values = {}, values[:0]
            best, scores = [], []
            found = [_WORD.findall((text or "").lower()) for text in batch.column("text").to_pylist()]
            new = list({word for words in found for word in words} - numbers.keys())
            numbers.update(zip(new, range(len(values), len(values) + len(new))))
            values = np.vstack([values, *(nothing if (row := look_up(word)) is None else row for word in new)])
            for words in found:
                own = values[[numbers[word] for word in words]] if words and languages else np.zeros((0, 1))
                own = own[~np.isnan(own[:, 0])].astype(float)
                if not len(own):
                    best.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = own.sum(axis=0)
                winner = int(total.argmax())
                best.append(languages[winner])
                scores.append(float(1 / np.exp(total - total[winner]).sum()))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                                             [*keep, "lang_pred", "score"])
    return rows


def predict_languages(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Language and its probability for every row of ``docs`` (text and the columns to ``keep``), from its whole text.

    Returns the kept columns, ``lang_pred`` and ``score``. A text that is null or has no letter is
    ``und`` with a score of 0, as is any text if the model knows no language.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    fields = [docs.schema[name] for name in keep]
    schema = StructType([*fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return th.map_texts(docs.select(*dict.fromkeys([*keep, "text"])), _predict(sent, list(keep)), schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict all documents with a model that has not seen a held-out third of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    predicted = predict_languages(docs, learn_languages(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
