"""Score texts for insults with a support vector machine on a string kernel.

The kernel compares words by their subsequences of four letters that lie within a
short span, so a word still matches with letters dropped, inserted or set apart by
other characters. Landmark words give the kernel a finite map (Nystroem); a linear
machine is trained on it. As the kernel is a sum over subsequences, the trained machine
folds into one weight per subsequence, and scoring a word takes ten look-ups per letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import text_hash as th
from linewise.tables import read_table

#: Offsets of a subsequence's letters after the first; a wider span counts for less.
GAPS = tuple(combinations(range(1, 6), 3))
DECAY = 0.7
CODES = 32 ** 4
#: About so many labelled documents are learnt from, chosen by a hash of their id.
SAMPLE_DOCUMENTS = 10_000
MARKED_WORDS, PLAIN_WORDS, LANDMARKS = 500, 200_000, 384
#: A word marks toxic sentences if it is found in so many, and in few others.
MIN_SENTENCES, MIN_PRECISION = 4, 0.6
#: A word is plain if at most this share of its sentences is toxic.
MAX_SHARE = 0.3
#: What errors on plain words cost in training, against 1 for toxic ones: a text has many plain words.
PLAIN_COST = 40.0

#: Stands before and after each word, so that its beginning and end count.
_EDGE = 31


def _letter_codes() -> np.ndarray:
    """The code of each UTF-8 byte: 1 to 26 for ASCII letters, 27 to 30 for the last bytes of others, 0 for the rest."""
    codes = np.zeros(256, np.uint8)
    for byte in range(128):
        if chr(byte).isalpha():
            codes[byte] = ord(chr(byte).lower()) - 96
    codes[128:192] = 27 + np.arange(64) % 4
    return codes


_LETTERS = _letter_codes()
_WEIGHTS = [DECAY ** (gaps[-1] - 3) for gaps in GAPS]


class ToxicModel(NamedTuple):
    """Weight of each subsequence code, the bias, and the slope of the score."""

    weights: np.ndarray
    bias: float
    slope: float = 4.0


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of the texts' words between edge marks, the word of each letter, and the text of each word.

    Characters other than letters are dropped from a word. Single letters in a row
    form one word, so that spelt-out words are seen whole.
    """
    words = th.split_words(texts)
    codes = _LETTERS[words.data]
    word = np.zeros(len(codes) + 1, np.int64)
    word[words.starts] = 1
    word = np.cumsum(word[:-1]) - 1
    kept = codes > 0
    codes, word = codes[kept], word[kept]
    sizes = np.bincount(word, minlength=len(words.hashes))
    text = words.text_of()
    single = sizes == 1
    joins = np.zeros(len(sizes), bool)
    joins[1:] = single[1:] & single[:-1] & (text[1:] == text[:-1])
    number = np.cumsum(~joins) - 1
    if not len(codes):
        return codes, word, text[~joins]
    word = number[word]
    begins = np.flatnonzero(np.diff(word, prepend=-1))
    edges = np.concatenate([begins, np.append(begins[1:], len(word))])
    return np.insert(codes, edges, _EDGE), _with_edges(word, begins), text[~joins]


def _with_edges(word: np.ndarray, begins: np.ndarray) -> np.ndarray:
    sizes = np.diff(np.append(begins, len(word))) + 2
    return np.repeat(word[begins], sizes)


def subsequences(codes: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each choice of gaps: the words, codes and weight of the subsequences."""
    codes = codes.astype(np.int32)
    for (a, b, c), weight in zip(GAPS, _WEIGHTS):
        n = len(codes) - c
        if n > 0:
            inside = np.flatnonzero(word[:n] == word[c:])
            code = ((codes[inside] * 32 + codes[inside + a]) * 32 + codes[inside + b]) * 32 + codes[inside + c]
            yield word[inside], code, weight


def word_margins(codes: np.ndarray, word: np.ndarray, words: int, model: ToxicModel) -> np.ndarray:
    """The machine's output for each word; words of under two letters give the bias."""
    total, length = np.zeros(words), np.zeros(words)
    for of, code, weight in subsequences(codes, word):
        total += weight * np.bincount(of, model.weights[code], words)
        length += weight ** 2 * np.bincount(of, minlength=words)
    return total / np.sqrt(np.maximum(length, 1)) + model.bias


def kernel(words: list[str], marks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kernel of each word with each landmark, scaled so that a word's with itself is about 1.

    Also returns the landmarks' subsequence codes and their weights, by code and landmark.
    """
    def parts(of):
        codes, word, _ = letters(pa.array(of, pa.string()))
        found = list(subsequences(codes, word))
        at, code = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
        weight = np.concatenate([np.full(len(f[0]), f[2]) for f in found] or [np.zeros(0)])
        return at, code, weight / np.sqrt(np.maximum(np.bincount(at, weight ** 2, len(of)), 1))[at]

    at, code, weight = parts(marks)
    codes, column = np.unique(code, return_inverse=True)
    table = np.zeros((len(codes) + 1, len(marks)))
    np.add.at(table, (column, at), weight)
    at, code, weight = parts(words)
    place = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
    known = codes[place] == code
    at, place, weight = at[known], place[known], weight[known]
    result = np.zeros((len(words), len(marks)))
    for start in range(0, len(at), 20_000):
        part = slice(start, start + 20_000)
        np.add.at(result, at[part], weight[part, None] * table[place[part]])
    return result, codes, table[:-1]


def _with_letter(word: str, number: int) -> str:
    """The word with one more letter inside, as a further example."""
    at = 1 + number % max(1, len(word) - 1)
    return word[:at] + chr(97 + 7 * number % 26) + word[at:]


def fit_machine(toxic: list[str], plain: list[str], rounds: int = 4) -> ToxicModel:
    """Train on toxic and plain words; plain words that score worst join the training set in each round.

    The boundary is moved above all plain words, but by no more than half the
    median margin of the toxic ones, as labels can be wrong.
    """
    model = ToxicModel(np.zeros(CODES, np.float32), -1.0)
    if not toxic or not plain:
        return model
    toxic = toxic + [_with_letter(of, i) for i, of in enumerate(toxic)]
    codes, word, _ = letters(pa.array(plain, pa.string()))
    marked, marked_word, _ = letters(pa.array(toxic, pa.string()))
    chosen = plain[:1000]
    for _ in range(rounds):
        half = min(LANDMARKS // 2, len(toxic))
        marks = toxic[:half] + chosen[-(LANDMARKS - half):]
        own, seen, table = kernel(marks, marks)
        values, vectors = np.linalg.eigh(own)
        keep = values > 1e-4 * values[-1]
        whiten = vectors[:, keep] / np.sqrt(values[keep])
        x = kernel(toxic + chosen, marks)[0] @ whiten
        w, b = _linear_machine(x, np.repeat([1.0, -1.0], [len(toxic), len(chosen)]))
        weights = np.zeros(CODES, np.float32)
        weights[seen] = table @ (whiten @ w)
        model = ToxicModel(weights, b)
        margins = word_margins(codes, word, len(plain), model)
        worst = np.argsort(-margins, kind="stable")[:500]
        chosen = list(dict.fromkeys([*chosen, *(plain[i] for i in worst)]))
    usual = np.median(word_margins(marked, marked_word, len(toxic), model))
    return model._replace(bias=model.bias - float(np.clip(margins.max() + 0.02, 0, max(usual / 2, 0))))


def _linear_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 3000) -> tuple[np.ndarray, float]:
    """Least squared hinge loss, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 * PLAIN_COST / (y < 0).sum())
    w, last = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    rate = 1 / (2 * np.linalg.eigvalsh((x * share[:, None]).T @ x)[-1] + penalty)
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - last)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        last, w = w, ahead - rate * (penalty * ahead - 2 * x.T @ (share * slack * y))
    return w[:-1], float(w[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicModel:
    """Fit the model on labelled sentences of ``docs`` (doc_id, text); ``labels`` has doc_id and toxic.

    About ``sample`` labelled documents are used, drawn by a hash of doc_id. A sentence has the
    label of its document and counts once however often it is copied, as plain if any
    copy is. Words that are found mostly in toxic sentences are the positive examples, since
    a toxic document is mostly made of plain words. The driver
    receives a bounded number of words.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    share = min(1.0, sample / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < math.ceil(share * (1 << 20)))
    sentences = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
                 .select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[.!?\n]+\s*"))).alias("sentence"))
                 .groupBy("sentence").agg(F.min("toxic").alias("toxic")))
    words = (sentences.select("toxic", F.explode(F.array_distinct(F.split("sentence", r"[^\p{L}]+"))).alias("word"))
             .where(F.length("word") > 2).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")))
    marked = (F.col("toxic") >= MIN_SENTENCES) & (F.col("toxic") >= MIN_PRECISION * F.col("n"))
    words = words.cache()
    toxic = words.where(marked).orderBy(F.desc("toxic"), "word").limit(MARKED_WORDS).toPandas()
    plain = words.where(F.col("toxic") <= MAX_SHARE * F.col("n")).orderBy(F.desc("n"), "word").limit(PLAIN_WORDS).toPandas()
    words.unpersist()
    return fit_machine(toxic.word.tolist(), plain.word.tolist())


def _score_rows(model):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in th.chunks(batches):
            codes, word, text = letters(batch.column("text"))
            worst = np.full(len(batch), model.value.bias)
            np.maximum.at(worst, text, word_margins(codes, word, len(text), model.value))
            score = 1 / (1 + np.exp(-model.value.slope * worst))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), "score": pa.array(score)})
    return rows


def score_toxicity(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by its worst word, over the whole text.

    Returns ``doc_id`` and ``score`` from 0 to 1; 0.5 is the machine's boundary. Null, empty and
    wordless texts get the score of a word without letters. Repeated rows
    score alike; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return th.map_texts(docs.select("doc_id", "text"), _score_rows(sent), "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that has not seen the labels of a held-out fifth."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
