"""Format conversations as token ids with a loss mask.

Roles and texts are encoded one by one and joined with reserved ids, so no
text can produce a control id. The mask follows from running sums of the
segments' lengths. Control strings inside texts are escaped as well, because the ids are
often turned into a string and encoded again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm import text_hash as th

#: Reserved ids and the strings they are written as.
TURN, TEXT, END = 50_257, 50_258, 50_259
CONTROL = {TURN: "<|turn|>", TEXT: "<|text|>", END: "<|end|>"}
#: Strings that other templates take for control; they are escaped in texts, too.
FOREIGN = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
ESCAPE = "\\"
_STRINGS = (*CONTROL.values(), *FOREIGN)


def _starts(behind: str) -> re.Pattern:
    """The first characters of control strings, followed by ``behind`` and any number of escapes."""
    return re.compile("|".join(
        re.escape(first) + behind + f"(?={re.escape(ESCAPE)}*(?:{'|'.join(re.escape(s[1:]) for s in _STRINGS if s[0] == first)}))"
        for first in sorted({s[0] for s in _STRINGS})))


_PLAIN, _ESCAPED = _starts(""), _starts(re.escape(ESCAPE))
#: White space that is encoded at once; the tokenizer fails on very long runs.
_LONG_SPACE = re.compile(r"(\s{10000})")
#: How the rank file's tokenizer splits text.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

FORMATTED = "conv_id bigint, tokens array<int>, loss array<boolean>"
TURNS = "conv_id bigint, formatted string, turns array<struct<role:string,text:string,loss:boolean>>"


def escape(text: str) -> str:
    """Put a backslash behind the first character of each control string, so that none is left whole.

    Strings that already have backslashes there get one more, which lets ``unescape`` take exactly one away.
    """
    return _PLAIN.sub(lambda m: m[0] + ESCAPE, text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0], text)


@lru_cache(maxsize=2)
def _encoding(ranks: str):
    import tiktoken
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(word): int(rank) for word, rank in (line.split() for line in lines)}
    return tiktoken.Encoding("segments", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def assemble(turns: list[tuple[str, str]], encode, loss_role: str = "assistant") -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the turns (role, text), and which of them count for the loss.

    Each turn is TURN, role, TEXT, text, END. Only the texts of ``loss_role`` count.
    """
    segments, marks = [], []
    for role, text in turns:
        for ids, counts in (([TURN], False), (encode(escape(role)), False), ([TEXT], False),
                            (encode(escape(text)), role == loss_role), ([END], False)):
            segments.append(ids)
            marks.append(counts)
    ends = np.cumsum([len(ids) for ids in segments], dtype=np.int64)
    edges = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int64)
    for end, ids, counts in zip(ends, segments, marks):
        if counts:
            edges[end - len(ids)] += 1
            edges[end] -= 1
    return np.array([i for ids in segments for i in ids], np.int32), np.cumsum(edges[:-1]) > 0


def _format_rows(ranks: str, loss_role: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinary = _encoding(ranks).encode_ordinary
        encode = lambda text: [i for part in _LONG_SPACE.split(text) for i in ordinary(part)] if len(text) > 10000 else ordinary(text)
        for batch in batches:
            for row in range(0, len(batch), 100):
                part = batch.slice(row, 100)
                made = [assemble([(t["role"] or "", t["text"] or "") for t in turns], encode, loss_role)
                        for turns in part.column("turns").to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "conv_id": part.column("conv_id"), "tokens": pa.array([m[0] for m in made], pa.list_(pa.int32())),
                    "loss": pa.array([m[1] for m in made], pa.list_(pa.bool_()))})
    return rows


def parse(tokens: np.ndarray, loss: np.ndarray, decode) -> tuple[str, list[dict]]:
    """The formatted string of one conversation and its turns, from the ids and the mask alone."""
    marks = np.flatnonzero(tokens >= TURN)
    written, turns, before = [], [], 0
    for at in [*marks.tolist(), len(tokens)]:
        text = decode(tokens[before:at].tolist())
        written.append(text)
        if at < len(tokens):
            written.append(CONTROL[int(tokens[at])])
            if tokens[at] == TEXT:
                turns.append({"role": unescape(text)})
            elif tokens[at] == END:
                turns[-1] |= {"text": unescape(text), "loss": bool(loss[before:at].any())}
        before = at + 1
    return "".join(written), turns


def _parse_rows(ranks: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _encoding(ranks).decode
        for batch in batches:
            made = [parse(np.array(t, np.int32), np.array(m, bool), decode) for t, m in zip(
                batch.column("tokens").to_pylist(), batch.column("loss").to_pylist())]
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string()), ("loss", pa.bool_())]))
            yield pa.RecordBatch.from_pydict({"conv_id": batch.column("conv_id"), "formatted": pa.array([m[0] for m in made], pa.string()),
                                              "turns": pa.array([m[1] for m in made], kind)})
    return rows


def _ranks(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def format_chats(rows: DataFrame, tokenizer_dir: str | None = None, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): ``conv_id``, ``tokens``, ``loss``.

    Turns are in order of ``turn`` (null first), then role and text; repeated rows are
    turns of their own. A null role or text is empty. Rows without a conv_id form one
    conversation. A conversation is one training example, so one task builds it.
    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    chats = rows.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return th.map_texts(chats, _format_rows(_ranks(tokenizer_dir), loss_role), FORMATTED)


def read_chats(formatted: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Turn the output of ``format_chats`` back into turns and the string that the ids stand for."""
    return th.map_texts(formatted, _parse_rows(_ranks(tokenizer_dir)), TURNS)


def chat_digests(parsed: DataFrame) -> DataFrame:
    """Per conversation: number and SHA-256 of its turns, and length and SHA-256 of the text under the loss mask."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    return parsed.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                         F.length(learnt).cast("bigint").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                         F.length("formatted").cast("bigint").alias("formatted_chars"))
