"""Packing, drawing and rearranging documents against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from linewise.llm.fill_in_middle import fill_in_middle, restored
from linewise.llm.packing import Limits, TextEncoder, pack_examples, pack_texts
from linewise.llm.target_sampling import resample
from documents import ODD


def in_sequences(pieces):
    """Pieces by sequence; checks that they leave no gap."""
    found = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sum(q.length for q in found[p.sequence_id]) and p.length > 0
        found[p.sequence_id].append(p)
    return found


def joined(pieces):
    """The ids of each document, put together from its pieces."""
    found = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(found[p.doc_id])
        found[p.doc_id] += np.frombuffer(bytes(p.ids), "<u4").tolist()
    return found


def test_packed_texts_hold_the_tokenizers_ids(table, words):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng.randint(0, 900)))) for i in range(150)]
    rows += [(200, "long " * 9000), (201, None), (202, "a  b\n\n c <|endoftext|>  x　 y")]
    pieces = pack_texts(table(rows).repartition(3)).collect()
    found = joined(pieces)
    assert found == {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for i, text in rows}
    assert all(p.doc_tokens == len(found[p.doc_id]) for p in pieces)
    sizes = [sum(p.length for p in pieces) for pieces in in_sequences(pieces).values()]
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sizes)
    assert pack_texts(table([])).count() == 0 and pack_texts(table(ODD)).count() >= len(ODD)


def test_parts_are_encoded_like_the_whole_text():
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, rng = TextEncoder(vocabulary), random.Random(4)
    signs = ["a", "B", "é", "日", "1", "'s", "'", ".", " ", " ", "\n", "\t", "\r", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", " ",
             "　", "​", "﻿", "\0", "😀", "<|endoftext|>", "<|"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(5000)] + [" " * 1_000_000 + "x"]
    for text in texts:
        assert encoder.encode(text, 1).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [1], repr(text)[:100]


def test_packing_keeps_all_limits(spark):
    rng, limits = random.Random(9), Limits(tokens=256, segments=6, loss_tokens=100)
    rows = []
    for i in range(600):
        n = rng.choice([1, 5, 30, 90, 200, 700])
        asked = rng.randint(0, n)
        rows.append((i, list(range(n)), [k >= asked for k in range(n)]))
    rows += [(900, [], []), (901, None, None), (902, [7, 8], None)]
    pieces = pack_examples(spark.createDataFrame(rows, "doc_id int, tokens array<int>, loss array<boolean>").coalesce(1), limits).collect()
    assert joined(pieces) == {i: tokens for i, tokens, _ in rows if tokens}
    sequences = in_sequences(pieces).values()
    for sequence in sequences:
        assert sum(p.length for p in sequence) <= 256 and len(sequence) <= 6 and sum(p.loss_tokens for p in sequence) <= 100
    marks = sum(len(tokens) if loss is None else sum(loss) for _, tokens, loss in rows if tokens)
    assert sum(p.loss_tokens for p in pieces) == marks
    # Pieces that fill a sequence alone aside, no packing can need fewer sequences than the scarcest limit asks for.
    shared = [sequence for sequence in sequences if len(sequence) > 1 or sequence[0].length < 256]
    tokens, loss = (sum(getattr(p, name) for sequence in shared for p in sequence) for name in ("length", "loss_tokens"))
    assert len(shared) <= 1.1 * max(tokens / 256, sum(map(len, shared)) / 6, loss / 100) + 10


def test_resampling_equals_plain_python(spark, table, words):
    rng, common = random.Random(8), words(40)
    rows = [(i, " ".join(rng.choices(common[:20] if i % 3 else common[20:], k=rng.randint(0, 60)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "É-É x1 " * 20), (403, rows[5][1]), (404, "." * 50)]
    target = [" ".join(rng.choices(common[20:] + ["X"], k=30)) for _ in range(20)] + [None]
    runs = lambda text: (lambda w: w + [f"{a} {b}" for a, b in zip(w, w[1:])])(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    cells = lambda text: [zlib.crc32(run.encode()) % 10000 for run in runs(text)]
    s, t = Counter(c for _, text in rows for c in cells(text)), Counter(c for text in target for c in cells(text))
    gain = lambda c: math.floor(1000 * math.log((t[c] + 1) * (s.total() + 10000) / ((s[c] + 1) * (t.total() + 10000))))
    expected = {}
    for i, text in rows:
        found = cells(text)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found)) // len(found) if found else 0
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long = sorted((i for i in expected if expected[i][0] >= 39), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(long[:len(long) // 4], 1):
        expected[i][3] = rank
    result = resample(table(rows).repartition(4), spark.createDataFrame([(text,) for text in target], "text string")).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in result} == expected
    empty = spark.createDataFrame([], "text string")
    assert resample(table([]), empty).count() == 0 and resample(table(ODD), empty).count() == len(ODD)


def test_middle_is_moved_and_restored(table, words):
    texts = [" ".join(words(n % 30)) + "\n12 é!" * (n % 3) for n in range(400)] + [None, "", "has <M> inside", "日" * 5000, "x" * 100_000]
    made = fill_in_middle(table(list(enumerate(texts)))).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    forms = Counter()
    for r in made:
        text = texts[r.doc_id] or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
        a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
        assert r.n == len(units) and r.restored == text
        forms[r.form] += 1
        if not text or "<M>" in text or h3 % 100 >= 90:
            assert (r.form, r.prefix_chars, r.middle_chars, r.output) == ("plain", None, None, text)
        else:
            order = f"<S>{suffix}<P>{prefix}<M>{middle}" if h4 % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
            assert (r.prefix_chars, r.middle_chars, r.output) == (len(prefix), len(middle), order)
    assert min(forms[form] for form in ("plain", "psm", "spm")) > 20
    assert fill_in_middle(table([])).count() == 0 and fill_in_middle(table(ODD)).count() == len(ODD)
