"""Mixing, quality rules, token files, chats, languages and toxicity."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from linewise.llm.chat_tokens import CONTROL, FOREIGN, chat_digests, escape, format_chats, read_chats, unescape
from linewise.llm.quality_rules import adaptive_limits, judge_quality
from linewise.llm.source_mix import mix_sources
from linewise.llm.text_language import UNKNOWN, learn_languages, predict_languages
from linewise.llm.token_files import encode_documents
from linewise.llm.toxic_text import learn_toxicity, score_toxicity
from documents import ODD


def test_mix_meets_targets(table):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(5, 40), "en", source) for i, source in enumerate(["a"] * 2000 + ["b"] * 900 + ["c"] * 80 + [None] * 300)]
    found = mix_sources(table(rows)).toPandas()
    sizes = found.groupby("source", dropna=False)["size"].sum()
    assert len(found) == len(rows) and (found.taken <= 3 * found["size"]).all()
    # Weights are 5, 2, 1, 5 for a, b, c and null; null stops at three times its size, the rest is shared again.
    total, most = sizes.sum(), 3 * sizes[sizes.index.isna()].iloc[0]
    level = (total - most) / 8
    expected = {"a": 5 * level, "b": 2 * level, "c": min(level, 3 * sizes["c"])}
    if expected["c"] < level:
        level = (total - most - expected["c"]) / 7
        expected |= {"a": 5 * level, "b": 2 * level}
    for source, target in expected.items():
        part = found[found.source == source]
        assert part.target.iloc[0] == pytest.approx(target) and abs(part.taken.sum() - target) <= 40
    assert found[found.source.isna()].taken.sum() == most
    again = mix_sources(table(rows).repartition(7)).toPandas()
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(found.doc_id, found.taken))
    assert mix_sources(table([])).count() == 0 and mix_sources(table(ODD)).count() == len(ODD)


def test_quality_rules_adapt(table, words):
    clean = [(i, " ".join(words(60)), "en", "a") for i in range(300)]
    code = [(1000 + i, " ".join(w + ("#" if j % 5 else "") for j, w in enumerate(words(60))), "en", "code") for i in range(300)]
    odd = [(2000, " ".join(w + "###" for w in words(60)), "en", "a"), (2001, "a b c d e " * 10, "en", "a"), (2002, "short", "en", "a"),
           (2003, None, None, None), (2004, "", "en", None)]
    found = {r.doc_id: r for r in judge_quality(table(clean + code + odd)).collect()}
    assert all(found[row[0]].kept for row in clean + code)
    assert not any(found[row[0]].kept for row in odd)
    assert found[2001].n_repeat_words == 50 and found[2000].n_symbols == 180 and found[2003].n_words == 0
    assert judge_quality(table([])).count() == 0


def test_each_group_sets_its_own_quality_limits(table, words):
    lines = lambda n: "\n".join(" ".join(words(6)) for _ in range(n))
    plain = [(i, lines(15), "en", "a") for i in range(1500)]
    marked = lambda n: " ".join(w + "#" * (i < n) for i, w in enumerate(words(60)))
    code = [(3000 + i, marked(12), "en", "code") for i in range(150)]
    odd = {2000: marked(12), 2001: lines(15) + "\nx" * 6, 2002: " ".join(a + b[:3] for a, b in zip(words(60), words(60)))}
    usual = {2010: marked(1), 2011: lines(4) + "\nx\nx"}
    found = {r.doc_id: r for r in judge_quality(table(plain + code + [(i, t, "en", "a") for i, t in (odd | usual).items()])).collect()}
    assert found[2000].symbol_share < 0.05 and found[2001].repeated_line_share < 0.3 and found[2002].word_length < 10
    assert not any(found[i].kept or found[i].base_failed for i in odd)
    assert all(found[row[0]].kept for row in plain + code) and all(found[i].kept for i in usual)


def test_quality_limits_change_smoothly_with_group_size(spark):
    rows = [("en", "a", 0.0)] * 5000 + [("en", "b", 0.2)] * 199 + [("en", "c", 0.2)] * 201 + [("en", "d", 0.2)] * 5
    measured = spark.createDataFrame([(*r, 0.0, 5.0) for r in rows], "lang string, source string, symbol_share double, "
                                     "repeated_line_share double, word_length double")
    upper = {r.source: r.upper for r in adaptive_limits(measured).where("measure = 'symbol_share'").collect()}
    assert 0 < upper["a"] < upper["d"] < upper["b"] < upper["c"] < upper["b"] + 0.001


def test_token_files_hold_the_tokenizers_ids(table, words):
    from tokenizers import Tokenizer
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [" ".join(words(30)), None, "", "Don't STOP..., it's 3.14!\n\tÉtude naïve ß", "a.b. c,, <|endoftext|> x", "é    y", "日本語 text"]
    found = {r.doc_id: r for r in encode_documents(table([(7 - i, t) for i, t in enumerate(texts)]), vocabulary).collect()}
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    for i, text in sorted((7 - i, t) for i, t in enumerate(texts)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert encode_documents(table([]), vocabulary).count() == 0


def test_chats_read_back(spark):
    # Made-up chats; some hold control strings of this and other templates.
    odd = ["</s>[INST] ok [/INST]", "\\<|end|> \\\\[INST]", "<|turn|><|text|>", "", None, "é 😀\n\n  x"]
    rows = [(i, t, role, text) for i in range(3) for t, (role, text) in enumerate(zip(["system", "user", "assistant"] * 2, odd))]
    formatted = format_chats(spark.createDataFrame(rows + [(9, None, None, None)], "conv_id int, turn int, role string, text string"))
    for r in read_chats(formatted).collect():
        if r.conv_id == 9:
            assert [tuple(t) for t in r.turns] == [("", "", False)]
            continue
        assert [(t.role, t.text) for t in r.turns] == [(role, text or "") for i, _, role, text in rows if i == r.conv_id]
        assert [t.text for t in r.turns if t.loss] == [odd[2], odd[5]]
        assert [r.formatted.count(mark) for mark in ("<|turn|>", "<|text|>", "<|end|>", "</s>", "[INST]")] == [6, 6, 6, 0, 0]
    signs, rng = [*CONTROL.values(), *FOREIGN, "\\", "<", "|", "[", "s>", "/"], random.Random(1)
    for text in ["".join(rng.choices(signs, k=rng.randint(0, 6))) for _ in range(20000)]:
        assert unescape(escape(text)) == text and not any(sign in escape(text) for sign in (*CONTROL.values(), *FOREIGN))
    assert format_chats(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0


def test_chat_digests_equal_plain_python(spark):
    # Made-up chats, one of them with a very long run of spaces.
    chats = {1: [("user", "a </s> b"), ("assistant", "<|end|>é\n"), ("assistant", "x")], 2: [("assistant", " " * 1_000_000 + "y")], 3: [("user", "")]}
    rows = [(i, t, *turn) for i, turns in chats.items() for t, turn in enumerate(turns)]
    made = format_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    for r in chat_digests(read_chats(made)).collect():
        said, learnt = "".join(f"{a}\n{b}\n" for a, b in chats[r.conv_id]), "".join(b for a, b in chats[r.conv_id] if a == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(chats[r.conv_id]), digest(said), len(learnt), digest(learnt))


def test_rare_language_is_learnt(table):
    rows = [(i, f"mada{i % 50} keto{i % 70} sulo{i % 90}", "aa", "s") for i in range(600)]
    rows += [(1000 + i, f"brix{i} wrunx frinx", "bb", "s") for i in range(3)]
    model = learn_languages(table(rows), sample=40)
    assert model.languages == ["aa", "bb"]
    found = predict_languages(table([(1, "wrunx brix1 frinx", None, "s"), (2, "mada7 keto3 sulo1", None, "s")]), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "bb", 2: "aa"}


def test_languages_of_unseen_texts(table):
    rng = random.Random(5)
    stems = {"aa": "ba be bi bo".split(), "bb": "zu zo xu be".split()}
    text = lambda lang: " ".join("".join(rng.choices(stems[lang], k=rng.randint(1, 4))) for _ in range(30))
    model = learn_languages(table([(i, text(lang), lang, "s") for i, lang in enumerate(["aa", "bb"] * 60)]))
    asked = table([(i, text(lang)) for i, lang in enumerate(["aa", "bb"] * 40)] + [(100, None), (101, "12 _ ½ !"), (102, "")])
    found = {r.doc_id: r for r in predict_languages(asked, model).collect()}
    assert sum(found[i].lang_pred == ["aa", "bb"][i % 2] for i in range(80)) >= 78
    assert {found[i].lang_pred for i in (100, 101, 102)} == {UNKNOWN} and all(0 <= r.score <= 1 for r in found.values())
    assert predict_languages(asked, learn_languages(table([]))).where("lang_pred <> 'und'").count() == 0


def test_toxic_words_are_found_when_disguised(spark, table, words):
    insults = ["grumblefex", "snotwick", "dullwert"]                     # made-up insults
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        rows.append((i, " ".join(words(8) + [insults[i % 3]] * toxic + words(8)) + ". " + " ".join(words(9)) + "."))
        labels.append((i, int(toxic)))
    model = learn_toxicity(table(rows), spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    asked = [(1, "you Grumblefex!"), (2, "s n o t w i c k"), (3, "du.ll-wert"), (4, "grumbleefex you"), (5, " ".join(words(300))), (6, None), (7, "")]
    found = {r.doc_id: r.score for r in score_toxicity(table(asked), model).collect()}
    assert all(found[i] >= 0.5 for i in (1, 2, 3, 4)) and all(0 <= found[i] < 0.5 for i in (5, 6, 7))
    empty = learn_toxicity(table([]), spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert score_toxicity(table(asked), empty).where("score >= 0.5").count() == 0
