"""Near-copies, repeated passages and lines, and benchmark passages against brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from linewise.llm import text_hash as th
from linewise.llm.benchmark_overlap import benchmark_overlaps
from linewise.llm.near_copies import dart_signatures, near_copies
from linewise.llm.repeated_lines import remove_repeated_lines
from linewise.llm.repeated_passages import remove_repeated_passages
from documents import ODD


def changed(text, places):
    return ["changed" if i in places else word for i, word in enumerate(text)]


def test_dart_signatures_agree_as_often_as_weights_overlap():
    elements = th.mix(np.arange(60, dtype=np.uint64))
    a, b = np.linspace(0.3, 9, 60), np.linspace(0.3, 9, 60)[::-1]
    signatures = dart_signatures(np.repeat([0, 1], 60), np.tile(elements, 2), np.concatenate([a, b]), 2, 4000)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signatures[0] == signatures[1]).mean() - expected) < 0.03


def test_groups_of_near_copies(table, words):
    text, other, third = words(200), words(200), words(3)
    rows = [(10, text), (11, changed(text, {50})), (12, changed(text, {100, 150})), (13, text), (20, other),
            (21, changed(other, set(range(0, 200, 9)))), (30, third), (31, third)]
    docs = table([(i, " ".join(t)) for i, t in rows] + ODD)
    found = near_copies(docs).collect()
    assert len(found) == docs.count()
    classes = {r.doc_id: r.class_id for r in found}
    assert classes == {10: 10, 11: 10, 12: 10, 13: 10, 20: 20, 21: 21, 30: 30, 31: 30, 1: 1, 2: 2, 3: 3, 4: 4, None: None}
    assert {r.doc_id for r in found if not r.is_first} == {11, 12, 13, 31}
    assert near_copies(table([])).count() == 0


def test_near_copies_among_pages_of_one_template(table, words):
    template, pages = words(300), []
    for k in (12, 14, 16, 18, 20, 25) * 25:
        shared = words(k)
        pages += [template + shared + words(49 - k) for _ in range(2)]
    runs = [{tuple(page[i:i + 5]) for i in range(len(page) - 4)} for page in pages]
    alike = {(i, j) for i, j in combinations(range(len(pages)), 2) if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j])}
    assert 100 <= len(alike) <= 150                                     # only pages that share more than the template
    found = {r.doc_id: r.class_id for r in near_copies(table([(i, " ".join(page)) for i, page in enumerate(pages)])).collect()}
    assert sum(found[i] == found[j] for i, j in alike) >= 0.95 * len(alike)
    assert all(found[i] == i or (found[i], i) in alike for i in found)


def test_copies_whose_signatures_differ_in_many_places(table):
    text = [f"page9420word{i}" for i in range(49)]      # agrees with its copy in 46 of 80 coordinates
    docs = table([(1, " ".join(text)), (2, " ".join(changed(text, {20})))])
    assert {r.doc_id: r.class_id for r in near_copies(docs).collect()} == {1: 1, 2: 1}


def test_no_link_is_lost_in_large_buckets(table, chained_pages, monkeypatch):
    docs = table(list(enumerate(chained_pages)))
    expected = {i: i - i % 4 for i in range(len(chained_pages))}
    assert {r.doc_id: r.class_id for r in near_copies(docs).collect()} == expected
    monkeypatch.setattr("linewise.llm.near_copies.BLOCK_SHINGLES", 50 << 11)
    assert {r.doc_id: r.class_id for r in near_copies(docs).collect()} == expected


def without_repeats(rows, size=20):
    seen, result = set(), {}
    for i, text in sorted(rows):
        words = text.split()
        gone = [False] * len(words)
        for k in range(len(words) - size + 1):
            window = tuple(words[k:k + size])
            if window in seen:
                gone[k:k + size] = [True] * size
            seen.add(window)
        result[i] = " ".join(w for w, g in zip(words, gone) if not g)
    return result


def test_repeated_passages(table, words):
    shared = words(45)
    rows = [(i, " ".join(words(15) + shared[i % 3:40 + i % 5] + words(15))) for i in range(40)]
    rows += [(50, "again " * 70), (51, " ".join(words(19))), (52, " ".join(shared[:19]))]
    found = {r.doc_id: r for r in remove_repeated_passages(table(rows + [(101, None), (102, ""), (103, rows[0][1]), (103, rows[0][1])])
                                                          .repartition(5)).collect()}
    for i, text in without_repeats(rows).items():
        assert found[i].text == text and found[i].n_words - found[i].n_removed == len(text.split())
    assert found[101].text == found[102].text == "" and found[103].n_removed == found[103].n_words
    twice = remove_repeated_passages(table([(1, rows[0][1]), (1, rows[0][1])])).collect()
    assert [r.n_removed for r in twice] == [0, 0]
    assert remove_repeated_passages(table([])).count() == 0


def test_repeated_lines(table, words):
    block = [" ".join(words(6)) for _ in range(30)]
    rows = [(i, "\n".join([" ".join(words(6)) for _ in range(i)] + block + ["common line"])) for i in range(1, 9)]
    found = {r.doc_id: r for r in remove_repeated_lines(table(rows + [(20, None), (21, ""), (22, "common line")]).repartition(4)).collect()}
    assert found[1].n_removed == 0 and found[1].text == rows[0][1]
    for i, text in rows[1:]:
        kept = found[i].text.split("\n")
        assert kept[:i] == text.split("\n")[:i] and found[i].n_removed >= 20
        assert found[i].n_lines - found[i].n_removed == len(kept)
    assert found[20].text is None and found[21].text == "" and found[22].text == "common line"
    assert remove_repeated_lines(table([])).count() == 0


def without_repeated_pairs(rows):
    seen, result = set(), {}
    for i, text in sorted(rows):
        lines = text.split("\n")
        gone = [False] * len(lines)
        for k, pair in enumerate(zip(lines, lines[1:])):
            if pair in seen:
                gone[k:k + 2] = [True] * 2
            seen.add(pair)
        result[i] = "\n".join(line for line, g in zip(lines, gone) if not g)
    return result


def test_short_shared_blocks_leave_no_line(table, words):
    lines = lambda n: [" ".join(words(6)) for _ in range(n)]
    blocks = [lines(n) for n in (2, 3, 4, 5, 6) * 4]
    rows = [(i, "\n".join(lines(3) + block + lines(4))) for i, block in enumerate(blocks * 3)]
    rows += [(100, "\n".join(lines(40))), (102, "\n".join(lines(1) + blocks[0][:1] + lines(1)))]
    rows.append((101, rows[-2][1]))
    found = {r.doc_id: r for r in remove_repeated_lines(table(rows).repartition(5)).collect()}
    assert {i: r.text for i, r in found.items()} == without_repeated_pairs(rows)
    assert all(found[i].n_removed == (len(blocks[i % 20]) if i >= 20 else 0) for i in range(60))
    assert found[101].n_removed == 40 and found[102].n_removed == 0


def test_one_line_many_times_in_a_row(table):
    rows = [(1, "x\nx\nx"), (2, "y\ny\ny\ny\ny"), (3, "a\nx\nx\nx\nb"), (4, "z\nz")]
    found = {r.doc_id: r.text for r in remove_repeated_lines(table(rows)).collect()}
    assert found == {1: "x\nx\nx", 2: "y\ny", 3: "a\nb", 4: "z\nz"}


def test_benchmark_passages_with_changed_words(spark, table, words):
    long, short, tiny = words(40), words(8), words(3)
    items = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(long)), (3, " ".join(short)), (4, " ".join(tiny)), (5, None),
                                   (6, "")], "item_id bigint, text string")
    inside = lambda part: " ".join(words(30) + part + words(30))
    docs = table([(1, inside(long).upper()), (2, inside(changed(long, {5, 15, 25, 35}))), (3, inside(short)), (4, inside(tiny)),
                  (5, inside([])), (6, inside(changed(long, set(range(0, 40, 2))))), (7, ", ".join(long[10:30])), (8, None), (9, "")])
    found = {(r.doc_id, r.item_id): r for r in benchmark_overlaps(docs, items).collect()}
    assert set(found) == {(1, 1), (2, 1), (3, 3), (7, 1)}
    assert found[1, 1].first_word == 30 and found[1, 1].n_words == found[1, 1].n_equal == 40
    assert found[2, 1].n_equal == 36
    assert benchmark_overlaps(docs, items.limit(0)).count() == benchmark_overlaps(docs.limit(0), items).count() == 0


def test_benchmark_passages_with_any_words_changed(spark, table, words):
    items = {n: words(n) for n in range(5, 17)}
    allowed = {n: 0 if n < 7 else 1 if n < 13 else 2 for n in items}
    cases = [(n, places) for n in items for k in range(4) for places in combinations(range(n), k) if k <= allowed[n] + (n < 13)]
    docs = table([(i, " ".join(words(5) + changed(items[n], places) + words(5))) for i, (n, places) in enumerate(cases)])
    found = {(r.doc_id, r.item_id) for r in benchmark_overlaps(
        docs, spark.createDataFrame([(n, " ".join(t)) for n, t in items.items()], "item_id bigint, text string")).collect()}
    assert found == {(i, n) for i, (n, places) in enumerate(cases) if len(places) <= allowed[n]}


def test_one_word_repeated_does_not_slow_the_benchmark_search(spark, table):
    items = spark.createDataFrame([(1, "again " * 30), (2, "so " + "again " * 12)], "item_id bigint, text string")
    found = benchmark_overlaps(table([(1, "again " * 300_000), (2, "other " * 300_000)]), items).collect()
    assert {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal) for r in found} == {(1, 1): (0, 30, 30), (1, 2): (0, 13, 12)}
