"""Stages of the corpus pipeline on tables with null and repeated ids."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


CLASHING = ["score", "row_key", "copy", "repeats", "key", "lang_pred", "c0", "odd name.x"]


def test_all_stages_leave_extra_columns_alone(spark, table, words, tmp_path):
    leak, copied = " ".join(words(30)), " ".join(words(60))
    texts = [" ".join(words(50)) for _ in range(60)] + [copied, copied, copied + " end", "so " + leak, None, "", "12 34"]
    docs = table([(i, text, "en", "ab"[i % 2]) for i, text in enumerate(texts)]).drop("key", "n")
    docs = docs.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in CLASHING))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", *CLASHING], name
        assert all(row[f] == f"{f} {row.doc_id}" for row in docs.collect() for f in CLASHING), name
        if name == "benchmark":
            assert {row.doc_id for row in docs.collect()} == set(range(61))
    index = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(row.doc_id for row in index.collect()) == sorted(row.doc_id for row in docs.collect())


def test_documents_without_language_labels_stay(spark, table, words, tmp_path):
    docs = table([(i, " ".join(words(20))) for i in range(5)])
    assert corpus_pipeline.known_language(spark, docs, str(tmp_path)).count() == 5
    assert corpus_pipeline.known_language(spark, table([]), str(tmp_path)).count() == 0


def test_one_page_of_each_chain_of_near_copies_stays(spark, table, chained_pages, tmp_path):
    kept = corpus_pipeline.without_near_copies(spark, table(list(enumerate(chained_pages))), str(tmp_path))
    assert sorted(row.doc_id for row in kept.collect()) == list(range(0, len(chained_pages), 4))


def test_stages_decide_by_row_not_by_id(spark, table, words, tmp_path):
    leak, copied = " ".join(words(30)), " ".join(words(50))
    clean = [" ".join(words(40)) for _ in range(6)]
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, clean[0], "en", "a"), (None, clean[1], "en", "b"), (7, clean[2], "en", "a"), (7, clean[3], "en", "b")]
    texts = lambda frame: Counter((r.doc_id, r.text) for r in frame.collect())
    wanted = Counter((i, text) for i, text, _, _ in rows)

    leaks = [(None, leak, "en", "a"), (7, "so " + leak, "en", "a")]
    assert texts(corpus_pipeline.without_benchmark(spark, table(rows + leaks), str(tmp_path))) == wanted

    copies = [(None, copied, "en", "a")] * 3 + [(None, copied + " end", "en", "a"), (7, copied, "en", "a"), (7, copied + "\n", "en", "a")]
    found = texts(corpus_pipeline.without_near_copies(spark, table(rows + copies + rows[:1]), str(tmp_path)))
    assert found - wanted in (Counter([(None, copied)]), Counter([(None, copied + " end")])) and not wanted - found

    mix = corpus_pipeline.mix_sources(table(rows)).collect()
    expected = Counter()
    for (i, text, _, source) in rows:
        expected[i, text] = next(r.repeats for r in mix if (r.doc_id, r.source) == (i, source))
    assert texts(corpus_pipeline.mixed(spark, table(rows), str(tmp_path))) == +expected
