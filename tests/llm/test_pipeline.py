"""The corpus pipeline keeps clean documents and acts on every stage's decisions."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_stages_on_made_up_documents(spark, tmp_path):
    """Made-up documents: clean ones, copies, shared lines, benchmark passages and texts in no language."""
    rng = random.Random(21)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"]}

    def text(language, words):
        return " ".join("".join(rng.choices(syllables[language], k=rng.randint(2, 7))) for _ in range(words))

    clean = [(i, f"{text('aa', 60)}\n{text('aa', 60)}", "aa", f"s{i % 15}", 1) for i in range(60)]
    clean += [(i, text("bb", 120), "bb" if i % 2 else None, f"s{i % 15}", 1) for i in range(60, 120)]
    passage = text("bb", 30)
    docs = [(i, t + "\nthe same notice stands on every site here", la, s, n) for i, t, la, s, n in clean]
    docs += [(200 + i, clean[3][1], "aa", f"s{i}", 1) for i in range(8)]
    docs += [(300, f"{text('bb', 50)} {passage} {text('bb', 50)}", "bb", "s1", 1), (301, None, "aa", "s1", 1), (302, "12 34", "aa", None, 1)]
    docs += [(303, "zygo fjord waqf pyx " * 20, None, "s1", 1), (304, f"{text('aa', 40)} {text('bb', 40)} {text('aa', 40)}", None, "s2", 1)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    data_dir = str(tmp_path)
    table = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, left = table.columns, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = os.path.join(data_dir, f"stage{number}")
        stage(spark, table, data_dir).write.parquet(out)
        table = spark.read.parquet(out)
        left.append({r["doc_id"] for r in table.select("doc_id").collect()})
        if number < len(corpus_pipeline.STAGES) - 1:
            assert table.columns == columns
            assert table.where("lang is null").count() == 0
    ids = {d[0] for d in docs}
    assert left[0] == left[1] == ids - {301, 302, 303}
    assert left[2] == left[1] - set(range(200, 208))
    assert left[3] == left[4] == left[2] - {300}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(data_dir, "stage1")).collect()}
    assert all(texts[d[0]] == d[1] for d in clean)


def test_tables_without_rows_or_labels(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(1, "benchmark text of six words here")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, rows in ("empty", []), ("unlabelled", [(1, "some text", None, "s", 9), (2, None, "en", None, 0)]):
        docs = spark.createDataFrame(rows, schema)
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, str(tmp_path))
        assert docs.count() == len(rows), name
