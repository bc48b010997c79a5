"""Benchmark passages are found wherever they stand, with up to a fifth of their words replaced."""

from __future__ import annotations

import random

from gridcast.llm.decontamination import benchmark_leaks, passage_indexes, without_leaks


def words(rng, count):
    return [f"w{rng.randint(0, 5000)}" for _ in range(count)]


def test_planted_passages(spark):
    """Made-up passages in made-up texts, some with replaced words, other case or punctuation."""
    rng = random.Random(12)
    passages = [words(rng, rng.randint(11, 60)) for _ in range(40)]
    benchmark = [(i, " ".join(p), "x") for i, p in enumerate(passages)] + [(90, None, "x"), (91, "w1 w2", "x"), (None, "a b c d e f", "x")]
    docs, want = [], set()
    for number in range(300):
        item = rng.randrange(len(passages))
        passage = list(passages[item])
        replaced = rng.randint(0, len(passage) // 5 + 2)
        for place in rng.sample(range(len(passage)), replaced):
            passage[place] = "other"
        before = words(rng, rng.randint(0, 30))
        text = " ".join(before + ["!!"] + [f"{w.upper()}," for w in passage] + words(rng, rng.randint(0, 30)))
        docs.append((number, text, 1))
        if 1 - replaced / len(passage) >= 0.8:
            want.add((number, item, len(before), round(1 - replaced / len(passage), 9)))
    docs += [(900, None, 1), (901, "", 1), (902, "w1 " * 50_000, 1), (903, " ".join(passages[0][: len(passages[0]) // 2]), 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    items = spark.createDataFrame(benchmark, "item_id long, text string, doc_id string")
    found = {(d, i, w, round(s, 9)) for d, i, w, s in benchmark_leaks(table, items).collect()}
    assert found == want
    kept = {r["doc_id"] for r in without_leaks(table, items).collect()}
    assert kept == {d[0] for d in docs} - {w[0] for w in want}
    assert benchmark_leaks(table, items.limit(0)).count() == 0
    assert benchmark_leaks(table.limit(0), items).count() == 0
    assert without_leaks(table, items.limit(0)).count() == len(docs)


def test_a_large_benchmark_comes_in_blocks(spark):
    items = spark.createDataFrame([(i, " ".join(f"a{i}b{k}" for k in range(20))) for i in range(30)], "item_id long, text string")
    blocks = [b.value for b in passage_indexes(items, block_words=100)]
    assert len(blocks) == 6 and sorted(i for b in blocks for i in b.ids) == list(range(30))


def test_no_changed_passage_is_missed_at_any_position(spark):
    """Made-up passages of 5 to 14 words, each with every choice of up to a fifth of its words replaced."""
    from itertools import combinations
    passages = {n: [f"p{n}w{k}" for k in range(n)] for n in range(5, 15)}
    docs, want = [], set()
    for n, words in passages.items():
        for changed in (c for k in range(n // 5 + 1) for c in combinations(range(n), k)):
            want.add((len(docs), n))
            docs.append((len(docs), " ".join(["before", *["new" if i in changed else w for i, w in enumerate(words)], "after it"])))
        docs.append((len(docs), " ".join(["new" if i <= n // 5 else w for i, w in enumerate(words)])))
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame([(n, " ".join(w)) for n, w in passages.items()], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want
