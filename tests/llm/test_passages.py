"""Repeated passages agree with a comparison of every window of every text."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from gridcast.llm.passages import COVERS, document_repeated_passages, without_repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_removal(docs, window):
    first = {}
    for doc, text in docs:
        words = WORD.findall(text or "")
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, doc), doc)
    found = {}
    for doc, text in docs:
        words = WORD.findall(text or "")
        gone = {i + k for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < doc for k in range(window)}
        found[doc] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    return found


def texts_with_shared_passages(rng, count, window):
    """Made-up texts around shared passages just below, at and above the window, copies, and repeats within a text."""
    own = lambda n: [f"u{rng.randrange(10 ** 9)}" for _ in range(n)]
    shared = [own(n) for n in (window - 1, window, window + 1, 2 * window, 5 * window)]
    texts = []
    for _ in range(count):
        words = own(rng.randrange(40))
        for _ in range(rng.randrange(4)):
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage)) if rng.random() < 0.3 else 0
            words += passage[cut:] + own(rng.randrange(3))
        texts.append(rng.choice([" ", "\n", "\t ", "  "]).join(words))
    texts += texts[:20] + ["same word " * 200, "same word " * 90, "a\x1cb\x85c " * 60, "a\x1cb\x85c " * 55, "", " \n", None]
    ids = rng.sample(range(10 * len(texts)), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize("window", [50, 12, 2])
def test_removed_words_match_all_windows(spark, window):
    docs = texts_with_shared_passages(random.Random(window), 250, window)
    table = spark.createDataFrame([(d, t, 5, "x") for d, t in docs], "doc_id long, text string, n_words int, places string")
    found = without_repeated_passages(table.repartition(6), window)
    assert found.columns == ["doc_id", "text", "places", "n_words", "n_removed"]
    want, given = plain_removal(docs, window), dict(docs)
    assert any(removed for _, removed, _ in want.values())
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found.collect()} == {
        doc: (n, removed, kept if removed else given[doc]) for doc, (n, removed, kept) in want.items()}


def test_rows_without_an_id_or_with_the_same_one(spark):
    text = " ".join(f"w{i}" for i in range(60))
    table = spark.createDataFrame([(None, text), (4, text), (4, text), (4, "x " + text), (9, text)], "doc_id long, text string")
    found = sorted((str(r["doc_id"]), r["n_removed"]) for r in without_repeated_passages(table).collect())
    assert found == [("4", 0), ("4", 0), ("4", 0), ("9", 60), ("None", 60)]
    assert without_repeated_passages(table.limit(0)).count() == 0


def test_covers_reach_every_shift():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a, b in product(cover, cover)} == set(range(period))


def test_digest_of_a_table(spark, data_root):
    folder = f"{data_root}/odd"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = {d: (n, gone, sha256(kept.encode()).hexdigest()) for d, (n, gone, kept) in plain_removal(docs, 50).items()}
    assert {r[0]: tuple(r)[1:] for r in document_repeated_passages(spark, folder).collect()} == want


def test_digest_keeps_words_that_are_line_separators(spark, tmp_path):
    texts = [" a \u2028", "\u0085 b\n", "\t c  d ", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r["kept_sha256"] for r in document_repeated_passages(spark, str(tmp_path)).collect()}
    words = [b" ".join((t or "").encode().split()) for t in texts]
    assert found == {i: sha256(w).hexdigest() for i, w in enumerate(words)}
