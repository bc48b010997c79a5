"""Ranked search agrees with scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from gridcast.llm.search import ranked_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, queries, k):
    counts = {d: Counter(plain_terms(text)) for d, text in docs}
    total = sum(1 for c in counts.values() if c)
    length = sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in queries:
        scores = {}
        for doc, held in counts.items():
            norm = 25 + (75 * held.total() * total) // max(1, length)
            scores[doc] = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                              * (10 ** 9 * held[t] // (1000 * held[t] + 8 * norm)) for t in plain_terms(text) if held[t])
        ranked = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        rows += [(item, rank, d, -s) for rank, (s, d) in enumerate(ranked, 1)]
    return sorted(rows)


def test_rankings_match_full_scoring(spark):
    """Made-up texts with common and rare terms, ties by copies, other scripts and odd characters."""
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)] + ["Ohm", "OHM", "été", "É", "電力", "x\x7fy", "a_b", "İ"]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.choice([1, 5, 40, 300])))) for i in range(700)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, " .;"), (2003, "w1 " * 50_000)]
    queries = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for i in range(40)]
    queries += [(50, docs[3][1]), (51, ""), (52, "nowhere at all"), (53, "été É 電力 ohm ohm")]
    table = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, rank int, item_id string").repartition(5)
    items = spark.createDataFrame([*queries, queries[0], (54, None), (None, "w1")], "item_id long, text string")
    got = sorted(map(tuple, ranked_documents(table, items, 7).collect()))
    assert got == plain_ranking(docs, queries, 7)
    assert ranked_documents(table.limit(0), items).count() == 0
    assert ranked_documents(table, items.limit(0)).count() == 0
