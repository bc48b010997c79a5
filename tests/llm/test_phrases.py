"""Collocations agree with counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from gridcast.llm import phrases as P


def plain_collocations(docs, support, max_words, per_language):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    rows = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        inner = defaultdict(int)
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inner[p[i:i + k]] = max(inner[p[i:i + k]], a)
        ranked = []
        for p, a in frequent.items():
            if 100 * inner[p] >= 100 * a:
                continue
            score, _, left, right = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                        for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        rows += [(lang, i, p.decode(), -a, left, right, totals[lang], -s)
                 for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:per_language], 1)]
    return sorted(rows)


def made_up_texts(rng):
    """Texts of common and rare words with set phrases, odd separators, repeats and other scripts."""
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(500)] + ["É", "電力", "\x00", "a\x85b", "İ", "\xa0"]
    phrases = ["The Grid of  the north", "la la la la la la", "red\tlight", "é é 電力 x y z", "one, two three"]
    for _ in range(900):
        text = [rng.choice(phrases) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randrange(60))]
        yield "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "!"]) for w in text), rng.choice(["en", "de", None])
    yield from [(None, "en"), ("", "en"), (" .", "fr"), ("only these few words", "es")]


def test_collocations_match_a_full_count(spark):
    docs = list(made_up_texts(random.Random(8)))
    table = spark.createDataFrame([(*d, 3, "x") for d in docs], "text string, lang string, n int, phrase string")
    for parts, support, longest in ((20, 20, 5), (1, 9, 3), (5, 1000, 5)):
        want = plain_collocations(docs, support, longest, 40)
        assert want or support == 1000
        assert sorted(map(tuple, P.collocations(table.repartition(parts), support, longest, 40).collect())) == want
    assert P.collocations(table.limit(0)).count() == 0


def test_scores_past_64_bits_are_exact(spark, monkeypatch):
    """Counts as a very large corpus would have them."""
    a, left, right, n = 10 ** 12 + 7, 3 * 10 ** 12 + 1, 2 * 10 ** 12 + 9, 10 ** 14 + 3
    found = spark.createDataFrame([("en", None, n), ("en", "x", left), ("en", "y", right), ("en", "x y", a)],
                                  "lang string, phrase string, n long")
    monkeypatch.setattr(P, "frequent_phrases", lambda *_: found)
    docs = spark.createDataFrame([], "text string, lang string")
    assert P.collocations(docs).first()["score"] == 1000 * a * n // (left * right)


def test_each_phrase_is_read_from_one_text(spark, monkeypatch):
    """However many texts and partitions hold a phrase, it is written out once."""
    read = []
    plain = P._read_phrases
    monkeypatch.setattr(P, "_read_phrases", lambda *given: read.append(plain(*given)) or read[0])
    docs = spark.createDataFrame([(f"the  grid at noon {i}", "en") for i in range(400)], "text string, lang string").repartition(8)
    found = {r["phrase"]: r["n"] for r in P.frequent_phrases(docs, 100, 3).collect()}
    phrases = ["the", "grid", "at", "noon", "the grid", "grid at", "at noon", "the grid at", "grid at noon"]
    assert found == dict.fromkeys(phrases, 400) | {None: 2000}
    assert sorted(r["phrase"] for r in read[0].where("phrase is not null").collect()) == sorted(phrases)


def test_words_that_are_nearly_alike_have_hashes_of_their_own():
    words = {"a" * n for n in range(1, 200)} | {"a\0", "a\0\0"} | {f"{i:08}{j:08}" for i in range(200) for j in range(200)}
    words |= {"x" * n + c + "x" * (100 - n) for n in range(100) for c in "bc"}
    part = P.slice_of([" ".join(words), "b. B"], "en")
    assert len(set(part.hashes.tolist()) - {0}) == len(words | {"b"})
    assert len(set(part.texts.tolist())) == 2
