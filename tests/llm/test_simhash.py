"""SimHash groups agree with a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from gridcast.llm.simhash import near_duplicates, near_fingerprints

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_fingerprint(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    """Smallest id reachable from each id, by repeated comparison of all pairs."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if root[b] < root[a] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    root[a], changed = root[b], True
    return root


def odd_texts():
    """Made-up texts: copies, near copies, odd white space, other scripts, nulls and empty texts."""
    rng = random.Random(5)
    base = [" ".join(rng.choice("sun grid wind Ohm VOLT ampère 電力 x").__str__() + str(rng.randint(0, 40))
                     for _ in range(rng.randint(1, 120))) for _ in range(25)]
    texts = [None, "", " \t\n", "one", "One", "one two", "a\x0bb\x1cc d", "É É É", "long " * 5000,
             " ".join(f"w{i % 7919}" for i in range(120_001))]
    for text in base:
        words = text.split(" ")
        texts += [text, text, text.upper(), text.replace(" ", "\n\n")]
        for _ in range(3):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return texts


def test_groups_match_all_pairs(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i + 7, t, "x", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string, node int")
    prints = {i + 7: plain_fingerprint(t) for i, t in enumerate(texts)}
    roots = plain_components(prints, 3)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", roots[i]) for i in prints}


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(3, "a b c d"), (3, "a b c d"), (1, "a b c d")], "doc_id long, text string")
    assert sorted(r["component_id"] for r in near_duplicates(docs).collect()) == [1, 1, 1]
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_no_near_pair_is_missed(spark, distance):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(300)}
    for value in list(values)[:60]:
        for _ in range(3):
            for bit in rng.sample(range(64), rng.randint(1, 8)):
                value ^= 1 << bit
            values.add(value)
    values = sorted(values)
    rows = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    found = near_fingerprints(spark.createDataFrame(rows, "fingerprint long, node long"), distance)
    want = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
            if (values[i] ^ values[j]).bit_count() <= distance}
    assert {tuple(r) for r in found.collect()} == want
