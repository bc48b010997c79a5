"""Embedding groups agree with a brute-force comparison of all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from gridcast.llm import embeddings
from gridcast.llm.embeddings import near_duplicate_vectors


def brute_force(rows, cosine):
    ids = [i for i, v in rows]
    usable = {k: np.array(v, float) for k, (_, v) in enumerate(rows)
              if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    near = {k: {k} for k in range(len(rows))}
    for a, x in usable.items():
        for b, y in usable.items():
            if len(x) == len(y):
                x1, y1 = x / np.abs(x).max(), y / np.abs(y).max()
                if x1 @ y1 / np.linalg.norm(x1) / np.linalg.norm(y1) >= cosine:
                    near[a].add(b)
    root = list(ids)
    while True:
        lower = [min(root[b] for b in near[a]) for a in range(len(rows))]
        if lower == root:
            return {ids[k]: (len(near[k]) - 1, root[k], root[k] == ids[k]) for k in range(len(rows))}
        root = lower


def made_up_vectors():
    """Made-up vectors: loose and tight groups, copies, and vectors that can't link."""
    rng = np.random.default_rng(8)
    rows = [rng.normal(size=16) for _ in range(60)]
    for _ in range(6):
        center = rng.normal(size=16)
        rows += [center + rng.normal(size=16) * rng.choice([0.01, 0.1, 0.3]) for _ in range(25)]
    rows += [rows[3]] * 5 + [rows[4] * 1e-30, rows[4] * 1e30]
    rows = [r.tolist() for r in rows]
    rows += [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0],
             [2.0, 4.0]]
    order = rng.permutation(len(rows))
    return [(int(i) + 5, rows[i]) for i in order]


def found_in(spark, rows):
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, vector int").repartition(4)
    return {r["vec_id"]: tuple(r)[1:] for r in near_duplicate_vectors(table).collect()}


def test_groups_match_all_pairs(spark):
    rows = made_up_vectors()
    assert found_in(spark, rows) == brute_force(rows, 0.9)


def test_links_are_counted_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 8)
    rows = made_up_vectors()
    assert found_in(spark, rows) == brute_force(rows, 0.9)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def made_up_crowd(rng, size, dims=32):
    """Made-up vectors of a mutual cosine near 0.8, none of which link but for planted pairs at about 0.905."""
    def unit(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    center = unit(rng.normal(size=(1, dims)))

    def apart(rows):
        return unit(rows - (rows @ center.T) * center)

    own = apart(rng.normal(size=(size, dims)))
    crowd = 0.8 ** 0.5 * center + 0.2 ** 0.5 * own
    other = apart(rng.normal(size=(size // 20, dims)))
    other = apart(other - (other * own[:len(other)]).sum(axis=1, keepdims=True) * own[:len(other)])
    partners = 0.8 ** 0.5 * center + 0.2 ** 0.5 * (0.525 * own[:len(other)] + (1 - 0.525 ** 2) ** 0.5 * other)
    return np.concatenate([crowd, partners])


def all_pairs(spark, vectors, partitions, **settings):
    """Links and groups found, and those of a comparison of all pairs."""
    near = vectors @ vectors.T >= 0.9
    root = np.arange(len(vectors))
    while not np.array_equal(lower := np.where(near, root, len(root)).min(axis=1), root):
        root = lower
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"])
             for r in near_duplicate_vectors(table.repartition(partitions), cosine=0.9, **settings).collect()}
    return found, {i: (int(n) - 1, int(r)) for i, (n, r) in enumerate(zip(near.sum(axis=1), root, strict=True))}


def test_links_within_a_crowd_of_alike_vectors(spark):
    rng = np.random.default_rng(12)
    vectors = np.concatenate([made_up_crowd(rng, 2000), rng.normal(size=(4000, 32))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found, want = all_pairs(spark, vectors, 4, window=16)
    missed = sum(found[i] != want[i] for i in want)
    assert sum(n > 0 for n, _ in want.values()) >= 200
    assert missed <= 2


@pytest.mark.parametrize("window", [16, 256])
def test_many_small_partitions(spark, window):
    """Made-up pairs of vectors, sorted into partitions that hold fewer rows than a pass compares."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    rng = np.random.default_rng(5)
    rows, other = rng.normal(size=(2, 700, 32))
    other -= (other * rows).sum(axis=1, keepdims=True) / (rows * rows).sum(axis=1, keepdims=True) * rows
    rows, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (rows, other))
    vectors = np.concatenate([rows, 0.905 * rows + (1 - 0.905 ** 2) ** 0.5 * other])
    try:
        spark.conf.set("spark.sql.shuffle.partitions", 200)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found, want = all_pairs(spark, vectors, 4, window=window)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(found[i] != want[i] for i in want) <= 2
