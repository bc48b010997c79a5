"""The language model learns made-up languages and follows a text that switches between them."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from gridcast.llm.languages import (
    fit_language_model,
    forward_backward,
    ngram_features,
    predict_language,
    probabilities,
    train,
    with_language,
    word_languages,
)

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["ção", "nh", "lh", "os"]}


def sentence(rng, language, words):
    """Made-up words of the language's syllables."""
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model():
    rng = random.Random(2)
    languages = [rng.choice(list(SYLLABLES)) for _ in range(120)]
    return train([sentence(rng, la, rng.randint(1, 90)) for la in languages], languages)


def test_forward_backward_matches_all_label_paths():
    rng = np.random.default_rng(1)
    lengths = np.array([5, 3, 1])
    scores, start, change = rng.random((9, 3)), rng.random(3), rng.random((3, 3))
    found = probabilities(*forward_backward(scores, lengths, start, change))
    first = 0
    for length in lengths:
        part, want = scores[first:first + length], np.zeros((length, 3))
        for path in product(range(3), repeat=int(length)):
            weight = start[path[0]] * np.prod([part[i, k] for i, k in enumerate(path)])
            weight *= np.prod([change[a, b] for a, b in zip(path, path[1:], strict=False)])
            want[range(length), path] += weight
        np.testing.assert_allclose(found[first:first + length], want / want.sum(axis=1, keepdims=True))
        first += length


def test_features_of_a_word_do_not_depend_on_its_neighbours():
    words = ["a", "grid", "energía", "x", "電力"]
    features, firsts = ngram_features(words)
    for word, found in zip(words, np.split(features, firsts[1:]), strict=True):
        assert sorted(found) == sorted(ngram_features([word])[0])


def test_held_out_texts_and_odd_rows(spark, model):
    rng = random.Random(3)
    rows = [(la, sentence(rng, la, rng.randint(2, 60))) for la in list(SYLLABLES) * 30]
    rows += [("und", None), ("und", ""), ("und", "12 ½ !! _"), ("aa", "kalomi " * 30_000), ("aa", "KALO!!, mitu...")]
    docs = spark.createDataFrame([(*r, "taken") for r in rows], "want string, text string, score string")
    found = with_language(docs, model).collect()
    assert sum(r["lang_pred"] == r["want"] for r in found) >= 0.97 * len(rows)
    assert all(r["lang_pred"] == "und" and r["score"] == 0 for r in found if r["want"] == "und")
    assert all(0 <= r["score"] <= 1 for r in found)
    assert with_language(docs.limit(0), model).count() == 0


def test_a_text_may_switch_languages(model):
    rng = random.Random(4)
    text = " ".join(sentence(rng, la, 15) for la in ("aa", "bb", "cc"))
    labels = [la for _, la, _ in model.label_words(text)]
    assert sum(a == b for a, b in zip(labels, ["aa"] * 15 + ["bb"] * 15 + ["cc"] * 15, strict=True)) >= 42


def test_every_word_of_every_text_gets_a_language(spark, model):
    rng = random.Random(5)
    order = ("bb", "cc", "aa")
    mixed = " ".join(sentence(rng, la, 20) for la in order)
    texts = [None, "", " \t\n", "12 --", f"7\t{mixed}\r\n 8 ", "kalomi", mixed]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    found = dict(docs.select("id", word_languages(docs["text"], model, spark)).collect())
    assert [len(found[i]) for i in range(len(texts))] == [0, 0, 0, 2, 62, 1, 60]
    truth = [la for la in order for _ in range(20)]
    assert sum(a == b for a, b in zip(found[6], truth, strict=True)) >= 56
    assert found[4][0] == "bb" and found[4][-1] == "aa"
    assert [la for _, la, _ in model.label_words(mixed)] == found[6]
    assert docs.limit(0).select(word_languages(docs["text"], model, spark)).count() == 0


def test_training_from_a_table(spark):
    rng = random.Random(6)
    rows = [(sentence(rng, la, 30), la) for la in list(SYLLABLES) * 20] + [(None, "aa"), ("kalo", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = fit_language_model(docs, texts_per_language=15)
    found = docs.select("lang", predict_language(docs["text"], model, spark).alias("p")).dropna(subset=["lang"]).collect()
    assert sum(r["p"]["lang_pred"] == r["lang"] for r in found) >= 58


def test_texts_in_other_languages_are_unfamiliar(spark, model):
    rng = random.Random(9)
    known = [sentence(rng, la, n) for la in SYLLABLES for n in (3, 40)] + [" ".join(sentence(rng, la, 9) for la in SYLLABLES)]
    foreign = ["zygo fjord waqf pyx", "これは日本語の文章です", "Это предложение на русском языке"]
    docs = spark.createDataFrame([(t, t in known) for t in known + foreign], "text string, known boolean")
    for row in with_language(docs, model).collect():
        assert (row["familiarity"] >= 0.94) == row["known"], row["text"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(None, "aa"), ("12", "aa"), ("kalo", None)], "text string, lang string")
    model = fit_language_model(docs)
    assert model is None
    assert {(r["lang_pred"], r["score"]) for r in with_language(docs, model).collect()} == {("und", 0.0)}


def test_held_out_documents_are_told_right(spark, data_root):
    from gridcast.llm.languages import document_languages
    folder = f"{data_root}/sf0.01"
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").dropna(subset=["lang", "text"]).collect()}
    found = [r for r in document_languages(spark, folder).collect() if r["held_out"] and r["doc_id"] in truth]
    assert len(found) > 100 and sum(r["lang_pred"] == truth[r["doc_id"]] for r in found) >= 0.97 * len(found)
