"""The language of texts, by a linear-chain conditional random field over words.

Every word gets a language.  The model scores a word by its n-grams (those
that touch its ends are its affixes) and by the languages' word lists, and it
learns how likely the language changes between neighbours.  The
forward-backward algorithm then gives each word's probabilities within its
whole text, so a text may switch languages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.words import WordCache, held_by_worker, in_slices
from gridcast.session import ship_package

UNKNOWN = "und"
NGRAM_SIZES = (2, 3, 4)
HASH_BITS = 18
MARK = 1  # stands for either end of a word among its characters
SPACED = re.compile("[^ \\t\\r\\n]+")
FAMILIAR_WORDS = 5  # keep a single odd name from making a short text look foreign


def letters_of(word: str) -> str:
    return "".join(filter(str.isalpha, word)).lower()


def ngram_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all words in one array, and where each word's begin.  No word may be empty."""
    codes = np.frombuffer(f"{chr(MARK)}{chr(MARK).join(words)}{chr(MARK)}".encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    firsts = np.cumsum(sizes + 1) - sizes - 1  # the mark before each word
    owner = np.repeat(np.arange(len(words)), sizes + 1)
    found, owners = [], []
    for n in NGRAM_SIZES:
        count = len(codes) - n + 1
        if count <= 0:
            continue
        value = np.full(count, n, np.uint64)
        for k in range(n):
            value = (value ^ codes[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        at = np.arange(count)
        inside = at + n - 1 <= (firsts + sizes + 1)[owner[:count]]  # the last character may be the mark after the word
        found.append((value[inside] >> np.uint64(64 - HASH_BITS)).astype(np.int64))
        owners.append(owner[:count][inside])
    features, owners = np.concatenate(found), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return features[order], np.searchsorted(owners[order], np.arange(len(words)))


def forward_backward(scores: np.ndarray, lengths: np.ndarray, start: np.ndarray,
                     change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words up to each word, and those after it, say about its label.

    The two parts' product, brought to a sum of 1 by :func:`probabilities`, is
    each word's label distribution within its whole text.

    ``scores`` holds the exponentiated word scores of all texts end to end;
    texts must come in descending order of length.  All texts take a step at
    once, the longest ones go on alone.
    """
    firsts = np.cumsum(lengths) - lengths
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")  # texts longer than t
    forward = np.empty_like(scores)
    state = None
    for t in range(longest):
        rows = firsts[:active[t]] + t
        state = (start if t == 0 else state[:active[t]] @ change) * scores[rows]
        state /= state.sum(axis=1, keepdims=True)
        forward[rows] = state
    backward = np.empty_like(scores)
    back = np.ones((0, scores.shape[1]), scores.dtype)
    for t in range(longest - 1, -1, -1):
        rows = firsts[:active[t]] + t
        if len(back) < len(rows):  # texts that end here
            back = np.concatenate([back, np.ones((len(rows) - len(back), scores.shape[1]), scores.dtype)])
        backward[rows] = back
        back = (back * scores[rows]) @ change.T
        back /= back.sum(axis=1, keepdims=True)
    return forward, backward


def probabilities(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Learned weights.  ``lexicon`` maps a word to the one language that it is typical of."""

    labels: list[str]
    lexicon: dict[str, int]
    ngrams: np.ndarray  # 2**HASH_BITS x labels
    listed: np.ndarray  # labels x labels: what membership in a word list says
    start: np.ndarray
    change: np.ndarray

    @cached_property
    def known(self) -> np.ndarray:
        """Which n-grams occur in the labelled texts: no other one ever got a weight."""
        return self.ngrams.any(axis=1)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Exponentiated scores of letter-only words, each word's best at 1.

        A last column has the share of each word's n-grams that the labelled texts contain.
        """
        features, firsts = ngram_features(words)
        scores = np.add.reduceat(self.ngrams[features], firsts, axis=0)
        member = np.array([self.lexicon.get(w, -1) for w in words])
        scores[member >= 0] += self.listed[member[member >= 0]]
        # a floor keeps one odd word from ruling out a language for good
        scores = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -12))
        known = np.add.reduceat(self.known[features], firsts, dtype=np.float32) / np.diff(np.r_[firsts, len(features)])
        return np.column_stack([scores, known]).astype(np.float32)

    def labels_in(self, texts: list[list[str]]) -> list[list[str]]:
        """The language of every word of every text; a word without a letter goes by those around it."""
        lengths = np.array([len(words) for words in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        places: dict[str, int] = {}
        ids = np.array([places.setdefault(w, len(places)) for i in order for w in texts[i]], np.int64)
        letters = [letters_of(w) for w in places]
        table = np.ones((len(places), len(self.labels)), np.float32)
        if any(letters):
            table[[bool(w) for w in letters]] = self.word_scores([w for w in letters if w])[:, :-1]
        likely = probabilities(*forward_backward(table[ids], lengths[order], np.exp(self.start), np.exp(self.change)))
        best = likely.argmax(axis=1)
        found: list[list[str]] = [[]] * len(texts)
        for i, end in zip(order, np.cumsum(lengths[order]), strict=True):
            found[i] = [self.labels[k] for k in best[end - lengths[i]:end]]
        return found

    def label_words(self, text: str) -> list[tuple[str, str, float]]:
        """Each word of a code-switched text with its language and that label's probability."""
        words = [w for w in text.split() if letters_of(w)]
        if not words:
            return []
        found = probabilities(*forward_backward(self.word_scores([letters_of(w) for w in words])[:, :-1],
                                                np.array([len(words)]), np.exp(self.start), np.exp(self.change)))
        return [(w, self.labels[p.argmax()], float(p.max())) for w, p in zip(words, found, strict=True)]


def train(texts: list[str], languages: list[str], rounds: int = 30, run_words: int = 12, seed: int = 7) -> LanguageModel | None:
    """Fit the field to labelled texts by its likelihood, with Adam steps over all of them; None if they have no word.

    Texts with one language each don't show how languages alternate, so runs
    of ``run_words`` words are shuffled and joined into sequences that switch.
    """
    rng = np.random.default_rng(seed)
    labels = sorted(set(languages))
    number = {label: k for k, label in enumerate(labels)}
    runs, truth, index = [], [], {}
    counts: Counter = Counter()
    for text, language in zip(texts, languages, strict=True):
        words = [w for w in map(letters_of, text.split()) if w]
        counts.update((w, number[language]) for w in words)
        ids = np.array([index.setdefault(w, len(index)) for w in words], np.int64)
        for i in range(0, len(ids) - run_words + 1 or 1, run_words):
            if len(run := ids[i:i + run_words]) == run_words or i == 0 < len(run):
                runs.append(run)
                truth.append(number[language])
    if not runs:
        return None
    totals: Counter = Counter()
    for (word, _), n in counts.items():
        totals[word] += n
    lexicon = {word: k for (word, k), n in counts.items() if n >= 3 and n >= 0.9 * totals[word]}

    order = rng.permutation(len(runs))
    ids = np.concatenate([runs[i] for i in order])
    gold = np.repeat(np.array(truth)[order], [len(runs[i]) for i in order])
    length = 4 * run_words
    lengths = np.full(-(-len(ids) // length), length)
    lengths[-1] = len(ids) - length * (len(lengths) - 1)
    first = np.zeros(len(ids), bool)
    first[np.cumsum(lengths) - lengths] = True
    onehot = np.eye(len(labels), dtype=np.float32)[gold]

    words, k = list(index), len(labels)
    features, firsts = ngram_features(words)
    sizes = np.diff(np.r_[firsts, len(features)])
    member = np.array([lexicon.get(w, k) for w in words])
    weights = [np.zeros((1 << HASH_BITS, k)), np.zeros((k + 1, k)), np.zeros(k), np.zeros((k, k))]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    pairs = np.flatnonzero(~first)
    per_bin = lambda at, values, n: np.stack([np.bincount(at, values[:, j], n) for j in range(k)], axis=1)
    for step in range(1, rounds + 1):
        ngrams, listed, start, change = weights
        scores = np.add.reduceat(ngrams[features], firsts, axis=0) + listed[member]
        scores = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30)).astype(np.float32)[ids]
        forward, backward = forward_backward(scores, lengths, np.exp(start).astype(np.float32),
                                             np.exp(change).astype(np.float32))
        wrong = probabilities(forward, backward) - onehot
        by_word = per_bin(ids, wrong, len(words))
        joint = forward[pairs - 1][:, :, None] * np.exp(change).astype(np.float32) * (scores * backward)[pairs][:, None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        gradients = [per_bin(features, np.repeat(by_word, sizes, axis=0), 1 << HASH_BITS),
                     per_bin(member, by_word, k + 1), wrong[first].sum(axis=0),
                     joint.sum(axis=0) - onehot[pairs - 1].T @ onehot[pairs]]
        for w, g, (m, v) in zip(weights, gradients, moments, strict=True):
            g = g / len(ids) + 1e-6 * w
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    ngrams, listed, start, change = weights
    return LanguageModel(labels, lexicon, ngrams.astype(np.float32), listed[:k].astype(np.float32),
                         start.astype(np.float32), change.astype(np.float32))


def fit_language_model(labelled: DataFrame, texts_per_language: int = 250, seed: int = 7) -> LanguageModel | None:
    """Train on a random sample of ``text, lang`` rows, of about ``texts_per_language`` whole texts for each language.

    The sample is the only part of the corpus that reaches the driver.  Rows
    without a text or a language are left out.  Without a labelled word there
    is no model.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    shares = {lang: min(1.0, texts_per_language / n) for lang, n in sizes.items()}
    sample = labelled.select("text", "lang").sampleBy("lang", shares, seed).collect()
    return train([r["text"] for r in sample], [r["lang"] for r in sample], seed=seed)


def predict_language(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """Each text's ``lang_pred``, ``score`` and ``familiarity``.

    ``score`` is the mean probability of the language over the text's words.
    ``familiarity`` is near 1 for a text in any mixture of the learned
    languages, and less for others: the mean share of known n-grams over its
    words and a few familiar ones.  A null, or a text without a letter, is
    ``und`` with 0 for both.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string, score:double, familiarity:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value

        def score(words: list[str]) -> list:
            letters = [letters_of(w) for w in words]
            scores = iter(model.word_scores([w for w in letters if w]) if any(letters) else ())
            return [next(scores).tobytes() if w else b"" for w in letters]

        # the cache refers to its model, so no other model can have the same id meanwhile
        known = held_by_worker(("languages", id(model)), lambda: WordCache(score, limit=150_000))
        start, change = np.exp(model.start), np.exp(model.change)
        width = 4 * len(model.labels) + 4
        for texts in batches:
            best, scores, familiar = [], [], []
            for part in in_slices(texts):
                found = [b"".join(words) for words in known.look_up([t.split() for t in part])]
                lengths = np.array([len(f) // width for f in found])
                order = np.argsort(-lengths, kind="stable")
                order = order[lengths[order] > 0]
                means, known_share = np.zeros((len(part), len(model.labels))), np.zeros(len(part))
                if len(order):
                    table = np.frombuffer(b"".join([found[i] for i in order]), np.float32).reshape(-1, len(model.labels) + 1)
                    likely = probabilities(*forward_backward(table[:, :-1], lengths[order], start, change))
                    firsts = np.cumsum(lengths[order]) - lengths[order]
                    means[order] = np.add.reduceat(likely, firsts, axis=0, dtype=np.float64) / lengths[order][:, None]
                    sums = np.add.reduceat(table[:, -1], firsts, dtype=np.float64)
                    known_share[order] = (sums + FAMILIAR_WORDS) / (lengths[order] + FAMILIAR_WORDS)
                best += [model.labels[k] if n else UNKNOWN for k, n in zip(means.argmax(axis=1), lengths, strict=True)]
                scores.append(np.clip(means.max(axis=1), 0, 1))
                familiar.append(np.clip(known_share, 0, 1))
            yield pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores])),
                                              pa.array(np.concatenate([np.zeros(0), *familiar]))],
                                             names=["lang_pred", "score", "familiarity"])

    return predict.asNondeterministic()(text)


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with the columns of :func:`predict_language`, which replace those of the same names.

    Without a model every text is ``und``.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "familiarity")]
    if model is None:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("familiarity"))
    return (docs.select(*kept, predict_language(F.col("text"), model, docs.sparkSession).alias("_language"))
            .select(*kept, "_language.*"))


def word_languages(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """The language of each word of a text, in order, for texts that switch languages.

    Spaces, tabs and line breaks separate words.  A null or a text without a
    word gives an empty array.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<string>")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.chunked_array([pa.array(shared.value.labels_in([SPACED.findall(t) for t in part]), pa.list_(pa.string()))
                                    for part in in_slices(texts)], pa.list_(pa.string())).combine_chunks()

    return label.asNondeterministic()(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    return with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
