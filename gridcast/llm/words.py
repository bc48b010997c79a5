"""Cutting texts into words that are worked out once and looked up afterwards."""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import pyarrow as pa

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED_WORD = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
_LONG_SPACE = re.compile(f"[{WHITE_SPACE}][ \n]")


def cut_words(text: str) -> list[str]:
    """Keys of a text's words with the white space before them, for :func:`word_of`.

    Most words follow a single space, which their key leaves out.  A word after
    a line break is its own key.  The key of any other word begins with a space
    and then holds the word as it is.
    """
    if not text:
        return []
    if _LONG_SPACE.search(text):
        return [" " + word for word in _SPACED_WORD.findall(text)]
    words = text.replace("\n", " \n").split(" ")
    words[0] = " " + words[0]
    return words


def word_of(key: str) -> str:
    """The word that a key of :func:`cut_words` stands for; all of a text's words make up the text."""
    if key[:1] == "\n":
        return key
    return key[1:] if key[:1] == " " else " " + key


class WordCache:
    """What a Python worker has worked out for the words it has met.

    Running text repeats its words, so the costly step runs once per distinct
    word.  Once ``limit`` words are held, they become the older generation,
    from which words in use come back; the rest goes when the next generation
    is full.  Memory stays bounded and results never change.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 500_000):
        self.compute, self.limit = compute, limit
        self.known: dict = {}
        self.older: dict = {}

    def look_up(self, texts: list[list[str]]) -> list[list]:
        """The value of every word of every text; missing ones are worked out together."""
        found = [list(map(self.known.get, words)) for words in texts]
        gaps = [(words, values, places) for words, values in zip(texts, found, strict=True)
                if (places := [i for i, v in enumerate(values) if v is None])]
        missing = {words[i] for words, _, places in gaps for i in places}
        new = {word: self.older[word] for word in missing if word in self.older}
        unknown = [word for word in missing if word not in new]
        if unknown:
            new.update(zip(unknown, self.compute(unknown), strict=True))
        for words, values, places in gaps:
            for i in places:
                values[i] = new[words[i]]
        if len(self.known) + len(new) > self.limit:
            self.older, self.known = self.known, {}
        self.known.update(new)
        return found


_HELD: dict[Hashable, Any] = {}


def held_by_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, kept by this Python worker until it is asked for something else.

    Spark's workers outlive a task and serve later steps too.  Holding one
    step's words at a time keeps their memory bounded however many steps a
    job has.
    """
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]


def in_slices(texts: pa.Array, max_characters: int = 4_000_000) -> Iterator[list[str]]:
    """The texts of one Arrow batch in lists of about ``max_characters``; a null is an empty text.

    A text is never cut; one that is longer makes a list of its own.
    """
    part: list[str] = []
    size = 0
    for value in texts:
        text = value.as_py() or ""
        if part and size + len(text) > max_characters:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
