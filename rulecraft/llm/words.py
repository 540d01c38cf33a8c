"""Bounded per-process caches of what a task computes once for each distinct word."""

from __future__ import annotations

from collections.abc import Callable


class WordCache(dict):
    """Map each word to ``value(word)``, computed when the word is first seen.

    Looking a word up with ``cache[word]`` runs at C speed once it is known, so a
    text costs one dictionary access per word.  ``trim`` empties the cache when
    it holds more than ``max_words``; it only saves time, so that changes nothing
    but speed.
    """

    def __init__(self, value: Callable[[bytes], object], max_words: int = 400_000):
        super().__init__()
        self.value = value
        self.max_words = max_words

    def __missing__(self, word: bytes):
        found = self[word] = self.value(word)
        return found

    def trim(self) -> None:
        if len(self) > self.max_words:
            self.clear()
