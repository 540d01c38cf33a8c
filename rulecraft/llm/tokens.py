"""Token ids of many texts, encoding each distinct word once.

The tokenizers used here drop white space before they merge anything, so a text's
ids are those of its white-space-separated words, one after the other.  Words repeat
far more often than texts do, so each is encoded by the library once and looked up
afterwards.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from rulecraft.llm.words import WordCache

END = b" "  # stands for the end of a text; no word holds a space
MARKS = ".,!?;:|()[]*#%&$\""  # split off a word's end: no token joins them to a letter
LATIN_END = "\u0250"  # letters below need no normalizing but lower-casing


# How byte-level tokenizers spell bytes: printable ones as themselves, the others as the characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
SPELLING = {byte: 256 + k for k, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}


class WordNumbers(dict):
    """Number words in the order in which they are first looked up, and list the new ones."""

    def __init__(self, words: list[bytes]):
        super().__init__(zip(words, range(len(words))))
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        found = self[word] = len(self)
        self.fresh.append(word)
        return found


class WordTokenizer:
    """Encode texts word by word.

    Between calls it keeps about ``max_words`` words at most.  Beyond that it forgets the words
    that it met only once, and if that is not enough, all of them.
    """

    def __init__(self, path: str, end_id: int, max_words: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        probe = self.library.encode("a b", add_special_tokens=False).ids
        if probe != self.library.encode(["a", "b"], is_pretokenized=True, add_special_tokens=False).ids or probe != self.library.encode(
            " a\t b\n", add_special_tokens=False
        ).ids:
            raise ValueError("words can be encoded one by one only if the tokenizer drops white space")
        steps = json.loads(self.library.to_str())
        kinds = [[x["type"] for x in (steps[one] or {}).get(all_of, [])]
                 for one, all_of in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        self.by_letters = kinds == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]
        self.end_id = end_id
        self.max_words = max_words
        self.all_ids = list(range(self.library.get_vocab_size()))
        self.letters, self.marks = WordCache(self._letters, max_words // 2), WordCache(self._whole, max_words // 8)
        self.numbers = WordNumbers([END])
        self.ids = np.array([end_id], np.uint32)
        self.sizes = np.array([1], np.int32)
        self.uses = np.array([2], np.int32)
        self.closes = np.array([True])
        self.starts = np.array([0], np.int64)

    def _forget(self) -> None:
        """Keep the words met more than once if they leave room for as many new ones."""
        kept = self.uses > 1
        if np.count_nonzero(kept) > self.max_words // 2:
            kept[1:] = False
        self.ids = self.ids[np.repeat(kept, self.sizes)]
        self.numbers = WordNumbers([word for word, keep in zip(self.numbers, kept.tolist()) if keep])
        self.sizes, self.closes = self.sizes[kept], self.closes[kept]
        self.uses = np.minimum(self.uses[kept], 1)  # to stay, a word must come up again
        self.uses[0] = 2
        self.starts = np.cumsum(self.sizes, dtype=np.int64) - self.sizes

    def _whole(self, word: str) -> list[int]:
        return self.library.encode(word, add_special_tokens=False).ids

    def _letters(self, word: str) -> tuple[int, ...]:
        """Ids of a lower-case word of Latin letters: only the merges are left to do."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(SPELLING)
        numbers = self.all_ids  # shared, so that what is kept stays small
        return tuple([numbers[token.id] for token in self.library.model.tokenize(word)])

    def _learn(self) -> None:
        """Encode the words that were numbered last."""
        fresh, self.numbers.fresh = self.numbers.fresh, []
        ids: list[int] = []
        ends = []
        letters, marks = self.letters, self.marks
        for data in fresh:
            word = data.decode("utf-8", "replace")
            core = word.rstrip(MARKS)
            low = core.lower()
            if self.by_letters and low.isalpha() and (low.isascii() or max(low) < LATIN_END):
                ids += letters[low]
                if len(core) < len(word):
                    ids += marks[word[len(core) :]]
            else:
                ids += self._whole(word)
            ends.append(len(ids))
        letters.trim()
        marks.trim()
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
        self.sizes = np.concatenate([self.sizes, np.diff(np.array(ends, np.int32), prepend=np.int32(0))])
        self.uses = np.concatenate([self.uses, np.zeros(len(fresh), np.int32)])
        self.starts = np.cumsum(self.sizes, dtype=np.int64) - self.sizes
        self.closes = np.concatenate([self.closes, np.array([w[-1] in b".!?" for w in fresh], bool)])

    def encode(self, texts: list[bytes], step: int = 500) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each with the end id; the end of each text; the ends of sentences.

        Takes ``step`` texts at a time, since split texts need many times their own size.
        """
        parts, start = [], 0
        for at in range(0, max(len(texts), 1), step):
            ids, *ends = self._encode(texts[at : at + step])
            parts.append((ids, *(x + start for x in ends)))
            start += len(ids)
        return tuple(np.concatenate(x) for x in zip(*parts))

    def _encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words: list[bytes] = []
        text_ends = []
        for text in texts:
            words += text.split()
            words.append(END)
            text_ends.append(len(words))
        if len(self.numbers) > self.max_words:
            self._forget()
        number = np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))
        del words
        if self.numbers.fresh:
            self._learn()
        self.uses += np.bincount(number, minlength=len(self.uses)).astype(np.int32)
        sizes = self.sizes[number]
        ends = np.cumsum(sizes, dtype=np.int64)
        ids = self.ids[np.repeat(self.starts[number] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, ends[np.array(text_ends, np.int64) - 1] if texts else ends, ends[self.closes[number]]


@lru_cache(maxsize=2)
def word_tokenizer(path: str, end_id: int) -> WordTokenizer:
    """The process's own tokenizer, so that a worker's next task finds its words."""
    return WordTokenizer(path, end_id)
