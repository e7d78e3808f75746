"""Token ids of whole texts, each distinct word encoded once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from shelfcast.llm import words


class Encoder:
    """Encodes like the tokenizer in ``path`` does without special tokens.

    Where the tokenizer treats white space only as a border between words, a
    word's ids don't depend on its neighbours. They are then kept in a table of
    fixed size, in which a new word takes the slot of an older one. Other
    tokenizers get each text whole.
    """

    SLOTS = 1 << 21
    KEPT_IDS = 1 << 25
    MARK = "\x01"
    JOINED = 256

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self._ids([self.MARK])
        self.by_word = len(self.mark) == 1 and self._ids([f"a\n b {self.MARK} c,d "]) == self._ids(["a", "b", self.MARK, "c,d"])
        self.key = np.zeros(self.SLOTS, np.uint64)
        self.at = np.zeros(self.SLOTS, np.int32)
        self.size = np.zeros(self.SLOTS, np.int32)
        self.ids = np.zeros(self.KEPT_IDS, np.uint32)
        self.used = 0

    def _ids(self, texts: list[str]) -> list[int]:
        return [i for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) for i in e.ids]

    def _words(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and their number for each word.

        Words go through the tokenizer many at a time, with a mark after each.
        """
        groups = [found[i : i + self.JOINED] for i in range(0, len(found), self.JOINED)]
        ids, sizes = [], []
        for group, e in zip(groups, self.tokenizer.encode_batch_fast([f" {self.MARK} ".join([*g, ""]) for g in groups], add_special_tokens=False)):
            all_ids = np.array(e.ids, np.uint32)
            marks = np.flatnonzero(all_ids == self.mark[0])
            if len(marks) == len(group):
                ids.append(np.delete(all_ids, marks))
                sizes.append(np.diff(marks, prepend=-1) - 1)
            else:  # a word holds the mark itself
                lists = [self._ids([word]) for word in group]
                ids.append(np.array([i for x in lists for i in x], np.uint32))
                sizes.append(np.array([len(x) for x in lists]))
        return np.concatenate(ids), np.concatenate(sizes).astype(np.int32)

    def _found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place and number of each word's ids, and the range of words of each text."""
        w = words.split(texts)
        if self.used > self.KEPT_IDS // 2:
            self.key[:] = 0
            self.used = 0
        slot = (w.hashes >> np.uint64(43)).astype(np.int32)
        at, size = self.at[slot], self.size[slot]
        missing = np.flatnonzero(self.key[slot] != w.hashes)
        if len(missing):
            keys, one, which = np.unique(w.hashes[missing], return_index=True, return_inverse=True)
            one = missing[one]
            data = w.data.tobytes()
            new, sizes = self._words([data[a:b].decode() for a, b in zip(w.start[one].tolist(), w.stop[one].tolist())])
            if self.used + len(new) > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.used], np.zeros(len(new), np.uint32)])
            self.ids[self.used : self.used + len(new)] = new
            places = (self.used + np.cumsum(sizes) - sizes).astype(np.int32)
            self.used += len(new)
            at[missing], size[missing] = places[which], sizes[which]
            self.key[slot[one]], self.at[slot[one]], self.size[slot[one]] = keys, places, sizes
        return at, size, w.first

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of every text; 0 for null."""
        if not self.by_word:
            return np.diff(self.encode(texts)[1])
        _, size, first = self._found(texts)
        return np.diff(np.concatenate([[0], np.cumsum(size, dtype=np.int64)])[first])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin; the last entry is the end."""
        if not self.by_word:
            lists = [e.ids for e in self.tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)]
            ends = np.cumsum([0, *map(len, lists)])
            return np.fromiter((i for x in lists for i in x), np.uint32, int(ends[-1])), ends
        at, size, first = self._found(texts)
        ends = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(at - ends[:-1], size)]
        return ids, ends[first]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder that a Python worker keeps between tasks."""
    return Encoder(path)
