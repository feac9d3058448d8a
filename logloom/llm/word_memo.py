"""Encode texts through a bounded memo of their words.

Natural text repeats its words, so a tokenizer that never joins a word to the
next one needs to work on each distinct word only once per worker.  Encoded
words are kept as raw little-endian ids, so that a text's ids are one join of
byte strings.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

# Words in each of the memo's two generations.
MEMO_WORDS = 400_000
# Longer words are encoded each time: they seldom repeat and would fill the memo.
MEMO_WORD_LENGTH = 40

# A space between two non-space characters always starts a new word.  Other runs
# of white space stay inside a piece of text, which is then encoded as a whole.
_WORD_START = re.compile(r"(?<=\S) (?=\S)")
_ODD_SPACE = re.compile(r"\s\s|\s\Z")


class WordMemo(dict):
    """Maps a word to the ids, as bytes, of that word with a space before it.

    ``encode`` gives the ids of any text.  ``parted`` tells for two neighbouring
    characters whether no token ever holds both, so that "word." can reuse "word".
    Long words aren't taken apart this way, as each mark takes a call of its own.
    When the memo is full, its words become the old generation, from which those
    still in use are taken over.
    """

    def __init__(self, encode: Callable[[str], np.ndarray], parted: Callable[[str], bool], size: int = MEMO_WORDS):
        super().__init__()
        self.encode, self.parted, self.size = encode, parted, size
        self.old: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.old.get(word)
        if ids is None:
            if 1 < len(word) <= MEMO_WORD_LENGTH and self.parted(word[-2:]):
                mark = word[-1]
                if mark not in self.marks:
                    self.marks[mark] = self.encode(mark).tobytes()
                ids = self[word[:-1]] + self.marks[mark]
            else:
                ids = self.encode(" " + word).tobytes()
        if len(word) <= MEMO_WORD_LENGTH:
            if len(self) >= self.size:
                self.old = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        """The ids of a whole text."""
        first, *words = text.split(" ") if _ODD_SPACE.search(text) is None else _WORD_START.split(text)
        ids = self.encode(first).tobytes() if first else b""
        return ids + b"".join(map(self.__getitem__, words))
