"""Cutting text where a byte-level BPE tokenizer can never merge across.

Byte-level BPE attaches a space to the word after it, so a text whose spaces
stand alone can be tokenized word by word and the results joined. Words repeat,
which makes remembering each word's result much cheaper than tokenizing whole
texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable

ADJACENT_SPACE = re.compile(r"\s\s")


def split_words(text: str) -> tuple[str, list[str]]:
    """The start of ``text`` and the words after it, each of which followed one space.

    The start, and every word with its space put back, tokenize independently.
    Where white space stands side by side the tokenizer looks across it, so such
    a run stays inside the part it was found in.
    """
    if ADJACENT_SPACE.search(text):
        start, *rest = re.split(r"(?<=\S) (?=\S)", text)
    else:
        start, *rest = text.split(" ")
    return start, rest


class Remembered(dict):
    """A function's results by argument, forgotten when too many are held.

    Arguments longer than ``longest`` characters are worked out each time.
    """

    def __init__(self, function: Callable, limit: int = 1_500_000, longest: int = 100):
        super().__init__()
        self.function, self.limit, self.longest = function, limit, longest

    def __missing__(self, key: str):
        value = self.function(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value
