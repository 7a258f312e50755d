"""Texts cut where byte-level tokenizers always cut, so that equal parts are encoded once.

A byte-level split pattern starts a new piece at a space between two other
characters that are not white space. Cutting there never changes the tokens.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable

#: Characters that stand for the fixed cost of an entry
ENTRY = 20
_RUN = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S) (?=\S)")


def chunks(text: str) -> list[str]:
    """The parts of a text; each part but the first has lost one leading space."""
    return _CUT.split(text) if _RUN.search(text) or text[:1] == " " or text[-1:] == " " else text.split(" ")


def word_before_marks(chunk: str) -> str:
    """The word of a chunk that is one word of Latin letters and ASCII marks after it; else an empty string."""
    word = chunk.rstrip(string.punctuation)
    return word if word.isalpha() and (word.isascii() or max(word) < "\u0180") else ""


class Memo(dict):
    """Results by chunk, of ``limit`` characters together at most.

    When half of that is full, a new half begins; chunks that return are taken over from
    the old half, which is dropped when the new one is full. A chunk longer than
    ``longest`` hardly returns and is not kept.
    """

    def __init__(self, make: Callable, limit: int = 4_000_000, longest: int = 64):
        super().__init__()
        self.make, self.limit, self.longest, self.held = make, limit, longest, 0
        self.old: dict = {}

    def __missing__(self, chunk: str):
        result = self.old.get(chunk)
        if result is None:
            result = self.make(chunk)
        if len(chunk) <= self.longest:
            if 2 * self.held >= self.limit:
                self.old = self.copy()
                self.clear()
                self.held = 0
            self[chunk] = result
            self.held += len(chunk) + ENTRY
        return result
