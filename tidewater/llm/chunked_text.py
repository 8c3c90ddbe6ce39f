"""Encode texts by their distinct pieces.

A byte-level tokenizer never joins bytes across the white space that starts a word, nor across the end of a word's
letters. So a text can be cut there, and each distinct piece encoded once per Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_MARKS = r"!-/:-@\[-`{-~"
_PIECES = re.compile(
    rf"[ \n]?[{_LETTERS}]++(?=[{_MARKS}]*+(?:[ \n]|\Z))"  # a word, if only punctuation follows before a space or line break
    rf"|[{_MARKS}]++(?=[ \n]|\Z)"  # that punctuation
    rf"|\n+(?=\n[{_LETTERS}])"  # empty lines before a word
    r"|.[^ ]*(?: (?!\S)[^ ]*)*",  # anything else up to the next word
    re.DOTALL,
)
BLOCK_CHARACTERS = 1_000_000
"""Texts are encoded together up to this size, or one by one if they are longer."""


def pieces(text: str) -> list[str]:
    """``text`` in pieces that encode alone as they do in it; joined, they are the text."""
    return _PIECES.findall(text)


class PieceEncoder:
    """Token ids of texts as packed bytes, remembering the ids of up to ``limit`` pieces."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = 600_000):
        self._encode = encode
        self._limit = limit
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        block, size = [], 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size > BLOCK_CHARACTERS:
                yield from self._encoded(block)
                block, size = [], 0
        yield from self._encoded(block)

    def _encoded(self, texts: list[str]) -> Iterator[bytes]:
        cut = [pieces(text) for text in texts]
        if len(self._known) > self._limit:
            self._known.clear()
        known = self._known
        new = list(set().union(*cut).difference(known))
        known.update(zip(new, self._encode(new)))
        return (b"".join(map(known.__getitem__, parts)) for parts in cut)
