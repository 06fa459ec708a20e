"""Splitting of texts into the pieces that byte-level BPE merges separately, and a bounded memory of merged pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import regex

#: Split pattern of the byte-level vocabularies: contractions, then letters, digits or signs with one leading space,
#: then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

split_pieces = regex.compile(SPLIT_PATTERN).findall


class PieceMemory(dict):
    """What a merge function made of each distinct piece, so that repeated pieces are merged once per task.

    merge_all takes a list of new pieces and returns one value for each. The memory starts anew once it holds
    `limit` pieces, which bounds it on any text.
    """

    def __init__(self, merge_all: Callable[[list[str]], Iterable], limit: int = 400_000):
        super().__init__()
        self.merge_all, self.limit = merge_all, limit

    def learn(self, pieces: Iterable[str]) -> None:
        """Make sure that every one of these pieces is known."""
        distinct = set(pieces)
        if len(self) + len(distinct) > self.limit:
            self.clear()
        new = list(distinct.difference(self))
        if new:
            self.update(zip(new, self.merge_all(new), strict=True))
