"""Token counts of whole texts under a byte-level BPE vocabulary, by merging arrays of pieces in step."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from wagescope.llm.pretokens import PieceMemory, split_pieces

#: Texts whose pieces are split and merged together.
TEXTS_AT_ONCE = 256


class RankedMerges:
    """The merge table of a `tokenizers` file, and the counting of symbols that survive it.

    Pieces are merged together: all their symbols lie in one ragged array, and in every step each piece joins all
    occurrences of its own lowest-ranked pair, from the left. A pair's rank is above the ranks of the merges that
    made its parts, so joining the occurrences of one pair at once gives the same symbols as one at a time.
    """

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocabulary, merges = model["model"]["vocab"], model["model"]["merges"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        left = np.array([vocabulary[a] for a, _ in pairs], np.int64)
        right = np.array([vocabulary[b] for _, b in pairs], np.int64)
        self.size = max(vocabulary.values()) + 1
        keys = left * self.size + right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.joined = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.byte_ids = np.array([vocabulary[c] for c in byte_characters()], np.int64)
        special = sorted((t["content"] for t in model["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; one more than the last rank where the pair never merges."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], len(self.keys))

    def count(self, pieces: list[str]) -> list[int]:
        """Number of tokens of each piece."""
        encoded = [p.encode() for p in pieces]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        symbols = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        counts = lengths.copy()
        none = len(self.keys)
        follows = owner[1:] == owner[:-1]
        ranks = np.full(len(symbols), none)
        ranks[:-1][follows] = self.ranks(symbols[:-1][follows], symbols[1:][follows])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(owner)])
            lowest = np.minimum.reduceat(ranks, starts)
            busy = np.repeat(lowest < none, sizes)
            if not busy.all():  # pieces without a pair left are finished
                symbols, owner, ranks = symbols[busy], owner[busy], ranks[busy]
                sizes, lowest = sizes[lowest < none], lowest[lowest < none]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            if len(at) > 1:  # of overlapping occurrences, as in a run of one letter, every second one
                run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) > 1], np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.joined[ranks[at]]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            np.subtract.at(counts, owner[at], 1)
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            changed[np.maximum(at - 1, 0)] = True
            previous = at[at >= 2] - 2  # the symbol before, if the one in between was just joined to it
            changed[previous] = True
            symbols, owner, ranks, changed = symbols[stays], owner[stays], ranks[stays], changed[stays]
            anew = np.flatnonzero(changed)
            inner = anew[anew + 1 < len(owner)]
            inner = inner[owner[inner] == owner[inner + 1]]
            ranks[anew] = none
            ranks[inner] = self.ranks(symbols[inner], symbols[inner + 1])
        return counts.tolist()

    def pieces(self, text: str) -> tuple[list[str], int]:
        """The pieces of a text, and how many special tokens it spells out; those count as one token each."""
        if self.special is None or not self.special.search(text):
            return split_pieces(text), 0
        parts = self.special.split(text)
        return list(chain.from_iterable(map(split_pieces, parts))), len(parts) - 1


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from code point 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


@cache
def merges_in_task(name: str) -> RankedMerges:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return RankedMerges(file.read())


def token_counts(spark: SparkSession, docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens) of every text in `docs`.

    tokenizer is the path of a `tokenizers` JSON file with a byte-level BPE model, which the session sends to the
    executors. Counts equal that library's for the whole text, without added begin or end tokens; strings of special
    tokens inside a text count as those tokens. A null or empty text has no bytes and no tokens; repeated rows are
    counted each; columns other than doc_id and text are ignored.
    """
    spark.sparkContext.addFile(tokenizer)
    name = tokenizer.rstrip("/").rsplit("/", 1)[-1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = merges_in_task(name)
        memory = PieceMemory(merges.count)
        for batch in batches:
            n_bytes, n_tokens = [], []
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = [t or "" for t in batch.column(1).slice(start, TEXTS_AT_ONCE).to_pylist()]
                split = [merges.pieces(t) for t in texts]
                memory.learn(chain.from_iterable(pieces for pieces, _ in split))
                n_tokens += [sum(map(memory.__getitem__, pieces)) + special for pieces, special in split]
                n_bytes += [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    counted = docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", counted.n_tokens > limit)
