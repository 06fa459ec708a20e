"""Packing of tokenized documents into training sequences of equal length and similar attention cost."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from wagescope.llm.pretokens import SPLIT_PATTERN
from wagescope.llm.token_counts import byte_characters

#: Token that ends every document.
END = 0
#: Documents are packed together until they have so many tokens, which bounds a task's memory but for single longer ones.
TOKENS_AT_ONCE = 1 << 20

SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary"


class Encoder:
    """Token ids of texts as the `tokenizers` library gives them for a byte-level BPE file.

    A faster library does the work. Its patterns give up on about a million blanks in a row; such texts go to `tokenizers`.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {token["content"]: token["id"] for token in model["added_tokens"]}
        bytes_of = {character: byte for byte, character in enumerate(byte_characters())}
        ranks = {bytes(map(bytes_of.__getitem__, token)): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.path = path
        self.fast = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids, np.uint32)


@cache
def encoder_in_task(name: str) -> Encoder:
    return Encoder(SparkFiles.get(name))


class Piece:
    """Consecutive tokens of one document, from its token number `start` on."""

    __slots__ = ("doc", "doc_tokens", "start", "tokens")

    def __init__(self, doc: int | None, doc_tokens: int, start: int, tokens: np.ndarray):
        self.doc, self.doc_tokens, self.start, self.tokens = doc, doc_tokens, start, tokens

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first `length` tokens, and the rest."""
        head, tail = self.tokens[:length], self.tokens[length:]
        return Piece(self.doc, self.doc_tokens, self.start, head), Piece(self.doc, self.doc_tokens, self.start + length, tail)


class Packer:
    """Sequences of one task, and the pieces that wait for a place.

    Documents attend to themselves only, so a piece of n tokens costs n for the layers that see single tokens and
    n * n / (6 * width) for attention, in a model of that width.
    """

    def __init__(self, capacity: int, width: int, first_id: int):
        self.capacity, self.width, self.next_id = capacity, width, first_id
        self.waiting: list[Piece] = []

    def add(self, documents: list[Piece]) -> Iterator[tuple[Piece, int, int]]:
        """Pack all full sequences that these documents and the waiting pieces make."""
        for piece in documents:
            while len(piece.tokens) >= self.capacity:
                head, piece = piece.cut(self.capacity)
                yield head, self.next_id, 0
                self.next_id += 1
            if len(piece.tokens):
                self.waiting.append(piece)
        waiting = sum(len(piece.tokens) for piece in self.waiting)
        yield from self.fill([self.capacity] * (waiting // self.capacity))

    def finish(self) -> Iterator[tuple[Piece, int, int]]:
        """Pack what is left into sequences whose lengths are different powers of two, which need no padding."""
        waiting = sum(len(piece.tokens) for piece in self.waiting)
        yield from self.fill([1 << bit for bit in range(waiting.bit_length()) if waiting >> bit & 1])

    def fill(self, sizes: list[int]) -> Iterator[tuple[Piece, int, int]]:
        """Fill new sequences of these sizes; yields pieces with their sequence and offset, in order of falling cost.

        Each piece goes to the sequence of lowest cost that has room for it. One that fits nowhere is cut.
        """
        room, spent = np.array(sizes, np.int64), np.zeros(len(sizes))
        free = sum(sizes)
        pieces = sorted(self.waiting, key=lambda piece: len(piece.tokens), reverse=True)
        self.waiting = []
        for piece in pieces:
            while free and len(piece.tokens):
                fits = room >= len(piece.tokens)
                at = int(np.where(fits if fits.any() else room > 0, spent, np.inf).argmin())
                head, piece = piece.cut(int(room[at]))
                n = len(head.tokens)
                yield head, self.next_id + at, sizes[at] - int(room[at])
                room[at] -= n
                spent[at] += n + n * n / (6 * self.width)
                free -= n
            if len(piece.tokens):
                self.waiting.append(piece)
        self.next_id += len(sizes)


def as_batch(placed: Iterator[tuple[Piece, int, int]]) -> pa.RecordBatch:
    placed = list(placed)
    numbers = [(p.doc, p.start, len(p.tokens), p.doc_tokens, sequence, offset) for p, sequence, offset in placed]
    columns = [pa.array(column, pa.int64()) for column in zip(*numbers)] if placed else [pa.array([], pa.int64())] * 6
    tokens = pa.array([p.tokens.tobytes() for p, _, _ in placed], pa.binary())
    return pa.RecordBatch.from_arrays([*columns, tokens], [field.split()[0] for field in SCHEMA.split(", ")])


def pack_texts(batches: Iterator[pa.RecordBatch], encode: Callable[[str], np.ndarray], packer: Packer) -> Iterator[pa.RecordBatch]:
    """Rows of SCHEMA for batches of doc_id and text."""
    documents, tokens = [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.append(encode(text.as_py() or ""), np.uint32(END)).astype("<u4")
            documents.append(Piece(doc, len(ids), 0, ids))
            tokens += len(ids)
            if tokens >= TOKENS_AT_ONCE:
                yield as_batch(packer.add(documents))
                documents, tokens = [], 0
    yield as_batch(packer.add(documents))
    yield as_batch(packer.finish())


def packed(spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = 1024, width: int = 1024) -> DataFrame:
    """The texts of `docs` (doc_id, text) as pieces of token sequences, one row per piece.

    Every document is encoded, ended by token 0 and laid into sequences of `capacity` tokens. sequence_id and offset
    tell where a piece lies; start, length and doc_tokens which of its document's tokens it has; `tokens` holds them as
    little-endian unsigned 32-bit integers. Each task packs the documents it reads, with no shuffle, and all its
    sequences are full but for at most one of each smaller power of two at the end.

    tokenizer is the path of a `tokenizers` JSON file with a byte-level BPE model, which the session sends to the
    executors. Null and empty texts are a single end token. Documents longer than a sequence are cut. Rows that share a
    doc_id, or have none, are packed each; other columns are ignored; an empty table has no sequences.
    """
    spark.sparkContext.addFile(tokenizer)
    name = tokenizer.rstrip("/").rsplit("/", 1)[-1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, width, TaskContext.get().partitionId() << 33)
        return pack_texts(batches, encoder_in_task(name), packer)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)
