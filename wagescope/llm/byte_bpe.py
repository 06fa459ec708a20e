"""Byte-level BPE encoding and decoding of whole texts, with the merges run as DuckDB queries inside each task."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from wagescope.llm.pretokens import PieceMemory, split_pieces

#: Texts encoded together, pieces merged by one query, and bytes from which a piece counts as long. Pieces end wherever
#: no token of the vocabulary holds the two bytes around, so that only repetitive runs such as "aaaa" stay long.
TEXTS_AT_ONCE, PIECES_AT_ONCE, LONG_PIECE = 512, 50_000, 200

#: `symbols` holds each piece's tokens with their position and the token after them, -1 at the end. Each step finds
#: every piece's leftmost pair of lowest rank (`spot`), drops its left token and turns the right one into the joined
#: token, until no piece has a pair left. Token ids are ranks, below 65,536; positions are below 2^32.
MERGE_SQL = """
WITH RECURSIVE merged(step, piece, pos, token, next) AS (
    SELECT 0, piece, pos, token, next FROM symbols
    UNION ALL
    SELECT step + 1, piece,
           CASE WHEN pos > spot THEN pos - 1 ELSE pos END,
           CASE WHEN pos = spot + 1 THEN joined ELSE token END,
           CASE WHEN pos = spot - 1 THEN joined ELSE next END
    FROM (
        SELECT m.*, best // 4294967296 AS joined, best % 4294967296 AS spot
        FROM merged m
        JOIN (
            SELECT piece, min(joined * 4294967296 + pos) AS best
            FROM merged JOIN merges ON merges.pair = merged.token * 65536 + merged.next
            GROUP BY piece
        ) USING (piece)
    )
    WHERE pos <> spot
)
SELECT piece + pos AS place, token FROM merged
JOIN (SELECT piece, max(step) AS step FROM merged GROUP BY piece) USING (piece, step)
"""

#: The same for long pieces, such as runs of one letter: a step joins every occurrence of the lowest pair (every second
#: one where they overlap), unless the joined token is unsettled, when a join could open a pair of lower rank.
LONG_MERGE_SQL = """
WITH RECURSIVE merged(step, piece, pos, token, next) AS (
    SELECT 0, piece, pos, token, next FROM symbols
    UNION ALL
    SELECT step, piece, row_number() OVER w - 1, token, coalesce(lead(token) OVER w, -1)
    FROM (
        SELECT step + 1 AS step, piece, pos, coalesce(lag(joins) OVER w, token) AS token, joins
        FROM (
            SELECT *, CASE WHEN joined = lowest
                            AND (pos = spot OR joined NOT IN (FROM unsettled))
                            AND (pos - max(CASE WHEN joined = lowest AND before IS DISTINCT FROM lowest THEN pos END)
                                       OVER w) % 2 = 0
                           THEN joined END AS joins
            FROM (
                SELECT *, lag(joined) OVER w AS before,
                       min(joined) OVER (PARTITION BY piece) AS lowest,
                       min(joined * 4294967296 + pos) OVER (PARTITION BY piece) % 4294967296 AS spot
                FROM merged LEFT JOIN merges ON merges.pair = merged.token * 65536 + merged.next
                WINDOW w AS (PARTITION BY piece ORDER BY pos)
            )
            WHERE lowest IS NOT NULL
            WINDOW w AS (PARTITION BY piece ORDER BY pos)
        )
        WINDOW w AS (PARTITION BY piece ORDER BY pos)
    )
    WHERE joins IS NULL
    WINDOW w AS (PARTITION BY piece ORDER BY pos)
)
SELECT piece + pos AS place, token FROM merged
JOIN (SELECT piece, max(step) AS step FROM merged GROUP BY piece) USING (piece, step)
"""

#: Spellings hold one character per byte, so that joined spellings read back as bytes.
DECODE_SQL = """
SELECT text, string_agg(spelling, '' ORDER BY pos) AS spelled
FROM tokens JOIN vocabulary USING (token)
GROUP BY text
"""


class ByteBpe:
    """One task's encoder and decoder for a rank file (`base64-token rank` lines)."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        pairs, joined, unsettled = [], [], set()
        self.meet = np.zeros((256, 256), bool)
        for token, rank in ranks.items():
            self.meet[list(token[:-1]), list(token[1:])] = True
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left * 65536 + right)
                    joined.append(rank)
                    unsettled.update(part for part in (left, right) if part > rank)
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.query = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        tables = {
            "merges": {"pair": pa.array(pairs, pa.int64()), "joined": pa.array(joined, pa.int64())},
            "unsettled": {"joined": pa.array(sorted(unsettled), pa.int64())},
            "vocabulary": {
                "token": pa.array(ranks.values(), pa.int64()),
                "spelling": pa.array([token.decode("latin-1") for token in ranks]),
            },
        }
        for name, columns in tables.items():
            self.query.register("given", pa.table(columns))
            self.query.execute(f"CREATE TABLE {name} AS FROM given")
        self.memory = PieceMemory(self.merge)

    def merge(self, pieces: list[str]) -> list[bytes]:
        """Token ids of each piece, as little-endian unsigned 32-bit integers."""
        encoded = [piece.encode() for piece in pieces]
        text, ends = np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([len(piece) for piece in encoded])
        begins = np.union1d(np.append(0, ends[:-1]), np.flatnonzero(~self.meet[text[:-1], text[1:]]) + 1)
        lengths = np.diff(begins, append=len(text))
        short, long = np.flatnonzero(lengths < LONG_PIECE), np.flatnonzero(lengths >= LONG_PIECE)
        blocks = [(MERGE_SQL, short[i : i + PIECES_AT_ONCE]) for i in range(0, len(short), PIECES_AT_ONCE)]
        merged = np.full(len(text), -1)
        for sql, block in blocks + [(LONG_MERGE_SQL, long[i : i + 1]) for i in range(len(long))]:
            size = lengths[block]
            piece, last = np.repeat(begins[block], size), np.cumsum(size) - 1
            pos = np.arange(len(piece)) - np.repeat(last + 1 - size, size)
            tokens = self.byte_tokens[text[piece + pos]]
            following = np.append(tokens[1:], -1)
            following[last] = -1
            self.query.register("symbols", pa.table({"piece": piece, "pos": pos, "token": tokens, "next": following}))
            found = self.query.execute(sql).fetchnumpy()
            merged[found["place"]] = found["token"]
        kept = merged >= 0
        ids, cuts = merged[kept].astype("<u4").tobytes(), (np.cumsum(kept)[ends - 1] * 4).tolist()
        return [ids[start:end] for start, end in zip([0, *cuts[:-1]], cuts, strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        split = [split_pieces(text) for text in texts]
        self.memory.learn(chain.from_iterable(split))
        return [b"".join(map(self.memory.__getitem__, pieces)) for pieces in split]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each text's token ids spell."""
        lengths = np.array([len(ids) // 4 for ids in encoded], np.int64)
        tokens = {
            "text": np.repeat(np.arange(len(encoded)), lengths),
            "pos": np.arange(lengths.sum()),
            "token": np.frombuffer(b"".join(encoded), "<u4").astype(np.int64),
        }
        self.query.register("tokens", pa.table(tokens))
        spelled = dict(self.query.execute(DECODE_SQL).fetchall())
        return [spelled.get(i, "").encode("latin-1") for i in range(len(encoded))]


def encode_and_decode(spark: SparkSession, docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, token_ids, decoded text and the SHA-256 digests of both for every text in `docs`.

    rank_file is the path of a byte-level BPE rank file, which the session sends to the executors. The ids equal
    those of ordinary encoding with the same ranks: strings of special tokens are ordinary text. ids_sha256 is the
    digest of the ids as little-endian unsigned 32-bit integers, decoded_sha256 that of the decoded bytes. A null or
    empty text has no tokens and decodes to the empty text; an empty table gives no rows; repeated rows are encoded
    each; columns other than doc_id and text are ignored. Long texts take time in proportion to their length, but for
    unbroken runs of thousands of letters drawn from very few, such as gene sequences, which take longer.
    """
    spark.sparkContext.addFile(rank_file)
    name = rank_file.rstrip("/").rsplit("/", 1)[-1]
    schema = "doc_id bigint, token_ids array<int>, decoded string, n_tokens bigint, ids_sha256 string, decoded_sha256 string"

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(SparkFiles.get(name))
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                encoded = bpe.encode([text or "" for text in part.column(1).to_pylist()])
                decoded = bpe.decode(encoded)
                ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32)
                ids = np.frombuffer(b"".join(encoded), "<i4")
                columns = [
                    part.column(0),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                    pa.array(decoded, pa.binary()).cast(pa.string()),
                    pa.array(np.diff(ends).astype(np.int64)),
                    pa.array([hashlib.sha256(ids).hexdigest() for ids in encoded]),
                    pa.array([hashlib.sha256(text).hexdigest() for text in decoded]),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(code, schema)
