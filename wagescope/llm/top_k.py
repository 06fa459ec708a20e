"""Exact nearest vectors by inner product, with the threshold algorithm over sorted per-dimension lists."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors whose sorted lists are searched together, queries that travel together, and first depth of a search.
VECTORS_IN_BLOCK, QUERIES_IN_BLOCK, FIRST_DEPTH = 4096, 2048, 32

BLOCK = "dims int, ids binary, vectors binary, lists binary"


def pack(with_lists: bool, size: int):
    """A task function that packs (vec_id, embedding) rows into blocks of at most `size` equally long vectors.

    Each component x becomes floor(256 x). `lists` holds, for each dimension, the block's rows in rising order.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(dims: int, held: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
            ids, rows = zip(*held, strict=True)
            vectors = np.array(rows, np.float64).reshape(len(ids), dims)
            lists = np.argsort(vectors, axis=0, kind="stable").astype(np.int32) if with_lists else np.empty(0, np.int32)
            columns = [[dims], [np.array(ids, np.int64).tobytes()], [vectors.tobytes()], [lists.tobytes()]]
            types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["dims", "ids", "vectors", "lists"])

        for batch in batches:
            embeddings = batch.column(1)
            named = batch.filter(pc.and_(batch.column(0).is_valid(), embeddings.is_valid()))
            lengths = pc.list_value_length(named.column(1)).to_numpy(zero_copy_only=False)
            for dims in np.unique(lengths).tolist():
                alike = named.filter(pa.array(lengths == dims))
                components = alike.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null is NaN
                vectors = np.floor(256 * components.reshape(alike.num_rows, dims))
                whole = np.isfinite(vectors).all(axis=1)
                ids = alike.column(0).to_numpy()[whole]
                held = waiting.setdefault(dims, [])
                held += zip(ids, vectors[whole], strict=True)
                while len(held) >= size:
                    yield block(dims, held[:size])
                    del held[:size]
        for dims, held in waiting.items():
            if held:
                yield block(dims, held)

    return pack_blocks


def whole(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whole-number components in a type that holds their inner products exactly."""
    largest = max(np.abs(vectors).max(initial=0), 1) * max(np.abs(other).max(initial=0), 1) * vectors.shape[1]
    return vectors if largest < 2**53 else np.frompyfunc(int, 1, 1)(vectors)


def search(query: np.ndarray, own_id: int, ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray, k: int):
    """The query's k best rows of one block, as (vec_id, score) by falling score, then rising vec_id.

    The sorted lists are read side by side from their best end for this query. No unread row can score above the sum
    of what the lists show at the present depth, so the search ends once that bound is below the kth best score.
    """
    rising, falling = np.flatnonzero(query < 0), np.flatnonzero(query > 0)
    read, scores, depth, size = np.zeros(len(ids), bool), np.zeros(len(ids), vectors.dtype), 0, len(ids)
    read_all = not len(rising) and not len(falling)
    deeper = FIRST_DEPTH
    while True:
        before = read.copy()
        if read_all or deeper >= size:
            read[:] = True
        else:
            read[lists[depth:deeper, rising]] = True
            read[lists[size - deeper : size - depth, falling]] = True
        new = np.flatnonzero(read & ~before)
        scores[new] = vectors[new] @ query if len(new) < size // 4 else (vectors @ query)[new]
        if read.all():
            break
        depth, deeper = deeper, deeper * 4
        known = np.flatnonzero(read & (ids != own_id))
        if len(known) >= k:
            shown = np.concatenate([vectors[lists[depth - 1, rising], rising], vectors[lists[size - depth, falling], falling]])
            bound = shown @ np.concatenate([query[rising], query[falling]])
            if np.partition(scores[known], len(known) - k)[len(known) - k] > bound:
                break
    known = np.flatnonzero(read & (ids != own_id))
    best = known[np.lexsort((ids[known], -scores[known]))[:k]]
    return ids[best], scores[best]


def best_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query row: query_id, rank (from 1), vec_id, score.

    `vectors` has vec_id and embedding; is_query is a condition on vec_id that marks the queries. Every row but the
    query's own is a candidate; ties go to the smaller vec_id; a query with fewer candidates gets them all. Components
    are scored as floor(256 x). Rows without vec_id, null vectors and vectors with null or non-finite components take
    no part; vectors only match vectors of their length; repeated rows are candidates each, but one query; different
    vectors under one vec_id are queries of their own, each with ranks from 1; other columns are ignored.

    Blocks of sorted lists meet blocks of queries, so a task holds one of each whatever the size of the table.
    """
    given = vectors.select("vec_id", "embedding")
    queries = given.where(is_query)
    n_vectors, n_queries = given.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    scored_as = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    queries = queries.where(finite).withColumn("scored_as", scored_as).dropDuplicates(["vec_id", "scored_as"]).drop("scored_as")
    asked = queries.repartition(-(-n_queries // QUERIES_IN_BLOCK) or 1).mapInArrow(pack(False, QUERIES_IN_BLOCK), BLOCK)
    asked = asked.select(F.col("dims").alias("query_dims"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    stored = given.mapInArrow(pack(True, VECTORS_IN_BLOCK), BLOCK).repartition(-(-n_vectors // VECTORS_IN_BLOCK) or 1)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dims, *packed, query_dims, query_ids, queries = (column[row].as_py() for column in batch.columns)
                if dims != query_dims:
                    continue
                ids, lists = np.frombuffer(packed[0], np.int64), np.frombuffer(packed[2], np.int32).reshape(-1, dims)
                rows = np.frombuffer(packed[1]).reshape(len(ids), dims)
                query_ids = np.frombuffer(query_ids, np.int64)
                asked = np.frombuffer(queries).reshape(len(query_ids), dims) + 0.0  # no negative zeros
                names = [blake2b(q.tobytes(), digest_size=16).digest() for q in asked]
                rows, asked = whole(rows, asked), whole(asked, rows)
                found = [search(q, own, ids, rows, lists, k) for own, q in zip(query_ids, asked, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(query_ids, [len(ids) for ids, _ in found])),
                        pa.array([name for name, (ids, _) in zip(names, found, strict=True) for _ in ids], pa.binary()),
                        pa.array(np.concatenate([ids for ids, _ in found])),
                        pa.array(np.concatenate([scores for _, scores in found]).astype(np.int64)),
                    ],
                    ["query_id", "query", "vec_id", "score"],
                )

    found = stored.crossJoin(asked).mapInArrow(search_blocks, "query_id bigint, query binary, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
