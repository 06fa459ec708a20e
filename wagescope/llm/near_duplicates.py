"""Near-duplicate documents: min-max hashing finds candidates, whole shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagescope.llm.components import components
from wagescope.llm.stored import stored
from wagescope.llm.text_bytes import LOWER, WHITE, Slice, mixed, slices

#: Permutations per signature. Each gives two values, the smallest and the largest shingle under it.
PERMUTATIONS = 64
#: A pair of the wanted similarity shares no band with at most this probability.
MISSED = 1e-6

#: Documents of a bucket that are compared together, and shingles per matrix product.
BLOCK, SHINGLES_AT_ONCE = 256, 4096

MULTIPLIERS = mixed(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
OFFSETS = mixed(np.arange(1001, PERMUTATIONS + 1001, dtype=np.uint64))


def rows_per_band(similarity: float) -> int:
    """The longest bands that still find pairs of this similarity."""
    values = 2 * PERMUTATIONS
    fitting = [r for r in range(1, 17) if (1 - similarity**r) ** (values // r) <= MISSED]
    return max(fitting, default=1)


def shingle_sets(texts: Slice, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes."""
    data = LOWER[texts.data]
    begin, end = texts.runs(~WHITE[data])
    words = texts.hasher(data)(begin, end)
    chained = words
    for following in range(1, size):
        chained = mixed(chained[: len(words) - following] + np.uint64(following)) ^ words[following:]
    shingles, bounds, sets = mixed(chained), texts.per_text(begin), []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if last - first >= size:
            sets.append(np.unique(shingles[first : last - size + 1]))
        elif last > first:  # fewer words than a shingle has: the whole sequence
            whole = np.uint64(last - first)
            for word in words[first:last]:
                whole = mixed(np.array([whole ^ word]))[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row per set that is not empty: smallest and largest value under each permutation, in turn."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    found = np.empty((len(sets), 2 * PERMUTATIONS), np.uint64)
    for p in range(PERMUTATIONS):
        permuted = values * MULTIPLIERS[p] + OFFSETS[p]
        found[:, 2 * p] = np.minimum.reduceat(permuted, starts)
        found[:, 2 * p + 1] = np.maximum.reduceat(permuted, starts)
    return found


def sketches(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets; null for empty ones), signature (a byte per value), bands."""
    rows = rows_per_band(similarity)
    n_bands = 2 * PERMUTATIONS // rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = shingle_sets(part, size)
                full = [i for i, found in enumerate(sets) if len(found)]
                set_ids, signed, bands = ([None] * len(sets) for _ in range(3))
                if full:
                    values = mixed(signatures([sets[i] for i in full]))
                    keys = np.zeros((len(full), n_bands), np.uint64) + np.arange(n_bands, dtype=np.uint64)
                    for row in range(rows):
                        keys = mixed(keys) ^ values[:, row : n_bands * rows : rows]
                    short = values.astype(np.uint8)
                    for at, i in enumerate(full):
                        spread = mixed(sets[i] ^ np.uint64(len(sets[i])))
                        set_ids[i] = np.array([spread.sum(), mixed(spread).sum()]).tobytes()
                        signed[i], bands[i] = short[at].tobytes(), keys[at].view(np.int64)
                columns = [
                    batch.column(0).slice(part.first, len(part)),
                    pa.array(list(map(len, sets)), pa.int64()),
                    pa.array(set_ids, pa.binary()),
                    pa.array(signed, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "signature", "bands"])

    schema = "doc_id bigint, n_shingles bigint, set_id binary, signature binary, bands array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def whole_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id and its sorted shingles as bytes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = pa.array([found.tobytes() for found in shingle_sets(part, size)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), sets], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id bigint, shingles binary")


def similar_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """The rows (node, low, shingles of both) whose sets share `percent` of their union or more."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                at = np.minimum(np.searchsorted(b, a), len(b) - 1)
                shared = int((b[at] == a).sum())
                kept.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    return pairs.mapInArrow(confirm, "node bigint, low bigint")


def linked_sets(docs: DataFrame, distinct: DataFrame, size: int, percent: int) -> DataFrame:
    """node and the smallest node `low` of its component, over documents with different sets (`distinct`).

    Documents that share a band lie in one bucket. First each is compared with the one before it in every bucket, by
    doc_id, which joins most groups of copies at about one comparison for each copy. Buckets that still hold several
    components are then compared in full, block by block inside tasks, so that no link is lost and no pairs are listed.
    """
    keyed = distinct.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = keyed.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1")
    before = F.lag("doc_id").over(Window.partitionBy("band", "key").orderBy("doc_id"))
    members = stored(keyed.join(shared, ["band", "key"]).withColumn("before", before))
    wanted = members.select("doc_id").distinct()
    sets = stored(whole_sets(docs.join(wanted, "doc_id", "left_semi"), size).dropDuplicates(["doc_id"]))
    pairs = members.where("before IS NOT NULL").select(F.col("doc_id").alias("node"), F.col("before").alias("low")).distinct()
    signed = distinct.select("doc_id", "signature")
    for end in ("node", "low"):
        pairs = pairs.join(signed.select(F.col("doc_id").alias(end), F.col("signature").alias(f"{end}_signature")), end)
    least_alike = int(2 * PERMUTATIONS * percent / 100 - 6.5 * (2 * PERMUTATIONS * percent * (100 - percent)) ** 0.5 / 100)
    pairs = stored(alike(pairs, least_alike))
    for end in ("node", "low"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(end), F.col("shingles").alias(f"{end}_shingles")), end)
    links = stored(similar_pairs(pairs.select("node", "low", "node_shingles", "low_shingles"), percent))
    more = stored(links_in_open_buckets(members, components(links), sets, percent))
    return components(links.unionByName(more))


def links_in_open_buckets(members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (node, low) that join the components inside each bucket of three or more members, as far as they do."""
    rooted = members.where("members > 2").join(roots, members.doc_id == roots.node, "left")
    rooted = rooted.select("band", "key", "doc_id", F.coalesce("low", "doc_id").alias("root"))
    named = F.sum(F.xxhash64("doc_id") % 1_000_000_007), F.sum(F.xxhash64("doc_id", F.lit(1)) % 1_000_000_007)
    buckets = rooted.groupBy("band", "key").agg(
        F.count("*").alias("members"), *(name.alias(f"name_{i}") for i, name in enumerate(named)), F.min("root").alias("least"), F.max("root").alias("most")
    )
    buckets = buckets.where("least < most").dropDuplicates(["members", "name_0", "name_1"])  # one of those with equal members
    buckets = buckets.select("band", "key", F.ceil(F.col("members") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id", F.lit(2)), "blocks").alias("block")
    dealt = rooted.join(buckets, ["band", "key"]).select("band", "key", block, "doc_id", "root").join(sets, "doc_id")
    blocks = stored(dealt.groupBy("band", "key", "block").agg(F.collect_list(F.struct("doc_id", "root", "shingles")).alias("docs")))
    others = blocks.select("band", "key", F.col("block").alias("other_block"), F.col("docs").alias("other_docs"))
    met = blocks.join(others, ["band", "key"]).where("block <= other_block").select("docs", "other_docs")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                nodes, lows = links_between(*(read_block(column[row].values) for column in batch.columns), percent)
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(lows, pa.int64())], ["node", "low"])

    return met.mapInArrow(link, "node bigint, low bigint")


def read_block(docs: pa.StructArray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Ids, roots and shingles of a block's documents."""
    ids, roots, shingles = docs.flatten()
    return ids.to_numpy(), roots.to_numpy(), [np.frombuffer(s.as_buffer(), np.uint64) for s in shingles]


def links_between(one: tuple, other: tuple, percent: int) -> tuple[list[int], list[int]]:
    """One link for each two components that any similar pair between two blocks joins.

    The sizes of all intersections come from products of 0/1 matrices over the shingles that both blocks hold.
    """
    (ids, roots, sets), (other_ids, other_roots, other_sets) = one, other
    both = np.intersect1d(np.concatenate(sets), np.concatenate(other_sets))
    places = [[np.searchsorted(both, s[np.isin(s, both, assume_unique=True)]) for s in block] for block in (sets, other_sets)]
    shared = np.zeros((len(sets), len(other_sets)))
    for start in range(0, len(both), SHINGLES_AT_ONCE):
        held = [np.zeros((len(block), SHINGLES_AT_ONCE), np.float32) for block in places]
        for matrix, block in zip(held, places, strict=True):
            for row, place in enumerate(block):
                first, last = np.searchsorted(place, [start, start + SHINGLES_AT_ONCE])
                matrix[row, place[first:last] - start] = 1
        shared += held[0] @ held[1].T
    sizes, other_sizes = np.array([len(s) for s in sets]), np.array([len(s) for s in other_sets])
    similar = 100 * shared >= percent * (sizes[:, None] + other_sizes - shared)
    a, b = np.nonzero(similar & (roots[:, None] != other_roots))
    _, firsts = np.unique(np.column_stack([roots[a], other_roots[b]]), axis=0, return_index=True)
    ends = np.sort(np.column_stack([ids[a[firsts]], other_ids[b[firsts]]]), axis=1)
    return ends[:, 1].tolist(), ends[:, 0].tolist()


def alike(pairs: DataFrame, least: int) -> DataFrame:
    """The pairs (node, low) whose signatures agree in at least so many values."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (
                np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(-1, 2 * PERMUTATIONS)
                for name in ("node_signature", "low_signature")
            )
            yield batch.select(["node", "low"]).filter(pa.array((one == other).sum(axis=1) >= least))

    return pairs.mapInArrow(compare, "node bigint, low bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document of `docs` (doc_id, text).

    A document's set holds its distinct runs of `shingle_words` words, with A-Z in lower case, or its whole word
    sequence if that is shorter. Documents are linked when their sets share `percent` percent of their union or more;
    component_id is the smallest doc_id that links reach, and the document with that id is kept. Null, empty and blank
    texts have no shingles and are linked with nothing. Rows with equal texts are linked; repeated rows of one doc_id
    appear each. Other columns are ignored; an empty table gives an empty result.
    """
    sketched = stored(sketches(docs, shingle_words, percent / 100))
    classes = sketched.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    classes = stored(classes)
    firsts = classes.select(F.col("first_id").alias("doc_id"))
    distinct = sketched.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    roots = linked_sets(docs, distinct, shingle_words, percent).select(F.col("node").alias("first_id"), "low")
    classes = classes.join(roots, "first_id", "left").select("set_id", F.coalesce("low", "first_id").alias("low"))
    component = F.coalesce("low", "doc_id")
    return (
        sketched.select("doc_id", "n_shingles", "set_id")
        .join(classes, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
    )
