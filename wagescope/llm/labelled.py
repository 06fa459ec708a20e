"""Bounded samples of labelled documents, apart from those held out for measuring a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagescope.llm.stored import stored

#: Labelled documents that a classifier is fitted on, at most.
SAMPLE_ROWS = 20_000


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is never learned from: about one in five, by the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def known_labels(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of the documents in `docs` that have a label and are not held out."""
    known = labels.select("doc_id", F.col(label).cast("double").alias("label"))
    known = known.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return known.join(docs.select("doc_id"), "doc_id", "left_semi")


def in_hash_order(known: DataFrame, rows: int) -> DataFrame:
    return known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, text, label) of at most `rows` documents that have a label and are not held out, in hash order."""
    chosen = in_hash_order(known_labels(docs, labels, label), rows)
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def divided_sample(docs: DataFrame, labels: DataFrame, label: str, deal: list[int], rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, text, label, part, weight) of at most `rows` labelled documents, with every label in every part.

    Rare labels are taken first, up to an equal share of the rows, and `weight` is the number of documents that each one
    stands for. Documents of a label go to the parts in the order of `deal`, again and again; where they are fewer than
    the parts, each goes to all.
    """
    known = stored(known_labels(docs, labels, label))
    counts = sorted(known.groupBy("label").count().collect(), key=lambda row: (row["count"], row.label))
    chosen, room = [], rows
    for i, (kind, count) in enumerate(counts):
        found = in_hash_order(known.where(F.col("label") == kind), max(1, room // (len(counts) - i))).collect()
        room -= len(found)
        for place, row in enumerate(found):
            parts = [deal[place % len(deal)]] if len(found) >= len(set(deal)) else sorted(set(deal))
            chosen += [(row.doc_id, kind, part, count / len(found)) for part in parts]
    schema = f"doc_id {known.schema['doc_id'].dataType.simpleString()}, label double, part int, weight double"
    return stored(docs.select("doc_id", "text").join(F.broadcast(docs.sparkSession.createDataFrame(chosen, schema)), "doc_id"))
