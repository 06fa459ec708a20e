"""Toxicity scores: boosted trees over a few dense text features, calibrated by isotonic regression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagescope.llm.labelled import SAMPLE_ROWS, divided_sample, held_out
from wagescope.llm.stored import stored
from wagescope.llm.text_bytes import BYTES, LOWER, WHITE, Slice, mixed, slices

#: A lexicon term is a whole word or a word's beginning of so many bytes, which covers inflected forms.
STEM_BYTES = (5, 7, 9)
#: Terms in the lexicon at most, toxic documents that a term must occur in, and words around an address that count.
LEXICON_TERMS, LEAST_DOCUMENTS, NEAR_WORDS = 5_000, 4, 5
#: Second-person pronouns in the languages of the texts.
SECOND_PERSON = ["you", "your", "yours", "du", "dich", "dir", "dein", "deine", "tu", "te", "toi", "ton", "vous", "votre", "tú", "ti", "usted"]
FEATURES = [
    "lexicon_density", "lexicon_weight", "strongest_term", "second_term", "strong_terms", "addressed_terms", "addresses",
    "capitals", "punctuation", "obfuscation", "length",
]

#: Parts of the labelled sample, and how each eight documents of a label are dealt to them.
LEXICON, TREES, CALIBRATION = range(3)
DEAL = [LEXICON, TREES, CALIBRATION, LEXICON, TREES, LEXICON, TREES, LEXICON]

WORD = (BYTES >= 128) | np.array([chr(b).isalnum() for b in range(256)])
LETTER = (BYTES >= 128) | np.array([chr(b).isalpha() for b in range(256)])
CAPITAL = (BYTES >= 65) & (BYTES <= 90)


def word_terms(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """For each word of the slice its terms as hashes, one column per kind, and where each text's words begin."""
    data = LOWER[part.data]
    begin, end = part.runs(WORD[data])
    hashed = part.hasher(data)
    kinds = [hashed(begin, end)]
    kinds += [np.where(end - begin > size, mixed(hashed(begin, np.minimum(begin + size, end)) + np.uint64(size)), kinds[0]) for size in STEM_BYTES]
    return np.column_stack(kinds), part.per_text(begin)


def term_documents(sample: DataFrame) -> DataFrame:
    """term, toxic and documents: in how many toxic documents, and in how many of all, each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for part in slices(batch.column(0)):
                terms, bounds = word_terms(part)
                of_text = [np.unique(terms[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                toxic = np.repeat(labels[part.first : part.first + len(part)], list(map(len, of_text)))
                distinct, place = np.unique(np.concatenate(of_text), return_inverse=True)
                columns = [distinct.view(np.int64), np.bincount(place, toxic, len(distinct)), np.bincount(place, minlength=len(distinct))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["term", "toxic", "documents"])

    counted = sample.select("text", "label").mapInArrow(count, "term bigint, toxic double, documents bigint")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))


def learn_lexicon(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The terms most typical of toxic documents, as sorted hashes, and each one's log odds against the average."""
    toxic, total = sample.agg(F.sum("label"), F.count("*")).first()
    odds = (F.col("toxic") + 0.5) / (F.col("documents") - F.col("toxic") + 0.5)
    weight = F.log(odds * (total - toxic + 0.5) / (toxic + 0.5))
    found = term_documents(sample).where(F.col("toxic") >= LEAST_DOCUMENTS).select("term", weight.alias("weight")).where("weight > 1.5")
    rows = found.orderBy(F.desc("weight"), "term").limit(LEXICON_TERMS).collect()
    terms = np.array([row.term for row in rows], np.int64).view(np.uint64)
    order = np.argsort(terms)
    return terms[order], np.array([row.weight for row in rows])[order]


def features(part: Slice, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One row of FEATURES per text; zeros for a text without words."""
    kinds, bounds = word_terms(part)
    rows, counts = np.zeros((len(part), len(FEATURES))), np.diff(bounds)
    full = np.flatnonzero(counts)
    if not len(full):
        return rows
    weight = np.zeros(len(kinds))
    if len(terms):
        for kind in kinds.T:
            at = np.minimum(np.searchsorted(terms, kind), len(terms) - 1)
            weight = np.maximum(weight, np.where(terms[at] == kind, weights[at], 0))
    address = np.isin(kinds[:, 0], second_person())
    addressed = np.append(0, np.cumsum(address))
    place, text = np.arange(len(kinds)), np.repeat(np.arange(len(part)), counts)
    from_word = np.maximum(place - NEAR_WORDS, bounds[text])
    near = addressed[np.minimum(place + NEAR_WORDS + 1, bounds[text + 1])] > addressed[from_word]
    starts, n, size = bounds[:-1][full], counts[full], np.diff(part.offsets)[full]
    strongest = np.maximum.reduceat(weight, starts)
    below = np.where(weight == np.repeat(strongest, n), 0, weight)
    letters, capital = LETTER[part.data], CAPITAL[part.data]
    inside = np.zeros(len(letters), bool)  # a sign or digit between two letters
    inside[1:-1] = letters[:-2] & ~letters[1:-1] & ~WHITE[part.data[1:-1]] & letters[2:]
    share = [np.diff(np.append(0, np.cumsum(marks))[part.offsets])[full] / size for marks in (capital, ~WORD[part.data] & ~WHITE[part.data], inside)]
    marks = (weight > 0, weight, weight > 3, (weight > 0) & near, address)
    hits, summed, strong, addressed_hits, addresses = (np.add.reduceat(values.astype(float), starts) for values in marks)
    rows[full] = np.column_stack(
        [hits / n, summed / n, strongest, np.maximum.reduceat(below, starts), np.log1p(strong), addressed_hits / n, addresses / n, *share, np.log1p(n)]
    )
    return rows


def second_person() -> np.ndarray:
    """The pronouns, hashed as `word_terms` hashes whole words."""
    return np.concatenate([word_terms(part)[0][:, 0] for part in slices(pa.array(SECOND_PERSON))])


def with_features(docs: DataFrame, terms: np.ndarray, weights: np.ndarray, key: str) -> DataFrame:
    """The column `key` of `docs` and the features of its texts, as a vector."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                rows = features(part, terms, weights)
                ends = pa.array(np.arange(0, rows.size + 1, len(FEATURES), dtype=np.int32))
                listed = pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), listed], [key, "features"])

    found = docs.select(key, "text").mapInArrow(compute, f"{key} {docs.schema[key].dataType.simpleString()}, features array<double>")
    return found.withColumn("features", array_to_vector("features"))


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", accept: float = 0.5, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of `accept` on) of every document in `docs`.

    The score is the calibrated probability that the text has label 1. Only texts are scored; labels come from at most
    `rows` documents of `labels` (doc_id and the label column), never from held-out ones. Half of each label's documents
    yield the lexicon, three eighths the trees and one eighth the calibration, which weighs them by the labels' true
    shares. Null, empty and blank texts all get the score of a
    text without words; repeated rows are scored each; other columns are ignored; without labels of both kinds,
    every score is the share of label 1, or 0 if there are no labels.
    """
    sample = divided_sample(docs, labels, label, DEAL, rows)
    kinds, share = sample.agg(F.countDistinct("label"), F.avg("label")).first()
    if kinds < 2:
        share = share or 0.0
        scored = docs.select("doc_id", F.lit(share).alias("score"))
    else:
        terms, weights = learn_lexicon(sample.where(F.col("part") == LEXICON))
        known = stored(with_features(sample.where(F.col("part") != LEXICON).withColumn("known", F.struct("label", "part", "weight")), terms, weights, "known"))
        known = known.select("known.*", "features")
        trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=5).fit(known.where(F.col("part") == TREES))
        raw = vector_to_array("probability")[1]
        calibration = trees.transform(known.where(F.col("part") == CALIBRATION)).select("label", "weight", raw.alias("raw"))
        curve = IsotonicRegression(featuresCol="raw", predictionCol="score", weightCol="weight").fit(calibration)
        scored = curve.transform(trees.transform(with_features(docs, terms, weights, "doc_id")).select("doc_id", raw.alias("raw")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted"))
