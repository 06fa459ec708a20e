"""Text quality scores: random-indexing word vectors pooled per document, then a small neural network."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wagescope.llm.labelled import SAMPLE_ROWS, held_out, labelled_sample
from wagescope.llm.text_bytes import BYTES, WHITE, Slice, slices

#: Hash buckets that words share, length of their vectors, entries that are not zero in an index vector, and words on
#: either side that count as a word's context.
BUCKETS, DIMENSIONS, ENTRIES, CONTEXT = 8192, 64, 6, 2
#: Words whose vectors are added up at once.
WORDS_AT_ONCE = 20_000
#: Hidden units, passes over the sample, and rows per step.
HIDDEN, EPOCHS, STEP_ROWS = 32, 40, 128
#: Score from which on a text counts as good.
ACCEPT = 0.3

CAPITAL = (BYTES >= 65) & (BYTES <= 90)
SIGN = ~WHITE & (BYTES < 128) & ~np.array([chr(b).isalnum() for b in range(256)])


def index_vectors() -> np.ndarray:
    """A sparse random vector of 1 and -1 for each bucket, always the same."""
    random = np.random.RandomState(7)
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for _ in range(ENTRIES):
        vectors[np.arange(BUCKETS), random.randint(0, DIMENSIONS, BUCKETS)] = random.choice([-1, 1], BUCKETS)
    return vectors


def words_of(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, begin and end of each word and each run of signs, in order, and where each text's share begins."""
    signs = SIGN[part.data]
    spans = [part.runs(signs), part.runs(~signs & ~WHITE[part.data])]
    begin, end = np.concatenate([s[0] for s in spans]), np.concatenate([s[1] for s in spans])
    order = np.argsort(begin)
    begin, end = begin[order], end[order]
    return (part.hasher(part.data)(begin, end) % np.uint64(BUCKETS)).astype(np.int64), begin, end, part.per_text(begin)


def context_sums(texts: Iterator[pa.Array]) -> np.ndarray:
    """For each bucket, the summed index vectors of the words around its occurrences."""
    index, sums = index_vectors(), np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for column in texts:
        for part in slices(column):
            words, _, _, bounds = words_of(part)
            text = np.repeat(np.arange(len(part)), np.diff(bounds))
            for apart in range(1, CONTEXT + 1):
                near = text[apart:] == text[:-apart]
                one, other = words[apart:][near], words[:-apart][near]
                pairs, counts = np.unique(np.concatenate([one * BUCKETS + other, other * BUCKETS + one]), return_counts=True)
                for start in range(0, len(pairs), WORDS_AT_ONCE):
                    some = slice(start, start + WORDS_AT_ONCE)
                    word, near_word = np.divmod(pairs[some], BUCKETS)
                    firsts = np.flatnonzero(np.diff(word, prepend=-1))
                    sums[word[firsts]] += np.add.reduceat(index[near_word] * counts[some, None].astype(np.float32), firsts)
    return sums


def pooled(part: Slice, vectors: np.ndarray) -> np.ndarray:
    """One row per text: the mean of its words' vectors, and a few surface measures; zeros for empty texts."""
    words, begin, end, bounds = words_of(part)
    counts = np.diff(bounds)
    rows = np.zeros((len(part), DIMENSIONS + 6), np.float32)
    full = np.flatnonzero(counts)
    if not len(full):
        return rows
    totals = np.zeros((len(full), DIMENSIONS), np.float32)
    text = np.repeat(np.arange(len(full)), counts[full])
    for start in range(0, len(words), WORDS_AT_ONCE):
        some = slice(start, start + WORDS_AT_ONCE)
        firsts = np.flatnonzero(np.diff(text[some], prepend=-1))
        totals[text[some][firsts]] += np.add.reduceat(vectors[words[some]], firsts)
    size, n = np.diff(part.offsets)[full], counts[full]
    capitals, signs = (np.diff(np.append(0, np.cumsum(kind[part.data]))[part.offsets])[full] for kind in (CAPITAL, SIGN))
    repeats = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])))
    distinct = np.unique(text * BUCKETS + words) // BUCKETS
    rows[full, :DIMENSIONS] = totals / n[:, None]
    rows[full, DIMENSIONS:] = np.column_stack([
        capitals / size,
        signs / size,
        np.diff(repeats[bounds])[full] / n,
        np.bincount(distinct, minlength=len(full)) / n,
        np.log1p(n) / 10,
        size / n / 10,
    ])
    return rows


@dataclass
class Network:
    """Two layers over standardised features; `temperature` divides the logit so that scores are probabilities."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        hidden = np.tanh((rows - self.mean) / self.scale @ self.weights[0] + self.weights[1])
        return hidden @ self.weights[2] + self.weights[3]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows) / self.temperature, -30, 30)))


def fit_network(rows: np.ndarray, labels: np.ndarray) -> Network:
    """Train by Adam on nine tenths of the rows; choose the temperature with the least log loss on the rest."""
    random = np.random.RandomState(11)
    order = random.permutation(len(rows))
    apart, train = order[: len(rows) // 10], order[len(rows) // 10 :]
    width = rows.shape[1]
    start = [random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    net = Network(rows[train].mean(axis=0), rows[train].std(axis=0) + 1e-3, start)
    inputs = (rows - net.mean) / net.scale
    first, second, step = [np.zeros_like(w) for w in start], [np.zeros_like(w) for w in start], 0
    for epoch in range(EPOCHS):
        for some in np.array_split(random.permutation(train), max(1, len(train) // STEP_ROWS)):
            into, into_bias, out, out_bias = net.weights
            hidden = np.tanh(inputs[some] @ into + into_bias)
            error = (1 / (1 + np.exp(-np.clip(hidden @ out + out_bias, -30, 30))) - labels[some]) / len(some)
            back = error[:, None] * out * (1 - hidden**2)
            slopes = [inputs[some].T @ back + 1e-4 * into, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                rate = 0.003 * (1 - epoch / EPOCHS)
                net.weights[i] = net.weights[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if len(apart):
        logits, wanted = net.logits(rows[apart]), np.where(labels[apart] > 0, 1, -1)
        choices = np.geomspace(0.5, 8, 60)
        net.temperature = float(choices[np.argmin([np.logaddexp(0, -wanted * logits / t).mean() for t in choices])])
    return net


def quality_scorer(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> Callable[[Slice], np.ndarray]:
    """Fit word vectors and the network on a sample of at most `rows` labelled documents."""
    sample = labelled_sample(docs, labels, label, rows)

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([context_sums(b.column(0) for b in batches).tobytes()])], ["sums"])

    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for part in sample.select("text").coalesce(8).mapInArrow(sum_contexts, "sums binary").collect():
        vectors += np.frombuffer(part.sums, np.float32).reshape(vectors.shape)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = np.where(lengths > 0, vectors / np.maximum(lengths, 1e-9), 0).astype(np.float32) + index_vectors() / ENTRIES

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                found = [row.tobytes() for row in pooled(part, vectors)]
                yield pa.RecordBatch.from_arrays([pa.array(found), batch.column(1).slice(part.first, len(part))], ["features", "label"])

    found = sample.select("text", "label").mapInArrow(pool, "features binary, label double").collect()
    known = np.array([row.label for row in found])
    if len(set(known.tolist())) < 2:  # nothing to tell apart: every text gets the share of label 1
        share = float(known.mean()) if len(known) else 0.5
        return lambda part: np.full(len(part), share)
    net = fit_network(np.array([np.frombuffer(row.features, np.float32) for row in found], np.float64), known)
    return lambda part: net.scores(pooled(part, vectors))


def quality_scores(
    docs: DataFrame, labels: DataFrame, label: str = "quality", accept: float = ACCEPT, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of `accept` on) of every document in `docs`.

    The score is the probability that the text has label 1. Only texts are scored; labels come from `labels` (doc_id
    and the label column), never from held-out documents. Null, empty and blank texts all get the score of a text
    without words; repeated rows are scored each; other columns are ignored; without labels of both kinds, every score
    is the share of label 1, or a half if there are none.
    """
    scorer = quality_scorer(docs, labels, label, rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                scores = pa.array(scorer(part).astype(np.float64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), scores], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
    return scored.select("doc_id", held_out(scored.doc_id).alias("held_out"), "score", (scored.score >= accept).cast("int").alias("predicted"))


def good_texts(
    texts: DataFrame, docs: DataFrame, labels: DataFrame, label: str = "quality", accept: float = ACCEPT, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """The rows of `texts` whose text scores `accept` or more, with all their columns.

    Scores are those of `quality_scores(docs, labels)`. Each row is judged by its own text, so rows need no id.
    """
    scorer = quality_scorer(docs, labels, label, rows)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                yield batch.slice(part.first, len(part)).filter(pa.array(scorer(part) >= accept))

    return texts.mapInArrow(choose, texts.schema)
