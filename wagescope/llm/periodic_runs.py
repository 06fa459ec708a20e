"""Runs of words that repeat with a fixed period, such as looped output and repeated menus, found tile by tile."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagescope.llm.stored import stored
from wagescope.llm.text_bytes import BASE, mixed

#: A run repeats its period at least TIMES times and has at least SHORTEST words.
TIMES, SHORTEST = 3, 24
#: The first octave holds the periods below 2 * FIRST, each later one those from its first period to twice that.
FIRST = SHORTEST // TIMES
#: Tiles are handed on once they hold this many words, so that a long text takes little more memory than short ones.
TILE_WORDS = 1 << 20

RUNS = "array<struct<start: bigint, period: bigint, length: bigint>>"


def numbered_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of each text, a well-spread number for every word, and where each text's words begin.

    Within one call, equal words have equal numbers and no others do. The numbers of all texts lie in one array; the last
    of the beginnings is its end.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.cast(pa.large_string()).fill_null("")))
    numbers = words.flatten().dictionary_encode().indices.to_numpy()
    return words, mixed(numbers.astype(np.uint64)), np.append(0, np.cumsum(pc.list_value_length(words).to_numpy()))


def joined_blocks(blocks: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all blocks of twice that size, from those of all blocks of that size."""
    return blocks[:-size] * np.uint64(BASE + 2 * size) + blocks[size:]


def boundaries(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Octave and boundary of all places where a run may be: (first period, word number).

    Boundaries lie one octave's first period apart. A run of the octave has one near its start, and the block of that
    many words after it returns one of the octave's periods later; hashes of the blocks tell. Blocks double with octaves.
    """
    octave, blocks = 1, words
    while len(words) >= TIMES * max(octave, FIRST):
        if octave >= FIRST:
            grid = np.zeros((len(blocks) // octave + 2, octave), np.uint64)
            grid.ravel()[: len(blocks)] = blocks
            begins = grid[:-1, :1]
            found = (grid[1:] == begins).any(1)
            if octave == FIRST:
                found |= (grid[:-1, 1:] == begins).any(1)
            for place in np.flatnonzero(found).tolist():
                yield octave, place * octave
        blocks, octave = joined_blocks(blocks, octave), 2 * octave


def z_values(words: list) -> list[int]:
    """For every place in `words`, how many words from there on equal those at the beginning."""
    n = len(words)
    found, left, right = [n] * n, 0, 0
    for i in range(1, n):
        same = min(right - i, found[i - left]) if i < right else 0
        while i + same < n and words[same] == words[i + same]:
            same += 1
        if i + same > right:
            left, right = i, i + same
        found[i] = same
    return found


def fragments(words: list[int], boundary: int, octave: int) -> Iterator[tuple[int, int, int]]:
    """Periods of this octave with which a tile's words repeat at its boundary: (period, low, high).

    Each word from low to high (exclusive) equals the one a period later. Periods that only repeat a smaller one are
    left out: a stretch in which one whole period has a smaller period dividing it has that period throughout.
    """
    after = z_values(words[boundary:])
    smallest, periods = 1, []
    for period in range(1, min(2 * octave, len(after))):
        while smallest + after[smallest] < period:
            smallest += 1
        known = smallest < period and period % smallest == 0
        if after[period] >= octave and not known and (period >= octave or octave == FIRST):
            periods.append(period)
    if periods:
        end, before = min(len(words), boundary + periods[-1]), words[:boundary][::-1]
        back = z_values([*before, None, *words[:end][::-1]])[len(before) + 1 :]
        for period in periods:
            yield period, boundary - back[end - boundary - period], boundary + after[period]


def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, the words joined by single spaces, and whether they may hold a run."""
    for batch in batches:
        words, numbers, begins = numbered_words(batch.column(1))
        may = [next(boundaries(numbers[a:b]), None) is not None for a, b in zip(begins, begins[1:])]
        joined = pc.binary_join(words, pa.scalar(" ", pa.large_string())).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), joined, pa.array(may, pa.bool_())], ["doc_id", "text", "may_repeat"])


def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings of each boundary: one octave's first period before it and four after it."""
    names = ["row", "octave", "first", "boundary", "words"]
    for batch in batches:
        _, numbers, begins = numbered_words(batch.column(1))
        for row, a, b in zip(batch.column(0).to_pylist(), begins, begins[1:]):
            words, found, held = numbers[a:b], [], 0
            for octave, at in boundaries(words):
                first = max(0, at - octave)
                found.append((row, octave, first, at - first, words[first : at + 4 * octave].view(np.int64)))
                held += len(found[-1][-1])
                if held >= TILE_WORDS:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), names)
                    found, held = [], 0
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), names)


def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fragments of every tile, by word numbers of the document."""
    for batch in batches:
        *numbers, words = batch.columns
        begins = np.append(0, np.cumsum(pc.list_value_length(words).to_numpy()))
        words = np.split(words.flatten().to_numpy(), begins[1:-1])
        found = [
            (row, period, first + low, first + high)
            for row, octave, first, boundary, tile in zip(*(column.to_numpy().tolist() for column in numbers), words)
            for period, low, high in fragments(tile.tolist(), boundary, octave)
        ]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["row", "period", "low", "high"])


def stitched(found: DataFrame) -> DataFrame:
    """row and its runs, from overlapping fragments."""
    in_order = Window.partitionBy("row", "period").orderBy("low", "high")
    reached = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    parted = found.distinct().withColumn("parted", F.coalesce(F.col("low") > reached, F.lit(False)).cast("int"))
    stretches = parted.withColumn("stretch", F.sum("parted").over(in_order)).groupBy("row", "period", "stretch")
    length = F.max("high") - F.min("low") + F.col("period")
    runs = stretches.agg(F.min("low").alias("start"), length.alias("length"))
    runs = runs.where(F.col("length") >= F.greatest(F.lit(SHORTEST), TIMES * F.col("period")))
    return runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, runs, and the text without the words that a run repeats."""
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words = text.split(" ")
            covering = np.zeros(len(words) + 1, np.int64)
            for run in runs:
                covering[run["start"] + run["period"]] += 1
                covering[run["start"] + run["length"]] -= 1
            texts.append(" ".join(compress(words, (np.cumsum(covering) == 0).tolist())))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed text of every row in `docs` (doc_id, text).

    A run is a stretch of at least SHORTEST words and TIMES periods in which words one period apart are equal, and which
    can't be made longer. `runs` lists start, smallest period and length in words, by start and period. `collapsed` has
    the text's words, parted by single spaces, but for those that come after the first period of a run.

    Texts in which no run is possible, which most are, never leave their task. The others are cut into overlapping
    tiles, sized by octaves of the period, that any task can search, so that one long text is work for many; the
    fragments found meet by text and period. Rows are told apart even if they share a doc_id or have none. Null and
    blank texts have no words and no runs; other columns are ignored; an empty table gives an empty one.
    """
    searched = docs.select("doc_id", "text").mapInArrow(marked, "doc_id bigint, text string, may_repeat boolean")
    doubtful = stored(searched.where("may_repeat").select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"))
    spread = doubtful.select("row", "text").mapInArrow(tiles, "row bigint, octave bigint, first bigint, boundary bigint, words array<bigint>")
    found = spread.repartition("row", "octave", "first").mapInArrow(solved, "row bigint, period bigint, low bigint, high bigint")
    runs = doubtful.join(stitched(found), "row", "left").select("doc_id", "text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
    without = searched.where("NOT may_repeat").select("doc_id", F.array().cast(RUNS).alias("runs"), F.col("text").alias("collapsed"))
    return without.unionByName(runs.mapInArrow(collapsed, f"doc_id bigint, runs {RUNS}, collapsed string"))


def run_summary(found: DataFrame) -> DataFrame:
    """Per row of `periodic_runs`: its number of runs, the run with the most periods, and digests of runs and text.

    Of runs with equally many periods, the first counts, then the one with the smallest period.
    """
    most = F.array_min(F.transform("runs", lambda run: F.struct((-run.length / run.period).alias("periods"), run.start, run.period, run.length)))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    listed = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    summary = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), listed.alias("listed"), "collapsed")
    return summary.select(
        "doc_id",
        "n_runs",
        *(F.col(f"most.{name}").alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
