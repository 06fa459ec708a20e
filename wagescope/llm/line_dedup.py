"""Lines that repeat earlier lines exactly or nearly, found by an exact set-similarity join on their words."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagescope.llm.stored import stored
from wagescope.operators.lookup import sized_lookup

#: Words share this many hashed counters, which order them by rarity.
COUNTERS = 1 << 16
#: Lines of up to this many distinct words carry their words into a join; for longer ones, that would cost too much.
SHORT_LINE = 200
KEY = ["doc_id", "line"]
#: Bitmaps of the words of a line: 128 bits for all lines, and 512 more for those that are hard to tell apart.
BITS, MORE_BITS = ("low_bits", "high_bits"), tuple(f"bits_{n}" for n in range(8))


def numbered_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line (from 0) and text of every line."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "said"))


def word_hashes(said: str) -> Column:
    """The white-space separated words of a line as 64-bit hashes."""
    return F.transform(F.array_remove(F.split(said, r"[\x20\x09-\x0D]+"), ""), lambda word: F.xxhash64(word))


def rarity_table(docs: DataFrame) -> Column:
    """For each counter, the number of its words in all of `docs` on a logarithmic scale, from 0 to 127."""
    words = docs.select(F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word"))
    counts = words.groupBy(F.xxhash64("word").bitwiseAND(COUNTERS - 1).cast("int").alias("counter")).count()
    levels = [0] * COUNTERS
    for row in counts.collect():
        levels[row.counter] = min(127, int(3 * math.log2(row["count"])) + 1)
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<tinyint>")


def bits(half: int) -> Column:
    """One half of a 128-bit map of the words in `ranked`."""
    bit = f"if(word & 64 = {half}, shiftleft(1L, cast(word & 63 AS int)), 0L)"
    return F.expr(f"aggregate(ranked, 0L, (bits, word) -> bits | {bit})")


def outlines(texts: DataFrame, rarity: Column, similarity: float, *more: str) -> DataFrame:
    """Every line that has words: its size, rarest words, a bitmap of all words and a hash, which together name its word set.

    Similar lines share one of their rarest words: with similarity t, one of the first n - ceil(t n) + 1 of n.
    """
    counter = COUNTERS - 1
    level = lambda h: F.coalesce(F.get(rarity, h.bitwiseAND(counter).cast("int")), F.lit(0)).cast("bigint")
    ranked = F.transform(word_hashes("said"), lambda h: F.shiftleft(level(h), 56).bitwiseOR(F.shiftrightunsigned(h, 8)))
    lines = texts.select(*KEY, *more, F.sort_array(F.array_distinct(ranked)).alias("ranked")).where("size(ranked) > 0")
    size = F.size("ranked")
    return lines.select(
        *KEY,
        *more,
        size.alias("size"),
        bits(0).alias("low_bits"),
        bits(64).alias("high_bits"),
        F.slice("ranked", F.lit(1), (size - F.ceil(size * similarity - 1e-9) + 1).cast("int")).alias("rarest"),
        F.xxhash64("ranked").alias("hash"),
    )


def rare_words(lines: DataFrame, *more: str) -> DataFrame:
    """One row per line and rare word: the word's place in the order of rarity, and what the filters need."""
    return lines.select(*KEY, "size", "low_bits", "high_bits", *more, F.posexplode("rarest").alias("place", "word"))


def may_repeat(similarity: float, maps: tuple[str, ...] = BITS) -> Column:
    """Filters on two lines `late` and `early` that share a rare word; no similar pair fails them.

    The lines' sizes, the shared word's places, and the bits in which the bitmaps differ each bound the overlap.
    """
    size, other, place, other_place = (F.col(c) for c in ("late.size", "early.size", "late.place", "early.place"))
    shared = F.ceil((size + other) * (similarity / (1 + similarity)) - 1e-9)
    possible = F.least(place, other_place) + F.least(size - place, other - other_place)
    earlier = F.struct("early.doc_id", "early.line") < F.struct("late.doc_id", "late.line")
    differing = sum(F.bit_count(F.col(f"late.{half}").bitwiseXOR(F.col(f"early.{half}"))) for half in maps)
    return (F.col("late.word") == F.col("early.word")) & earlier & (possible >= shared) & (differing <= size + other - 2 * shared)


def line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of the `wanted` lines, which take less room than hashes of their words."""
    texts = docs.join(wanted.groupBy("doc_id").agg(F.collect_list("line").alias("wanted")), "doc_id")
    # The lines are an argument of the inner function, so that a text is split once and not for each of its lines.
    pick = lambda lines: F.transform("wanted", lambda line: F.struct(line.alias("line"), F.get(lines, line).alias("said")))
    return texts.select("doc_id", F.inline(F.transform(F.array(F.split("text", "\n")), pick)[0])).where("said IS NOT NULL")


def with_more_bits(texts: DataFrame) -> DataFrame:
    """`texts` of lines with larger bitmaps of their words."""
    def bits(n: int) -> Column:
        bit = f"if(shiftright(word, 6) & 7 = {n}, shiftleft(1L, cast(word & 63 AS int)), 0L)"
        return F.expr(f"aggregate(words, 0L, (bits, word) -> bits | {bit})")

    words = texts.select(*KEY, "said", word_hashes("said").alias("words"))
    return words.select(*KEY, "said", *(bits(n).alias(name) for n, name in enumerate(MORE_BITS)))


def alike(similarity: float) -> Column:
    """Whether the words of `late` and `early` really are similar."""
    shared = F.size(F.array_intersect("late.words", "early.words"))
    return shared >= (F.size("late.words") + F.size("early.words") - shared) * similarity - 1e-9


def candidates(late: DataFrame, early: DataFrame, similarity: float) -> DataFrame:
    """Pairs of a late and an early line that may be similar, as two columns of doc_id and line."""
    ends = [F.struct(*(f"{end}.{c}" for c in KEY)).alias(end) for end in ("late", "early")]
    return rare_words(late).alias("late").join(rare_words(early).alias("early"), may_repeat(similarity)).select(*ends).distinct()


def first_candidates(lines: DataFrame, similarity: float) -> DataFrame:
    """Every line that may be similar to an earlier one, as `late`, with possible matches as `early`, or null without any.

    A rare word leads from a line only to those that it leads no further back from. So a large group of near copies makes
    few pairs, yet a line meets every possible match that has none itself. All joins are by word and share one shuffle.
    """
    late, early, near = rare_words(lines).alias("late"), rare_words(lines).alias("early"), may_repeat(similarity)
    doubtful, first = late.join(early, near, "left_semi"), late.join(early, near, "left_anti")
    met = doubtful.alias("late").join(first.alias("early"), near, "left")
    ends = [F.struct(*(f"{end}.{c}" for c in KEY)) for end in ("late", "early")]
    return met.select(ends[0].alias("late"), F.when(F.col("early.line").isNotNull(), ends[1]).alias("early")).distinct()


def confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The late lines of those pairs whose words really are similar."""
    for end in ("late", "early"):
        pairs = pairs.join(texts.select(F.struct(*KEY).alias(end), F.col("said").alias(f"{end}_said")), end)
    ends = [F.struct(f"{end}.*", F.array_distinct(word_hashes(f"{end}_said")).alias("words")).alias(end) for end in ("late", "early")]
    return pairs.select(*ends).where(alike(similarity)).select("late.doc_id", "late.line").distinct()


def numbered_copies(lines: DataFrame) -> DataFrame:
    """`lines` with their place among all lines with the same words, from 1; only the first keeps its rarest words."""
    same = Window.partitionBy("hash", "low_bits", "high_bits", "size").orderBy(*KEY)
    placed = lines.withColumn("place", F.row_number().over(same))
    return placed.select(*KEY, "place", "size", "low_bits", "high_bits", F.when(F.col("place") == 1, F.col("rarest")).alias("rarest"))


def repeats(docs: DataFrame, firsts: DataFrame, rarity: Column, similarity: float) -> DataFrame:
    """The (doc_id, line) of every line in `firsts` that is similar to an earlier one.

    The doubtful lines, those with any possible earlier match, are compared with the lines that have none. What is left
    over is compared with the doubtful lines that it may repeat: short lines in a semi-join that ends at a line's first
    match, so a large group of near copies makes no more rows than it has lines; long lines pair by pair.
    """
    pairs = stored(first_candidates(firsts, similarity))
    found = pairs.select("late.*").distinct()
    pairs = stored(pairs.where("early IS NOT NULL").join(found.select(F.struct(*KEY).alias("early")), "early", "left_anti"))
    texts = stored(line_texts(docs, found.union(pairs.select("early.*")).distinct()))
    similar = stored(confirmed(pairs, texts, similarity))
    doubtful = with_more_bits(texts.join(found, KEY, "left_semi"))
    doubtful, close = stored(outlines(doubtful, rarity, similarity, *MORE_BITS)), may_repeat(similarity, MORE_BITS)
    late, early = rare_words(doubtful.join(similar, KEY, "left_anti"), *MORE_BITS).alias("late"), rare_words(doubtful, *MORE_BITS).alias("early")
    left = stored(doubtful.join(late.join(early, close, "left_semi").select(*KEY).distinct(), KEY, "left_semi"))
    late = rare_words(left, *MORE_BITS).alias("late")
    sources = stored(doubtful.join(early.join(late, close, "left_semi").select(*KEY).distinct(), KEY, "left_semi"))
    texts = stored(texts.join(sized_lookup(left.union(sources).select(*KEY).distinct()), KEY, "left_semi"))
    words = texts.select(*KEY, F.array_distinct(word_hashes("said")).alias("words"))
    long = candidates(left.where(F.col("size") > SHORT_LINE), sources, similarity)
    late = rare_words(left.where(F.col("size") <= SHORT_LINE).join(words, KEY), "words").alias("late")
    early = rare_words(sources.where(F.col("size") * similarity <= SHORT_LINE + 1e-6).join(words, KEY), "words").alias("early")
    short = late.join(early, may_repeat(similarity) & alike(similarity), "left_semi").select(*KEY)
    return similar.union(short).union(confirmed(long, texts, similarity)).distinct()


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """doc_id, n_lines, n_removed and removed (line numbers from 0) of every document in `docs` (doc_id, text).

    A line is removed if an earlier one, in the order of doc_id and line, has the same words or shares at least
    `similarity` of the distinct words of both. Blank lines always stay and match nothing. Null texts have no
    lines; rows that repeat a doc_id count as one document; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    rarity = rarity_table(docs)
    lines = stored(numbered_copies(outlines(numbered_lines(docs), rarity, similarity)))
    copies = lines.where("place > 1").select(*KEY)
    removed = copies.union(repeats(docs, lines.where("place = 1").drop("place"), rarity, similarity))
    removed = removed.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("removed"))
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long")
    counted = docs.select("doc_id", n_lines.alias("n_lines")).join(removed, "doc_id", "left")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return counted.select("doc_id", "n_lines", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed"))


def without_repeated_lines(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id") -> DataFrame:
    """`docs` with the repeated lines cut from its texts; documents left without any word go.

    Keeps every column of `docs`. Documents that had no words before stay as they are. `key` is the column that tells
    documents apart and gives their order.
    """
    found = repeated_lines(docs.select(F.col(key).alias("doc_id"), "text"), similarity).where("n_removed > 0")
    found = found.select(F.col("doc_id").alias("key"), "removed").dropDuplicates(["key"])
    rows = docs.select(F.struct(*docs.columns).alias("row"))  # so that no column of `docs` clashes with those found
    joined = rows.join(found, F.col(f"row.{key}") == F.col("key"), "left")

    def staying(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
        return F.array_join(F.transform(places, lambda place: F.get(lines, place)), "\n")

    # The lines are an argument of the inner function, so that a text is split once and not for each of its lines.
    cut = F.transform(F.array(F.split("row.text", "\n")), staying)[0]
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(cut)
    kept = joined.withColumn("text", text).where(F.col("removed").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.select(*(F.col("text") if name == "text" else F.col(f"row.`{name}`") for name in docs.columns))
