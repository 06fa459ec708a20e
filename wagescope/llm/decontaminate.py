"""Benchmark passages inside documents, found by winnowed word fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagescope.llm.stored import stored
from wagescope.operators.lookup import sized_lookup

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Everything between words: ASCII characters that are neither digits nor letters.
NOT_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; null for a null text."""
    return F.array_remove(F.split(F.translate(text, CAPITALS, CAPITALS.lower()), NOT_WORDS), "")


def gram_words(window: int) -> int:
    """Words per gram: about half a window, so that a window holds several grams to choose from."""
    return (window + 1) // 2


def fingerprints(texts: DataFrame, key: str, window: int, short: list[int]) -> DataFrame:
    """The winnowed fingerprints of `texts` (`key`, text), with the words around each.

    A gram is the hash of `gram_words(window)` words in a row. Every window of `window` words picks its smallest gram, and
    neighbouring windows that pick the same one keep it once, at the first of them. So texts that share a window share a
    fingerprint, and about two in seven grams are kept. For each length in `short`, every run of so many words gives a
    fingerprint too. Returns `key`, n_words, start, span (words that must match), fingerprint and context (the words from
    `start` to the end of the last window that may have picked the gram).
    """
    size = gram_words(window)
    picks = window - size + 1
    split = texts.select(key, words(F.col("text")).alias("words"))
    hashed = split.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    following = [lambda i, k=k: F.get("hashes", i + k) for k in range(1, size)]
    grams = hashed.withColumn("grams", F.transform("hashes", lambda word, i: F.xxhash64(word, *(at(i) for at in following))))
    n_words, start = F.size("words"), F.col("start")
    placed = grams.withColumn("start", F.explode(F.when(n_words > 0, F.sequence(F.lit(0), n_words - 1))))

    first, *inner, last = (F.get("grams", start + i) for i in range(-1, picks))
    least = F.least(*inner)
    picked_anew = (start == 0) | (first <= least) | (last < least)
    found = [F.struct(F.lit(window).alias("span"), F.when((start + window <= n_words) & picked_anew, F.least(least, last)).alias("fingerprint"))]
    for span in short:
        run = F.xxhash64(F.lit(span), *(F.get("hashes", start + i) for i in range(span)))
        found.append(F.struct(F.lit(span).alias("span"), F.when(start + span <= n_words, run).alias("fingerprint")))
    context = F.slice("words", start + 1, window + picks - 1).alias("context")
    kept = placed.select("*", F.inline(F.array(*found))).where("fingerprint IS NOT NULL")
    return kept.select(key, n_words.alias("n_words"), "start", "span", "fingerprint", context)


def passages_around(found: DataFrame, window: int) -> DataFrame:
    """`found` fingerprints extended to every passage of `span` words that may have given them, one row each."""
    last = F.least(F.size("context") - window, F.lit(window - gram_words(window)))
    shifts = F.when(F.col("span") == window, F.sequence(F.lit(0), last)).otherwise(F.array(F.lit(0)))
    extended = found.withColumn("shift", F.explode(shifts))
    passage = F.slice("context", F.col("shift") + 1, F.col("span")).alias("passage")
    return extended.select(*found.columns, (F.col("start") + F.col("shift")).alias("begin"), passage)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """doc_id, begin, span and items of every document passage that equals a window of benchmark items.

    The documents are read once, whatever the benchmark holds.
    """
    length = F.least(F.size(words(F.col("text"))), F.lit(window)).alias("length")
    lengths = [row.length for row in benchmark.select(length).where("length > 0").distinct().collect()]
    short = sorted(set(lengths) - {window})
    items = fingerprints(benchmark, "item_id", window, short).where(F.col("span") == F.least("n_words", F.lit(window)))
    known = stored(items.select("fingerprint").distinct())
    passages = stored(passages_around(items, window).groupBy("passage").agg(F.collect_set("item_id").alias("items")))
    met = fingerprints(docs, "doc_id", window, short).join(sized_lookup(known), "fingerprint", "left_semi")
    return passages_around(met, window).join(sized_lookup(passages), "passage").select("doc_id", "begin", "span", "items")


def covered(spans: Column) -> Column:
    """How many words lie in any of the sorted (start, end) spans."""
    begin = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))

    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], seen["end"]), F.lit(0))
        return F.struct((seen["words"] + new).alias("words"), F.greatest(seen["end"], span["end"]).alias("end"))

    return F.aggregate(spans, begin, add, lambda seen: seen["words"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256 and contaminated of every document in `docs` (doc_id, text).

    A word is hit if it lies in a run of `window` words that also occurs in an item of `benchmark` (item_id, text); an
    item of fewer words counts as one run. `window` is 4 or more. items_sha256 is the digest of the ids of the items found, sorted as strings
    and joined by commas. Words are runs of digits, letters and non-ASCII characters, compared with A-Z in lower case.
    Null and empty texts have no words and no hits, on either side; repeated items each count; rows that repeat a
    doc_id share their hits; other columns are ignored.
    """
    hits = find_passages(docs, benchmark, window).groupBy("doc_id")
    spans = F.collect_set(F.struct(F.col("begin").alias("start"), (F.col("begin") + F.col("span")).alias("end")))
    hits = hits.agg(covered(F.array_sort(spans)).alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    counted = docs.select("doc_id", F.coalesce(F.size(F.array_remove(F.split("text", NOT_WORDS), "")), F.lit(0)).cast("long").alias("n_words"))
    items = F.array_sort(F.transform(F.coalesce("items", F.array()), lambda item: item.cast("string")))
    return counted.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
