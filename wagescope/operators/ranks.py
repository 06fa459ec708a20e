"""Exact order statistics per group without holding any group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one buffer,
and a window over a whole group sorts it in one task. Both break when one
group holds a large share of the rows. Here the rows are read and counted per
group and value once, combined before the shuffle, and all else works on the
counts:

1. every value has an order-preserving bin computed from the value alone
   (about one percent wide); a histogram per group, with running counts,
   tells the group's size and which bin holds each wanted rank;
2. a running count inside each of those bins picks the exact value.

Windows run over one group's histogram (a few hundred bins per thousandfold
range of values) and over the distinct values of a single bin. A group's
wanted ranks travel as one small array, so no join pairs every bin or value
with every rank. Both steps share the shuffled counts; the small table of bins
is joined back with Spark's adaptive execution, which broadcasts it after
measuring its size.

Values must not be NaN; NULL values are ignored and not counted. NULL group keys
form groups of their own.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Histogram resolution: bins per doubling of the value.
BINS_PER_OCTAVE = 64
_BIN_LIMIT = 1_000_000.0
_BIN_OFFSET = 10_000_000


def join_on_keys(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as a value, so NULL groups match themselves.

    Catalyst plans null-safe equality as an ordinary equi-join; the left
    side's key columns are kept.
    """
    keys = list(keys)
    renamed = right.select(
        *[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_rk_{k}" for k in keys])


def value_bin(value) -> Column:
    """An order-preserving bin of a non-NaN double: 1/``BINS_PER_OCTAVE`` octave wide.

    Positive values get bins above zero, negative ones below, zero bin 0; a
    larger value never gets a smaller bin. Bins hold values within about one
    percent of each other, and a group spans at most a few hundred bins per
    thousandfold range of its values.
    """
    v = F.col(value) if isinstance(value, str) else value
    scaled = F.log2(F.abs(v)) * F.lit(float(BINS_PER_OCTAVE))
    mag = F.floor(F.least(F.greatest(scaled, F.lit(-_BIN_LIMIT)), F.lit(_BIN_LIMIT)))
    return (
        F.when(v > 0, F.lit(_BIN_OFFSET) + mag)
        .when(v < 0, -(F.lit(_BIN_OFFSET) + mag))
        .otherwise(F.lit(0))
        .cast("long")
    )


def rank_values(df: DataFrame, keys, value: str, ranks) -> DataFrame:
    """Values at chosen one-based ranks of ``value`` within each ``keys`` group.

    ``ranks`` is a list of ``(label, fn)`` where ``fn(n)`` builds the wanted
    rank (a Column between 1 and n) from the group's non-NULL count ``n``.
    Returns ``keys + ["_n", label...]``: one row per group, one column per
    label holding the value at that rank.
    """
    keys = list(keys)
    counted = (
        df.select(*keys, F.col(value).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.count("*").alias("_c"))
        .withColumn("_bin", value_bin("_v"))
    )

    # A histogram per group; its running count tells which bin holds each
    # wanted rank, and its total is the group's count.
    running = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    hist = (
        counted.groupBy(*keys, "_bin")
        .agg(F.sum("_c").alias("_c"))
        .withColumn("_cum", F.sum("_c").over(running))
        .withColumn("_n", F.sum("_c").over(whole))
    )
    below = F.col("_cum") - F.col("_c")
    # The few wanted ranks travel as one array per histogram row, so no join
    # pairs bins with ranks; each rank is unpacked only in the bin covering it.
    wanted = F.array(*[F.struct(F.lit(lbl).alias("_label"), fn(F.col("_n")).cast("long").alias("_rank"))
                       for lbl, fn in ranks])
    in_bin = F.filter(wanted, lambda w: (below < w["_rank"]) & (w["_rank"] <= F.col("_cum")))
    hits = hist.select(*keys, "_bin", "_n", below.alias("_below"), in_bin.alias("_in_bin")).where(F.size("_in_bin") > 0)

    # The exact value inside each of those bins.
    upto = Window.partitionBy(*keys, "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    seen = F.col("_cum") - F.col("_c")
    found = (
        join_on_keys(counted, hits, keys + ["_bin"])
        .withColumn("_cum", F.col("_below") + F.sum("_c").over(upto))
        .select(*keys, "_n", "_v",
                F.explode(F.filter("_in_bin", lambda w: (seen < w["_rank"]) & (w["_rank"] <= F.col("_cum")))).alias("_w"))
        .select(*keys, "_n", F.col("_w._label").alias("_label"), "_v")
    )
    labels = [lbl for lbl, _ in ranks]
    return found.groupBy(*keys).agg(
        F.first("_n").alias("_n"),
        *[F.max(F.when(F.col("_label") == lbl, F.col("_v"))).alias(lbl) for lbl in labels],
    )


def discrete_quantiles(df: DataFrame, keys, value: str, quantiles: dict) -> DataFrame:
    """Per group, the value at one-based rank ``ceil(q * n)`` for each ``{name: q}``.

    Duplicates count; NULLs are skipped. For 10000..60000 in steps of 10000 the
    quartiles are 20000, 30000 and 50000.
    """
    ranks = [(name, (lambda q: lambda n: F.greatest(F.ceil(n * F.lit(q)), F.lit(1)))(q))
             for name, q in quantiles.items()]
    return rank_values(df, keys, value, ranks).withColumnRenamed("_n", "_count")


def continuous_percentiles(df: DataFrame, keys, value: str, percentiles: dict) -> DataFrame:
    """Per group, linear interpolation at zero-based position ``p * (n - 1)``.

    Returns ``keys + ["n_rows", name...]``. One row gives its value for every p.
    """
    ranks = []
    for name, p in percentiles.items():
        pos = (lambda p: lambda n: (n - 1) * F.lit(p))(p)
        ranks.append((f"{name}__lo", (lambda pos: lambda n: F.floor(pos(n)) + 1)(pos)))
        ranks.append((f"{name}__hi", (lambda pos: lambda n: F.least(F.floor(pos(n)) + 2, n))(pos)))
    picked = rank_values(df, keys, value, ranks)
    out = [*keys, F.col("_n").alias("n_rows")]
    for name, p in percentiles.items():
        pos = (F.col("_n") - 1) * F.lit(p)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"{name}__lo"), F.col(f"{name}__hi")
        out.append((lo + frac * (hi - lo)).alias(name))
    return picked.select(*out)
