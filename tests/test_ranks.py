"""Exact order statistics against a brute-force sort, including a hot group and ties."""

import math
import random

from wagescope.operators.ranks import continuous_percentiles, discrete_quantiles


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    # One group holds a third of all rows, with many ties.
    rows += [("hot", float(rnd.choice(range(10_000, 20_000, 7)))) for _ in range(3000)]
    for g in range(40):
        n = rnd.randint(1, 80)
        rows += [(f"g{g}", rnd.choice([float(rnd.randint(0, 50)), rnd.uniform(1e4, 5e5)])) for _ in range(n)]
    rows += [("single", 42.0), ("pair", 1.0), ("pair", 2.0), ("nulls", None), ("nulls", 5.0)]
    # Signs, zeros, tiny and huge magnitudes share one group.
    rows += [("signed", v) for v in (-5.0, -0.5, 0.0, 0.0, 1e-300, 3.0, -1e300, 1e300, 7.25, -7.25, 2.0, 2.0)]
    return rows


def _groups(rows):
    out = {}
    for g, v in rows:
        if v is not None:
            out.setdefault(g, []).append(v)
    return {g: sorted(v) for g, v in out.items()}


def test_discrete_quantiles_match_sorted_ranks(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in discrete_quantiles(df, ["g"], "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).collect()}
    for g, vals in _groups(rows).items():
        n = len(vals)
        for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert got[g][name] == vals[max(1, math.ceil(q * n)) - 1], (g, name)
        assert got[g]["_count"] == n


def test_continuous_percentiles_interpolate(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in continuous_percentiles(df, ["g"], "v", {"lo": 0.01, "hi": 0.99}).collect()}
    for g, vals in _groups(rows).items():
        n = len(vals)
        for name, p in (("lo", 0.01), ("hi", 0.99)):
            pos = p * (n - 1)
            k = math.floor(pos)
            want = vals[k] + (pos - k) * (vals[min(k + 1, n - 1)] - vals[k])
            assert math.isclose(got[g][name], want, rel_tol=1e-12), (g, name)
        assert got[g]["n_rows"] == n


def test_documented_examples(spark):
    five = spark.createDataFrame([("a", float(v)) for v in (20000, 30000, 40000, 50000, 60000)], "g string, v double")
    b = continuous_percentiles(five, ["g"], "v", {"lo": 0.01, "hi": 0.99}).first()
    assert (round(b.lo, 6), round(b.hi, 6)) == (20400.0, 59600.0)
    six = spark.createDataFrame([("a", float(v)) for v in range(10000, 60001, 10000)], "g string, v double")
    q = discrete_quantiles(six, ["g"], "v", {"a": 0.25, "b": 0.5, "c": 0.75}).first()
    assert (q.a, q.b, q.c) == (20000.0, 30000.0, 50000.0)


def test_result_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(_rows(3), "g string, v double")
    a = sorted(discrete_quantiles(df, ["g"], "v", {"m": 0.5}).collect())
    b = sorted(discrete_quantiles(df.repartition(13), ["g"], "v", {"m": 0.5}).collect())
    assert a == b


def test_null_group_keys_form_their_own_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), (None, 2.0), ("a", 5.0)], "g string, v double")
    got = {r.g: r.m for r in discrete_quantiles(df, ["g"], "v", {"m": 0.5}).collect()}
    assert got == {None: 2.0, "a": 5.0}


def test_value_bins_never_reorder_values(spark):
    from wagescope.operators.ranks import value_bin

    rnd = random.Random(9)
    vals = sorted({rnd.choice([-1, 1]) * rnd.random() * 10 ** rnd.randint(-8, 12) for _ in range(2000)}
                  | {0.0, float("inf"), float("-inf"), 5e-324, -5e-324, 1.7976931348623157e308})
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    bins = [r.b for r in df.select("v", value_bin("v").alias("b")).orderBy("v").collect()]
    assert all(a <= b for a, b in zip(bins, bins[1:]))
