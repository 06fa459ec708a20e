"""Newest row per key against a brute-force sort: NULL keys, NaN, ties and exact repeats."""

import datetime
import math
import random

from wagescope.operators.dedup import latest_per_key

T0 = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)


def _sort_key(row):
    k, ts, a, x = row
    # Newest first, then a ascending with NULLs last, then x ascending with NaN above numbers, NULLs last.
    return (-ts.timestamp(), a is None, a or "", x is None, (x is not None and math.isnan(x)), x if x is not None and not math.isnan(x) else 0.0)


def test_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(600):
        k = rnd.choice([None, "1", "2", "3", "007", "7"])
        ts = T0 + datetime.timedelta(days=rnd.randint(0, 3))
        a = rnd.choice([None, "b", "a", "á", "B"])
        x = rnd.choice([None, float("nan"), 1.0, 2.5, -1.0])
        rows.append((k, ts, a, x))
    rows += rows[:50]  # exact repeats
    df = spark.createDataFrame(rows, "k string, ts timestamp, a string, x double")
    got = {r.k: (r.ts, r.a, r.x) for r in latest_per_key(df, ["k"], "ts", ["a", "x"]).collect()}
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    assert set(got) == set(groups)
    for k, members in groups.items():
        best = sorted(members, key=_sort_key)[0]
        ts, a, x = got[k]
        assert ts.replace(tzinfo=datetime.timezone.utc) == best[1] and a == best[2]
        assert (x is None and best[3] is None) or (x is not None and best[3] is not None and
                                                   (x == best[3] or (math.isnan(x) and math.isnan(best[3]))))
