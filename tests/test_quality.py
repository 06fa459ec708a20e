"""Quality checks find planted faults and pass clean input."""

import datetime

from wagescope.operators import quality


def test_unique_and_not_null(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "id long")
    assert [tuple(r) for r in quality.check_unique(df, "id").collect()] == [(1, 3)]
    assert quality.check_not_null(df, "id").count() == 2
    rows = quality.quality_report([
        quality.unique_check("t", df, "id"),
        quality.column_checks("t", df, [("not_null", "id", None, True)]),
    ]).collect()
    assert [(r.check_name, r.failures, r.status) for r in rows] == [("unique", 1, "error"), ("not_null", 2, "warn")]


def test_accepted_values(spark):
    df = spark.createDataFrame([("monthly",), ("weekly",), ("weekly",), (None,)], "p string")
    out = quality.check_accepted_values(df, "p", ["monthly", "hourly"]).collect()
    assert [(r.value, r.rows) for r in out] == [("weekly", 2)]
    clean = spark.createDataFrame([("monthly",), (None,)], "p string")
    assert quality.column_checks("t", clean, [("accepted_values", "p", ["monthly"], False)]).first().status == "pass"


def test_freshness_thresholds(spark):
    as_of = datetime.datetime(2027, 1, 10, tzinfo=datetime.timezone.utc)
    sources = []
    for days in (3, 4, 7, 8):
        stamp = as_of - datetime.timedelta(days=days)
        df = spark.createDataFrame([(stamp,)], "ts timestamp")
        sources.append((f"d{days}", df, "ts", 3, 7))
    sources.append(("empty", spark.createDataFrame([], "ts timestamp"), "ts", 3, 7))
    got = {r.source_name: r.status for r in quality.source_freshness(spark, sources, as_of).collect()}
    assert got == {"d3": "pass", "d4": "warn", "d7": "warn", "d8": "error", "empty": "error"}


def test_column_checks_share_one_scan(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (None, "b"), (4, "c"), (5, None)], "id int, kind string")
    checks = [("not_null", "id", None, False), ("not_null", "kind", None, True), ("accepted_values", "kind", ["a"], False), ("accepted_values", "id", [1, 4, 5], False)]
    report = quality.column_checks("t", df, checks)
    assert [tuple(r) for r in report.collect()] == [
        ("t", "not_null", "id", 2, "error"),
        ("t", "not_null", "kind", 1, "warn"),
        ("t", "accepted_values", "kind", 2, "error"),
        ("t", "accepted_values", "id", 0, "pass"),
    ]
    assert [r.failures for r in quality.column_checks("t", df.limit(0), checks).collect()] == [0, 0, 0, 0]
