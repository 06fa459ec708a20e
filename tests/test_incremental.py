"""Refresh semantics: strict watermark, upsert without deletes, first runs and replays."""

import tempfile
import uuid

from pyspark.sql import functions as F

from wagescope.operators.incremental import merge_upsert, refresh, watermark_filter
from wagescope.sources.published import commits, read_snapshot

SCHEMA = "k string, pay long, ts timestamp"


def _df(spark, rows):
    return spark.createDataFrame(
        [(k, p, None if t is None else f"2025-01-0{t} 00:00:00") for k, p, t in rows], "k string, pay long, t string"
    ).select("k", "pay", F.col("t").cast("timestamp").alias("ts"))


def _target():
    return f"{tempfile.mkdtemp(prefix='wagescope-inc-')}/{uuid.uuid4().hex}"


def _rows(df):
    return sorted((r.k, r.pay, r.ts.day) for r in df.collect())


def test_first_run_then_strict_incremental(spark):
    path = _target()
    first = refresh(spark, _df(spark, [("A", 1, 1), ("B", 2, 2)]), path, "k", "ts")
    assert _rows(first) == [("A", 1, 1), ("B", 2, 2)]
    # A changes and C arrives after the mark; D arrives stamped at the mark and is skipped.
    source = _df(spark, [("A", 10, 3), ("B", 2, 2), ("C", 3, 3), ("D", 4, 2)])
    second = refresh(spark, source, path, "k", "ts")
    assert _rows(second) == [("A", 10, 3), ("B", 2, 2), ("C", 3, 3)]
    # Replaying the same source changes nothing and writes nothing.
    versions = len(commits(spark, path))
    again = refresh(spark, source, path, "k", "ts")
    assert _rows(again) == _rows(second)
    assert len(commits(spark, path)) == versions
    # A full refresh rebuilds: D appears, nothing stale remains.
    full = refresh(spark, source, path, "k", "ts", full_refresh=True)
    assert _rows(full) == [("A", 10, 3), ("B", 2, 2), ("C", 3, 3), ("D", 4, 2)]


def test_rows_missing_from_source_are_kept(spark):
    path = _target()
    refresh(spark, _df(spark, [("A", 1, 1), ("B", 2, 2)]), path, "k", "ts")
    out = refresh(spark, _df(spark, [("A", 5, 3)]), path, "k", "ts")
    assert _rows(out) == [("A", 5, 3), ("B", 2, 2)]


def test_empty_target_counts_as_first_run(spark):
    path = _target()
    refresh(spark, _df(spark, []), path, "k", "ts")
    out = refresh(spark, _df(spark, [("A", 1, 1)]), path, "k", "ts")
    assert _rows(out) == [("A", 1, 1)]


def test_readers_see_the_last_committed_version(spark):
    path = _target()
    refresh(spark, _df(spark, [("A", 1, 1)]), path, "k", "ts")
    refresh(spark, _df(spark, [("A", 2, 2)]), path, "k", "ts")
    assert _rows(read_snapshot(spark, path)) == [("A", 2, 2)]


def test_watermark_filter_and_merge(spark):
    source = _df(spark, [("A", 1, 1), ("B", 2, 2), ("C", 3, 3), ("C", 3, 3)])
    target = _df(spark, [("X", 0, 2)])
    assert _rows(watermark_filter(source, target, "ts")) == [("C", 3, 3), ("C", 3, 3)]
    assert len(_rows(watermark_filter(source, _df(spark, []), "ts"))) == 4
    merged = merge_upsert(_df(spark, [("A", 1, 1), ("B", 2, 1)]), _df(spark, [("B", 9, 2), ("C", 3, 2)]), "k")
    assert _rows(merged) == [("A", 1, 1), ("B", 9, 2), ("C", 3, 2)]
    twice = merge_upsert(merged, _df(spark, [("B", 9, 2), ("C", 3, 2)]), "k")
    assert _rows(twice) == _rows(merged)


def test_listing_refresh_reading_only_new_rows_equals_full_staging(spark, odd):
    from wagescope.plans import listings
    from wagescope.sources import tables
    from tests.compare import rows_equal

    raw, rates = tables.listing_scrapes(spark, odd), tables.fx_rates(spark, odd)
    before = raw.where(F.col("_scraped_at") < F.lit("2026-03-01T00:00:00Z").cast("timestamp"))
    narrow, wide = _target(), _target()
    for path in (narrow, wide):
        refresh(spark, listings.fact_job_listings_since(before, rates), path, "listing_id", "_scraped_at")
    a = refresh(spark, listings.fact_job_listings_since(raw, rates), narrow, "listing_id", "_scraped_at")
    b = refresh(spark, listings.fact_job_listings_source(listings.stg_listings(raw), rates), wide,
                "listing_id", "_scraped_at")
    ok, why = rows_equal(a.collect(), b.collect())
    assert ok, why
