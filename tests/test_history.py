"""Batch-by-batch maintenance, computed in one plan, against a literal replay."""

import datetime
import hashlib
import tempfile
import uuid

from pyspark.sql import functions as F

from tests.compare import rows_equal
from wagescope import schemas
from wagescope.operators.incremental import refresh
from wagescope.plans import history, listings, survey
from wagescope.sources import tables

T0 = datetime.datetime(2025, 12, 30, 6, 0, tzinfo=datetime.timezone.utc)


def _log(spark):
    t = [T0 + datetime.timedelta(days=d) for d in range(5)]
    # Made-up scrape rows: (offer_id, title, salary_text, stamp index)
    rows = [
        ("1", "Data Engineer", "2 000 EUR/mesiac", 0),
        ("2", "Senior Data Analyst", "20 - 30 EUR/hod.", 0),
        ("1", "Data Engineer", "2 500 EUR/mesiac", 1),
        ("2", "Java Developer", "3 000 EUR/mesiac", 2),       # retitled: incremental keeps the old row
        ("3", "Data Scientist", None, 2),
        ("3", "Data Scientist", None, 2),                     # exact repeat
        ("3", "Data Scientist", "1 000 EUR/mesiac", 2),       # same stamp, tie broken by the text
        ("003", "Data Scientist", "5 EUR/hod.", 3),           # other raw text, same number
        (None, "Data Engineer", None, 3),
        ("4", "Predajca", None, 4),
        ("1", "Kuchár", None, 4),                             # newest scrape fails the filters
    ]
    data = [(o, ti, "Firma", "Bratislava", s, "dnes", None if o is None else f"https://x/o/{o}", "Meno", t[i])
            for o, ti, s, i in rows]
    return spark.createDataFrame(data, schemas.LISTING_RAW)


def _rates(spark):
    return spark.createDataFrame([(2025, 1.1, 0.9), (2026, 1.2, 0.8)], schemas.FX_RATES)


def _replay(spark, raw, rates):
    path = f"{tempfile.mkdtemp(prefix='wagescope-replay-')}/{uuid.uuid4().hex}"
    out = None
    stamps = sorted({r[0] for r in raw.select("_scraped_at").collect()})
    for s in stamps:
        received = raw.where(F.col("_scraped_at") <= F.lit(s))
        source = listings.fact_job_listings_source(listings.stg_listings(received), rates)
        out = refresh(spark, source, path, "listing_id", "_scraped_at")
    return out


def test_one_plan_equals_literal_replay(spark):
    raw, rates = _log(spark), _rates(spark)
    replayed = _replay(spark, raw, rates)
    one_plan = history.incremental_listing_fact(raw, rates).select(*replayed.columns)
    ok, why = rows_equal(one_plan.collect(), replayed.collect())
    assert ok, why


def test_stale_rows_show_what_a_rebuild_drops(spark):
    raw, rates = _log(spark), _rates(spark)
    stale = {r.listing_id: r for r in history.stale_fact_rows(raw, rates).collect()}
    # Offer 1 ends with a non-IT title and offer 2 was retitled to a non-data role:
    # a rebuild drops both, batch-by-batch maintenance keeps their older rows.
    expected = {hashlib.md5(b"1").hexdigest(): T0 + datetime.timedelta(days=1),
                hashlib.md5(b"2").hexdigest(): T0}
    assert set(stale) == set(expected)
    for key, stamp in expected.items():
        r = stale[key]
        assert (r.in_incremental, r.in_full, r.full_scraped_at) == (True, False, None)
        assert r.incremental_scraped_at.replace(tzinfo=datetime.timezone.utc) == stamp


def _replay_waves(spark, raw, countries, rates):
    """Literal replay: one refresh of the compensation fact per load wave."""
    path = f"{tempfile.mkdtemp(prefix='wagescope-waves-')}/{uuid.uuid4().hex}"
    out = None
    for (stamp,) in raw.select("_bq_loaded_at").distinct().orderBy("_bq_loaded_at").collect():
        received = raw.where(F.col("_bq_loaded_at") <= F.lit(stamp))
        source = survey.survey_pipeline(received, countries, rates)["fact_compensation_source"]
        out = refresh(spark, source, path, "response_id", "_bq_loaded_at")
    return out


def test_wave_replay_in_one_plan_equals_literal_replay(spark, odd):
    raw, countries, rates = (tables.survey_responses(spark, odd), tables.countries(spark, odd),
                             tables.fx_rates(spark, odd))
    replayed = _replay_waves(spark, raw, countries, rates)
    one_plan = history.incremental_compensation_fact(raw, countries, rates).select(*replayed.columns)
    ok, why = rows_equal(one_plan.collect(), replayed.collect())
    assert ok, why
    stale = history.stale_compensation_rows(raw, countries, rates)
    assert stale.count() > 0


def test_key_collisions_on_made_up_ids(spark):
    rows = [("003000417",), ("3000417",), ("3000417",), ("+3000417",), ("ext-9f",), ("12",), (None,), ("012",)]
    raw = spark.createDataFrame(
        [(o, "t", None, None, None, None, None, None, T0) for (o,) in rows], schemas.LISTING_RAW)
    got = sorted((r.offer_id, tuple(r.raw_ids), r.n_rows) for r in listings.listing_key_collisions(raw).collect())
    assert got == [(12, ("012", "12"), 2), (3000417, ("+3000417", "003000417", "3000417"), 4)]
