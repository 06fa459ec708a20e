"""Streaming jobs on small made-up deliveries: split batches, restarts, replays."""

import datetime
import tempfile
import uuid

from tests.compare import rows_equal
from tests.test_pages import render
from wagescope import schemas
from wagescope.plans import history, scrape
from wagescope.sources import published
from wagescope.streaming import listing_upsert, page_ingest

T0 = datetime.datetime(2026, 2, 1, 6, 0, tzinfo=datetime.timezone.utc)


def _card(batch, i):
    # Made-up job cards.
    return {"title": f"Data Engineer {batch}-{i}", "href": f"/o/{batch}{i}?q=1", "company": "C", "location": "L",
            "pay": "2 000 EUR/mesiac", "age": "dnes", "id": f"{batch}{i}"}


def test_page_stream_handles_batches_split_over_files_and_restarts(spark):
    run = tempfile.mkdtemp(prefix="wagescope-pages-")
    stamps = [T0 + datetime.timedelta(days=d) for d in range(3)]
    pages = {s: [(s, n, render([_card(k, n * 10 + j) for j in range(3)], n < 3)) for n in (1, 2, 3)]
             for k, s in enumerate(stamps)}
    details = [(s, f"https://jobs.example/o/{k}{n * 10 + j}",
                f"<p>Kontaktná osoba: <b>Person {k}{n}{j}</b> Tel.: 1</p>")  # made-up names
               for k, s in enumerate(stamps) for n in (1, 2, 3) for j in range(3)]
    pages_dir, details_dir, log, ckpt = f"{run}/pages", f"{run}/details", f"{run}/log", f"{run}/ckpt"
    spark.createDataFrame(details, schemas.DETAIL_PAGES).coalesce(1).write.parquet(details_dir)
    # Delivery 1: batch 0 whole and the first page of batch 1; delivery 2: the rest, after a restart.
    deliveries = [pages[stamps[0]] + pages[stamps[1]][:1], pages[stamps[1]][1:] + pages[stamps[2]]]
    for rows in deliveries:
        for row in rows:
            spark.createDataFrame([row], schemas.LISTING_PAGES).coalesce(1).write.mode("append").parquet(pages_dir)
        query = page_ingest.start_page_ingest(spark, pages_dir, details_dir, log, ckpt, max_files_per_trigger=1,
                                              base="https://jobs.example")
        query.awaitTermination()
    page_ingest.finish_page_ingest(spark, details_dir, log, base="https://jobs.example")
    page_ingest.finish_page_ingest(spark, details_dir, log, base="https://jobs.example")
    streamed = page_ingest.read_log(spark, log).collect()
    all_pages = spark.createDataFrame([r for rows in deliveries for r in rows], schemas.LISTING_PAGES)
    batch = scrape.ingest_rows(all_pages, spark.read.parquet(details_dir).select(*schemas.DETAIL_PAGES.fieldNames()),
                               base="https://jobs.example")
    ok, why = rows_equal(streamed, batch.collect())
    assert ok, why
    assert len(streamed) == 27
    # A second crawl ends too, and a new checkpoint that delivers every page again adds nothing.
    later = T0 + datetime.timedelta(days=9)
    new_page = [(later, 1, render([_card(9, 1)], False))]
    spark.createDataFrame(new_page, schemas.LISTING_PAGES).coalesce(1).write.mode("append").parquet(pages_dir)
    page_ingest.start_page_ingest(spark, pages_dir, details_dir, log, f"{run}/new", base="https://jobs.example").awaitTermination()
    page_ingest.finish_page_ingest(spark, details_dir, log, base="https://jobs.example")
    assert page_ingest.read_log(spark, log).count() == 28
    assert sorted(published.appended_rows(spark, log).values()) == [1, 9, 9, 9]


def test_listing_stream_equals_batch_by_batch_maintenance(spark):
    run = tempfile.mkdtemp(prefix="wagescope-listings-")
    rates = spark.createDataFrame([(2026, 1.1, 0.9)], schemas.FX_RATES)
    # Made-up scrapes: offer 2 is retitled to a non-data role in the last batch.
    rows = [("1", "Data Engineer", "2 000 EUR/mesiac", 0), ("2", "Data Analyst", "1 500 EUR/mesiac", 0),
            ("1", "Senior Data Engineer", "3 000 EUR/mesiac", 1), ("2", "Predajca", None, 2),
            ("3", "Data Scientist", "20 - 30 EUR/hod.", 2)]
    raw = spark.createDataFrame(
        [(o, t, "Firma", "Bratislava", p, "dnes", f"https://x/o/{o}", None, T0 + datetime.timedelta(days=d))
         for o, t, p, d in rows], schemas.LISTING_RAW)
    feed, target, ckpt = f"{run}/feed", f"{run}/fact-{uuid.uuid4().hex}", f"{run}/ckpt"
    for day in range(3):
        raw.where(raw._scraped_at == T0 + datetime.timedelta(days=day)).coalesce(1).write.mode("append").parquet(feed)
        listing_upsert.start_listing_upsert(spark, feed, rates, target, ckpt).awaitTermination()
    got = listing_upsert.read_listing_fact(spark, target)
    want = history.incremental_listing_fact(raw, rates).select(*got.columns)
    ok, why = rows_equal(got.collect(), want.collect())
    assert ok, why
    assert got.count() == 3
    # A new checkpoint on the same fact applies what is new.
    new = [("4", "Data Engineer", "Firma", "Bratislava", None, "dnes", "https://x/o/4", None, T0 + datetime.timedelta(days=5))]
    spark.createDataFrame(new, schemas.LISTING_RAW).coalesce(1).write.parquet(f"{run}/next")
    listing_upsert.start_listing_upsert(spark, f"{run}/next", rates, target, f"{run}/new").awaitTermination()
    assert listing_upsert.read_listing_fact(spark, target).count() == 4
