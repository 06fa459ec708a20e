"""The physical plans have the shape the jobs rely on at scale."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from wagescope import jobs
from wagescope.functions import classify
from wagescope.operators.incremental import watermark_filter
from wagescope.plans import listings, scrape
from wagescope.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_newest_scrape_is_limited_before_the_shuffle(spark, sf001):
    text = plan(jobs.stg_listings(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("contact_name" not in line for line in scan)
    assert "PushedFilters: [IsNotNull(offer_id)]" in text


def test_lookups_are_broadcast(spark, sf001):
    text = plan(jobs.roles_classified(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_survey_side_runs_without_python(spark, sf001):
    for df in (jobs.salary_filtered(spark, sf001), jobs.stg_listings(spark, sf001), jobs.country_frequency(spark, sf001)):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_html_is_parsed_before_any_shuffle(spark, sf001):
    pages = tables.listing_pages(spark, sf001)
    details = tables.detail_pages(spark, sf001)
    text = plan(scrape.ingest_rows(pages, details))
    assert "MapInArrow" in text
    for block in re.split(r"\n\(\d+\) ", text):
        if block.startswith("Exchange"):
            inputs = next((line for line in block.splitlines() if line.startswith("Input")), "")
            assert "html" not in inputs, block[:300]


def test_watermark_reaches_the_scan(spark, sf001):
    source = tables.listing_scrapes(spark, sf001)
    target = source.where(F.col("_scraped_at") < F.lit("2026-01-01T00:00:00Z").cast("timestamp"))
    text = plan(watermark_filter(source, target, "_scraped_at"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(_scraped_at", text)


def test_incremental_listing_source_reads_only_new_scrapes(spark, sf001):
    from wagescope.plans import listings

    build = listings.fact_job_listings_since(tables.listing_scrapes(spark, sf001), tables.fx_rates(spark, sf001))
    text = plan(build(1_767_225_600_000_000))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(_scraped_at", text)


def test_classification_stays_in_generated_code(spark, sf001):
    df = jobs.stg_listings(spark, sf001)
    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    text = buf.getvalue()
    assert "isFinalPlan=true" in text
    assert re.search(r"\*\(\d+\) Project", text) and re.search(r"\*\(\d+\) Filter", text)


def test_pages_past_the_cap_are_not_read_for_ingestion(spark, sf001):
    text = plan(scrape.ingest_rows(tables.listing_pages(spark, sf001), tables.detail_pages(spark, sf001)))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(page_num,10\)", text)


def test_outliers_are_trimmed_without_shuffling_answers_by_country(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.salary_filtered(spark, sf001)
        df.collect()
        text = plan(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    by_country = 0
    for block in re.split(r"\n\(\d+\) ", text):
        if block.startswith("Exchange") and "hashpartitioning(country_code" in block:
            by_country += 1
            inputs = next(line for line in block.splitlines() if line.startswith("Input"))
            assert "response_id" not in inputs and "ResponseId" not in inputs, block[:300]
    assert by_country > 0
    # The histogram and the exact values share the counts of one shuffle.
    assert "ReusedExchange" in text


def test_staging_filters_lower_case_a_title_once_each(spark):
    # Made-up titles.
    titles = ["Senior DATA Engineer", "Dátový analytik", "Vodič", "Java developer", "", None]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(titles)], "offer_id string, title string")
    kept = listings.staging_keep(rows)
    expected = rows.select("offer_id", (classify.is_it_job("title") & (classify.role_family("title") != "Other")).alias("keep"))
    assert {r.offer_id for r in kept.collect()} == {r.offer_id for r in expected.collect() if r.keep} != set()
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("lower(title") == 2
