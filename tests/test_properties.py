"""Properties that hold whatever the data's layout: partitioning, replays, personal data."""

import tempfile
import uuid

from tests.compare import rows_equal
from wagescope import jobs, schemas
from wagescope.plans import history, listings, marts, survey
from wagescope.sources import published, tables
from wagescope.streaming.listing_upsert import apply_listing_batch


def test_results_do_not_depend_on_partitioning(spark, odd):
    raw = tables.survey_responses(spark, odd)
    countries, rates = tables.countries(spark, odd), tables.fx_rates(spark, odd)
    base = survey.survey_pipeline(raw, countries, rates)["fact_compensation_source"]
    shuffled = survey.survey_pipeline(raw.repartition(17), countries, rates)["fact_compensation_source"]
    ok, why = rows_equal(marts.salary_by_region(base).collect(), marts.salary_by_region(shuffled).collect())
    assert ok, why
    scr = tables.listing_scrapes(spark, odd)
    ok, why = rows_equal(listings.stg_listings(scr).collect(), listings.stg_listings(scr.repartition(11)).collect())
    assert ok, why


def test_no_personal_data_after_the_raw_layer(spark, sf0001):
    for df in (jobs.stg_listings(spark, sf0001), jobs.fact_job_listings_refresh(spark, sf0001),
               jobs.listings_vs_benchmark(spark, sf0001)):
        assert "contact_name" not in df.columns
    assert schemas.STG_LISTINGS_COLUMNS == jobs.stg_listings(spark, sf0001).columns


def test_replayed_stream_batch_changes_nothing(spark, sf0001):
    raw = tables.listing_scrapes(spark, sf0001)
    rates = tables.fx_rates(spark, sf0001)
    target = f"{tempfile.mkdtemp(prefix='wagescope-stream-')}/{uuid.uuid4().hex}"
    apply_listing_batch(raw, rates, target)
    first = published.read_snapshot(spark, target).collect()
    versions = len(published.commits(spark, target))
    apply_listing_batch(raw, rates, target)
    assert len(published.commits(spark, target)) == versions
    ok, why = rows_equal(published.read_snapshot(spark, target).collect(), first)
    assert ok, why
    expected = history.incremental_listing_fact(raw, rates).select(*published.read_snapshot(spark, target).columns)
    ok, why = rows_equal(first, expected.collect())
    assert ok, why


def test_quality_suite_finds_planted_faults(spark, sf0001):
    from wagescope.plans.build import quality_suite
    from pyspark.sql import functions as F

    rel = {name: getattr(jobs, name)(spark, sf0001) for name in ("stg_survey", "stg_listings", "roles_classified",
                                                                 "salary_filtered", "dim_country", "dim_role_family")}
    rel["survey_responses"] = tables.survey_responses(spark, sf0001)
    rel["listing_scrapes"] = tables.listing_scrapes(spark, sf0001)
    rel["dim_seniority"] = marts.dim_seniority(spark)
    rel["fact_compensation"] = jobs.fact_compensation_refresh(spark, sf0001)
    rel["fact_job_listings"] = jobs.fact_job_listings_refresh(spark, sf0001)
    rel["salary_by_region"] = jobs.salary_by_region(spark, sf0001)
    clean = {(r.relation, r.check_name, r.column_name): r.failures for r in quality_suite(rel).collect()}
    # Plant a repeated key and an unknown tier.
    rel["fact_compensation"] = rel["fact_compensation"].unionByName(rel["fact_compensation"].limit(1))
    rel["roles_classified"] = rel["roles_classified"].withColumn(
        "seniority_tier", F.when(F.col("seniority_tier") == "Mid", "Medior").otherwise(F.col("seniority_tier")))
    dirty = {(r.relation, r.check_name, r.column_name): r for r in quality_suite(rel).collect()}
    assert clean[("fact_compensation", "unique", "response_id")] == 0
    assert dirty[("fact_compensation", "unique", "response_id")].failures == 1
    assert dirty[("fact_compensation", "unique", "response_id")].status == "error"
    assert dirty[("roles_classified", "accepted_values", "seniority_tier")].failures == 1


def test_enforced_build_fails_on_error_checks(spark, sf0001):
    import pytest

    from wagescope.plans.build import DataQualityError

    with pytest.raises(DataQualityError, match="stg_survey.country_name not_null"):
        jobs.full_model_build(spark, sf0001)


def test_incremental_build_after_a_first_run_changes_no_counts(spark, sf0001):
    first = {r.relation: r.row_count for r in jobs.built_row_counts(spark, sf0001).collect()}
    again = {r.relation: r.row_count for r in jobs.full_model_build(spark, sf0001, full_refresh=False, enforce=False).collect()}
    assert first == again


def test_repeating_a_reload_changes_nothing(spark, sf0001):
    at = "2027-02-01T00:00:00Z"
    first = jobs.survey_reload_refresh(spark, sf0001, at=at).collect()
    again = jobs.survey_reload_refresh(spark, sf0001, at=at).collect()
    ok, why = rows_equal(first, again)
    assert ok, why
    assert {r._bq_loaded_at.isoformat()[:10] for r in first} >= {"2027-02-01"}
