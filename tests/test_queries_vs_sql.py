"""Every query with a SQL statement of its result matches DuckDB, on clean and on odd rows."""

import pytest

from tests.compare import check_against_sql
from wagescope import jobs
from wagescope.plans import expected_sql as ref
from wagescope.plans import history
from wagescope.sources import tables


def _dashboard(spark, data_dir):
    jobs.build_fact_compensation(spark, data_dir)
    return jobs.dashboard_extract(spark, data_dir)


def _incremental_listing_fact(spark, data_dir):
    return history.incremental_listing_fact(tables.listing_scrapes(spark, data_dir), tables.fx_rates(spark, data_dir))


CASES = {
    "survey_current_snapshot": (jobs.survey_current_snapshot, ref.SURVEY_SNAPSHOT_SQL),
    "valid_response_filter": (jobs.valid_response_filter, ref.VALID_RESPONSE_FILTER_SQL),
    "normalize_country": (jobs.normalize_country, ref.NORMALIZE_COUNTRY_SQL),
    "experience_tier": (jobs.experience_tier, ref.EXPERIENCE_TIER_SQL),
    "join_country": (jobs.join_country, ref.JOIN_COUNTRY_SQL),
    "stg_survey": (jobs.stg_survey, ref.STG_SURVEY_SQL),
    "roles_classified": (jobs.roles_classified, ref.ROLES_CLASSIFIED_SQL),
    "country_percentile_bounds": (jobs.country_percentile_bounds, ref.COUNTRY_PERCENTILE_BOUNDS_SQL),
    "salary_filtered": (jobs.salary_filtered, ref.SALARY_FILTERED_SQL),
    "trim_outliers_by_country_role": (jobs.trim_outliers_by_country_role, ref.TRIM_OUTLIERS_BY_COUNTRY_ROLE_SQL),
    "classify_dev_types": (jobs.classify_dev_types, ref.CLASSIFY_DEV_TYPES_SQL),
    "country_frequency": (jobs.country_frequency, ref.COUNTRY_FREQUENCY_SQL),
    "check_unique": (jobs.check_unique, ref.CHECK_UNIQUE_SQL),
    "fact_compensation_refresh": (jobs.fact_compensation_refresh, ref.FACT_COMPENSATION_SQL),
    "fact_job_listings_refresh": (jobs.fact_job_listings_refresh, ref.FACT_JOB_LISTINGS_SQL),
    "salary_by_region": (jobs.salary_by_region, ref.SALARY_BY_REGION_SQL),
    "job_market_kpis": (jobs.job_market_kpis, ref.JOB_MARKET_KPIS_SQL),
    "role_benchmark_rollup": (jobs.role_benchmark_rollup, ref.ROLE_BENCHMARK_ROLLUP_SQL),
    "listings_vs_benchmark": (jobs.listings_vs_benchmark, ref.LISTINGS_VS_BENCHMARK_SQL),
    "dim_country": (jobs.dim_country, ref.DIM_COUNTRY_SQL),
    "dim_role_family": (jobs.dim_role_family, ref.DIM_ROLE_FAMILY_SQL),
    "check_salary_floor": (jobs.check_salary_floor, ref.CHECK_SALARY_FLOOR_SQL),
    "slice_segments": (jobs.slice_segments, ref.SLICE_SEGMENTS_SQL),
    "salary_scorecard": (jobs.salary_scorecard, ref.SALARY_SCORECARD_SQL),
    "median_by_country": (jobs.median_by_country, ref.MEDIAN_BY_COUNTRY_SQL),
    "country_role_heatmap": (jobs.country_role_heatmap, ref.COUNTRY_ROLE_HEATMAP_SQL),
    "salary_by_year": (jobs.salary_by_year, ref.SALARY_BY_YEAR_SQL),
    "latest_scrape_per_offer": (jobs.latest_scrape_per_offer, ref.LATEST_SCRAPE_PER_OFFER_SQL),
    "stg_listings": (jobs.stg_listings, ref.STG_LISTINGS_SQL),
    "salary_text_parse": (jobs.salary_text_parse, ref.SALARY_TEXT_PARSE_SQL),
    "location_parse": (jobs.location_parse, ref.LOCATION_PARSE_SQL),
    "classify_listing_titles": (jobs.classify_listing_titles, ref.CLASSIFY_LISTING_TITLES_SQL),
    "listing_key_collisions": (jobs.listing_key_collisions, ref.LISTING_KEY_COLLISIONS_SQL),
    "check_not_null": (jobs.check_not_null, ref.CHECK_NOT_NULL_SQL),
    "check_accepted_values": (jobs.check_accepted_values, ref.CHECK_ACCEPTED_VALUES_SQL),
    "source_freshness": (jobs.source_freshness, ref.SOURCE_FRESHNESS_SQL),
    "listing_pay_by_city": (jobs.listing_pay_by_city, ref.LISTING_PAY_BY_CITY_SQL),
    "remote_share_by_role": (jobs.remote_share_by_role, ref.REMOTE_SHARE_BY_ROLE_SQL),
    "stale_fact_rows": (jobs.stale_fact_rows, ref.STALE_FACT_ROWS_SQL),
    "incremental_listing_fact": (_incremental_listing_fact, ref.LISTING_STREAM_UPSERT_SQL),
    "quality_report": (jobs.quality_grades, ref.QUALITY_REPORT_SQL),
    "full_model_build": (jobs.built_row_counts, ref.FULL_MODEL_BUILD_SQL),
    "survey_reload_refresh": (jobs.survey_reload_refresh, ref.SURVEY_RELOAD_REFRESH_SQL),
    "stale_compensation_rows": (jobs.stale_compensation_rows, ref.STALE_COMPENSATION_ROWS_SQL),
    "currency_mismatch_by_country": (jobs.currency_mismatch_by_country, ref.CURRENCY_MISMATCH_BY_COUNTRY_SQL),
    "survey_load_waves": (jobs.survey_load_waves, ref.SURVEY_LOAD_WAVES_SQL),
    "dashboard_extract": (_dashboard, ref.DASHBOARD_EXTRACT_SQL),
    "multi_year_pay_trend": (jobs.multi_year_pay_trend, ref.MULTI_YEAR_PAY_TREND_SQL),
    "listing_history": (jobs.listing_history, ref.LISTING_HISTORY_SQL),
    "listing_time_online": (jobs.listing_time_online, ref.LISTING_TIME_ONLINE_SQL),
    "language_pay_premium": (jobs.language_pay_premium, ref.LANGUAGE_PAY_PREMIUM_SQL),
    "remote_work_pay": (jobs.remote_work_pay, ref.REMOTE_WORK_PAY_SQL),
    "employer_benchmark_gap": (jobs.employer_benchmark_gap, ref.EMPLOYER_BENCHMARK_GAP_SQL),
    "scrape_fill_drift": (jobs.scrape_fill_drift, ref.SCRAPE_FILL_DRIFT_SQL),
    "distinct_vacancies": (jobs.distinct_vacancies, ref.DISTINCT_VACANCIES_SQL),
    "role_rule_audit": (jobs.role_rule_audit, ref.ROLE_RULE_AUDIT_SQL),
    "published_pay_changes": (jobs.published_pay_changes, ref.PUBLISHED_PAY_CHANGES_SQL),
    "world_pay_index": (jobs.world_pay_index, ref.WORLD_PAY_INDEX_SQL),
    "listing_pay_trend": (jobs.listing_pay_trend, ref.LISTING_PAY_TREND_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_sf001(spark, sf001, name):
    fn, sql = CASES[name]
    check_against_sql(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd, name):
    fn, sql = CASES[name]
    check_against_sql(fn(spark, odd), sql, odd)


def test_daily_listing_refresh_against_sql(spark, sf001):
    """The daily run equals: first-run fact, then staged rows of the combined log newer than its mark merged."""
    from tests.compare import duck, rows_equal

    result = jobs.daily_listing_refresh(spark, sf001)
    ingested = jobs.scrape_page_ingest(spark, sf001).toPandas()
    con = duck(sf001)
    con.register("ingested_rows", ingested)
    con.execute("DROP VIEW listing_scrapes")
    con.execute(f"CREATE VIEW original_scrapes AS SELECT * FROM read_parquet('{sf001}/listing_scrapes.parquet')")
    con.execute("CREATE VIEW listing_scrapes AS SELECT * FROM original_scrapes UNION ALL "
                "SELECT offer_id, title, company, location, salary_text, posted_relative, url, contact_name, "
                "CAST(_scraped_at AS TIMESTAMPTZ) FROM ingested_rows")
    first = ref.with_ctes(ref.suffixed(ref.LISTING_CTES, ref.LISTING_NAMES, "_0", "FROM listing_scrapes)",
                                       "FROM original_scrapes)"))
    combined = ref.suffixed(ref.LISTING_CTES, ref.LISTING_NAMES, "_1")
    sql = first.rstrip() + "," + combined.strip() + """,
mark AS (SELECT max(_scraped_at) AS m FROM fact_job_listings_0),
changes AS (SELECT * FROM fact_job_listings_1 WHERE _scraped_at > (SELECT m FROM mark))
SELECT * FROM changes
UNION ALL
SELECT * FROM fact_job_listings_0 WHERE listing_id NOT IN (SELECT listing_id FROM changes)"""
    ok, why = rows_equal([tuple(r) for r in result.collect()], con.execute(sql).fetchall())
    assert ok, why
