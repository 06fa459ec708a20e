"""Runnable jobs: each takes a SparkSession and a folder of raw tables.

Every job reads the raw tables it needs from ``data_dir`` (one Parquet
dataset per table), composes the library's operators into one lazy plan and
returns the resulting DataFrame. Jobs that publish a table write it under the
session's warehouse folder, in a sub-folder tied to ``data_dir``, and return
the table read back from what was written.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagescope import schemas
from wagescope.functions import classify, text
from wagescope.functions.rules import ACCEPTED_SALARY_PERIODS, ACCEPTED_TIERS, ROLE_FAMILY_ORDER
from wagescope.operators import incremental, quality
from wagescope.plans import (
    build, history, listing_history as offers, listings, marts, pay_estimates, reports, scrape, survey, survey_years,
)
from wagescope.sources import loads, published, tables
from wagescope.streaming import page_ingest

# Instant at which the registered freshness job grades the sources.
FRESHNESS_AS_OF = "2027-01-07T00:00:00Z"


# ---------------------------------------------------------------- survey side


def _stg(spark, data_dir):
    return survey.stg_survey(survey.survey_snapshot(tables.survey_responses(spark, data_dir)))


def _classified(spark, data_dir):
    return survey.roles_classified(_stg(spark, data_dir), tables.countries(spark, data_dir))


def survey_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current answer of each respondent: the newest delivery, deterministic ties."""
    return survey.survey_snapshot(tables.survey_responses(spark, data_dir))


def valid_response_filter(spark, data_dir):
    """Raw deliveries with pay inside 10,000..500,000 USD and a role answer present."""
    return survey.valid_response_filter(tables.survey_responses(spark, data_dir))


def normalize_country(spark, data_dir):
    """Each distinct survey country label, its lookup name and how many rows carry it."""
    raw = tables.survey_responses(spark, data_dir)
    return (
        raw.groupBy(F.col("Country").alias("country_raw"))
        .agg(F.count("*").alias("respondents"))
        .select("country_raw", text.normalize_country("country_raw").alias("country_name"), "respondents")
    )


def experience_tier(spark, data_dir):
    """Each distinct years-of-experience value with its experience code and seniority tier."""
    raw = tables.survey_responses(spark, data_dir)
    code = classify.experience_code("work_exp")
    return (
        raw.select(F.col("WorkExp").alias("work_exp"))
        .distinct()
        .select("work_exp", code.alias("experience_level_code"))
        .select("work_exp", "experience_level_code",
                classify.tier_from_code("experience_level_code").alias("seniority_tier"))
    )


def join_country(spark, data_dir):
    """Current answers from European countries with code, region and EU flag."""
    snap = survey_current_snapshot(spark, data_dir)
    return survey.country_join_of_snapshot(snap, tables.countries(spark, data_dir))


def stg_survey(spark, data_dir):
    """Staged survey answers: band filter, renamed columns, country, experience code, key."""
    return _stg(spark, data_dir)


def roles_classified(spark, data_dir):
    """European data-role answers with role family and seniority tier."""
    return _classified(spark, data_dir)


def country_percentile_bounds(spark, data_dir):
    """Each country's exact continuous 1st and 99th pay percentiles."""
    return survey.percentile_bounds(_classified(spark, data_dir), ["country_code"])


def salary_filtered(spark, data_dir):
    """Classified answers inside their country's 1st..99th percentile pay band."""
    return survey.salary_filtered(_classified(spark, data_dir))


def trim_outliers_by_country_role(spark, data_dir):
    """Classified answers inside the percentile band of their country and role family."""
    return survey.trim_outliers_by_country_role(_classified(spark, data_dir))


def classify_dev_types(spark, data_dir):
    """Role family of each distinct multi-select role answer, with its row count."""
    raw = tables.survey_responses(spark, data_dir)
    return (
        raw.groupBy(F.col("DevType").alias("dev_type"))
        .agg(F.count("*").alias("respondents"))
        .select("dev_type", classify.role_family("dev_type").alias("role_family"), "respondents")
    )


def country_frequency(spark, data_dir):
    """Respondents per survey country label with their percentage, largest first."""
    return reports.country_frequency(survey_current_snapshot(spark, data_dir))


def currency_mismatch_by_country(spark, data_dir):
    """Per European country, current answers stating a currency other than the country's usual one."""
    return reports.currency_mismatch_by_country(
        survey_current_snapshot(spark, data_dir), tables.countries(spark, data_dir)
    )


def survey_load_waves(spark, data_dir):
    """Per survey load instant: rows, respondents, re-delivered respondents and exact repeats."""
    return reports.survey_load_waves(tables.survey_responses(spark, data_dir))


def check_unique(spark, data_dir):
    """Respondent ids delivered more than once in the raw survey table."""
    return quality.check_unique(tables.survey_responses(spark, data_dir), "ResponseId")


# ------------------------------------------------------------------- the facts


def build_fact_compensation(spark, data_dir, full_refresh=True, raw=None) -> DataFrame:
    """Refresh the compensation fact of ``data_dir`` and return it as written."""
    raw = raw if raw is not None else tables.survey_responses(spark, data_dir)
    rel = survey.survey_pipeline(raw, tables.countries(spark, data_dir), tables.fx_rates(spark, data_dir))
    target = tables.workspace(spark, data_dir, "fact_compensation")
    return incremental.refresh(
        spark, rel["fact_compensation_source"], target, "response_id", "_bq_loaded_at", full_refresh
    )


def compensation(spark, data_dir) -> DataFrame:
    """The rows of the compensation fact, computed from the raw tables without writing anything."""
    raw, countries = tables.survey_responses(spark, data_dir), tables.countries(spark, data_dir)
    return survey.survey_pipeline(raw, countries, tables.fx_rates(spark, data_dir))["fact_compensation_source"]


def job_listings(spark, data_dir) -> DataFrame:
    """The rows of the listing fact, computed from the raw tables without writing anything."""
    raw = tables.listing_scrapes(spark, data_dir)
    return listings.fact_job_listings_since(raw, tables.fx_rates(spark, data_dir))(None)


def build_fact_job_listings(spark, data_dir, full_refresh=True, raw=None, target=None) -> DataFrame:
    """Refresh the listing fact of ``data_dir`` and return it as written."""
    raw = raw if raw is not None else tables.listing_scrapes(spark, data_dir)
    source = listings.fact_job_listings_since(raw, tables.fx_rates(spark, data_dir))
    target = target or tables.workspace(spark, data_dir, "fact_job_listings")
    return incremental.refresh(spark, source, target, "listing_id", "_scraped_at", full_refresh)


def fact_compensation_refresh(spark, data_dir):
    """Rebuild the compensation fact (full refresh) and return the written table."""
    return build_fact_compensation(spark, data_dir, full_refresh=True)


def fact_job_listings_refresh(spark, data_dir):
    """Rebuild the listing fact (full refresh) and return the written table."""
    return build_fact_job_listings(spark, data_dir, full_refresh=True)


# ---------------------------------------------------------------------- marts


def _publish(spark, data_dir, name, df):
    return published.publish_snapshot(df, tables.workspace(spark, data_dir, name))


def build_salary_by_region(spark, data_dir, fact=None):
    fact = fact if fact is not None else build_fact_compensation(spark, data_dir)
    return _publish(spark, data_dir, "salary_by_region", marts.salary_by_region(fact))


def build_job_market_kpis(spark, data_dir, segments=None):
    segments = segments if segments is not None else build_salary_by_region(spark, data_dir)
    # Reading a table back loses its order.
    return marts.order_by_tier(_publish(spark, data_dir, "job_market_kpis", marts.job_market_kpis(segments)))


def salary_by_region(spark, data_dir):
    """Publish pay statistics per region, country, role family and tier (segments of 5+)."""
    return build_salary_by_region(spark, data_dir)


def segment_quantiles_approx(spark, data_dir):
    """Per-segment USD quartiles from a bounded-memory sketch, exact counts."""
    return marts.segment_quantiles_approx(compensation(spark, data_dir))


def job_market_kpis(spark, data_dir):
    """Publish KPIs per role family and tier from the published segments."""
    return build_job_market_kpis(spark, data_dir)


def role_benchmark_rollup(spark, data_dir):
    """Per role family: weighted mean pay, extreme country medians, respondents."""
    return marts.role_benchmark_rollup(marts.job_market_kpis(marts.salary_by_region(compensation(spark, data_dir))))


def listings_vs_benchmark(spark, data_dir):
    """Publish each data-role listing with pay beside its European benchmark."""
    kpis = build_job_market_kpis(spark, data_dir)
    fact = build_fact_job_listings(spark, data_dir)
    return _publish(spark, data_dir, "listings_vs_benchmark", marts.listings_vs_benchmark(fact, kpis))


def dim_country(spark, data_dir):
    """Publish the country dimension."""
    return _publish(spark, data_dir, "dim_country", marts.dim_country(tables.countries(spark, data_dir)))


def dim_role_family(spark, data_dir):
    """Publish the role family dimension from classified (untrimmed) answers."""
    return _publish(spark, data_dir, "dim_role_family", marts.dim_role_family(_classified(spark, data_dir)))


def check_salary_floor(spark, data_dir):
    """Published segments whose USD median is under 15,000."""
    return marts.check_salary_floor(marts.salary_by_region(compensation(spark, data_dir)))


def slice_segments(spark, data_dir, fact=None, regions=None, roles=None, tiers=None, eu_member=True):
    """Segments by region, role, tier and EU membership; by default all of EU member countries."""
    segments = marts.salary_by_region(fact if fact is not None else compensation(spark, data_dir))
    dimension = marts.dim_country(tables.countries(spark, data_dir))
    return marts.slice_segments(segments, dimension, regions, roles, tiers, eu_member)


# -------------------------------------------------------------------- reports


# Reports write nothing. They read `fact`, such as a published one, or else compute its rows. `filters` are those of
# `reports.matching`: regions, roles, tiers and eu_member.


def _fact(spark, data_dir, fact, filters):
    return reports.matching(fact if fact is not None else compensation(spark, data_dir), **filters)


def salary_scorecard(spark, data_dir, fact=None, role=reports.DATA_ENGINEERING, tier="Senior", **filters):
    """Europe-wide median pay of one role and tier, by default of senior data engineers."""
    return reports.salary_scorecard(_fact(spark, data_dir, fact, filters), role, tier)


def median_by_country(spark, data_dir, fact=None, role=None, tier=None, **filters):
    """Median pay per country, by default of all roles and tiers."""
    return reports.median_by_country(_fact(spark, data_dir, fact, filters), role, tier)


def country_role_heatmap(spark, data_dir, fact=None, **filters):
    """Median pay per country and data role family, one column per family."""
    return reports.country_role_heatmap(_fact(spark, data_dir, fact, filters))


def salary_by_year(spark, data_dir, fact=None, **filters):
    """Median pay per survey year."""
    return reports.salary_by_year(_fact(spark, data_dir, fact, filters))


def published_compensation(spark, data_dir) -> DataFrame:
    """The compensation fact as last published, read without computing it anew."""
    fact = published.read_snapshot(spark, tables.workspace(spark, data_dir, "fact_compensation"))
    if fact is None:
        raise LookupError(f"no compensation fact is published for {data_dir}; run fact_compensation_refresh first")
    return fact


def dashboard_extract(spark, data_dir, regions=None, roles=None, tiers=None, eu_member=True):
    """All dashboard charts for one choice of filters, from one read of the published fact."""
    fact = reports.matching(published_compensation(spark, data_dir), regions, roles, tiers, eu_member)
    return reports.dashboard_extract(fact)


def language_pay_premium(spark, data_dir):
    """Median pay by programming language beside that of the role family."""
    return reports.language_pay_premium(compensation(spark, data_dir), survey_current_snapshot(spark, data_dir))


def multi_year_pay_trend(spark, data_dir, years=None):
    """Rebuild the fact of all survey years, or of some, and return how median pay moves between years."""
    answers = survey_years.answers_of_all_years(tables.survey_responses(spark, data_dir), tables.survey_archive(spark, data_dir))
    countries, rates = tables.countries(spark, data_dir), tables.fx_rates(spark, data_dir)
    target = tables.workspace(spark, data_dir, "fact_compensation_years")
    return survey_years.pay_trend(survey_years.refresh_years(spark, answers, countries, rates, target, years))


def remote_work_pay(spark, data_dir):
    """Median pay by place of work in earlier survey years."""
    return survey_years.remote_work_pay(tables.survey_archive(spark, data_dir), tables.countries(spark, data_dir))


def employer_benchmark_gap(spark, data_dir):
    """How far each employer's advertised pay lies from the European benchmark for the same roles."""
    return reports.employer_benchmark_gap(listings_vs_benchmark(spark, data_dir))


def scrape_fill_drift(spark, data_dir):
    """Share of filled values per scrape batch and column, with an alert where it drops."""
    return scrape.scrape_fill_drift(tables.listing_scrapes(spark, data_dir))


def role_rule_audit(spark, data_dir):
    """Which role rules decide, never match, or are overruled, on survey answers and on listing titles."""
    answers = survey_current_snapshot(spark, data_dir).select(F.lit("survey").alias("source"), F.col("DevType").alias("title"))
    offered = latest_scrape_per_offer(spark, data_dir).select(F.lit("listings").alias("source"), "title")
    return reports.role_rule_audit(answers.unionByName(offered), ["survey", "listings"])


def published_pay_changes(spark, data_dir):
    """What the newest survey load changes in the regional pay statistics."""
    raw, countries, rates = (read(spark, data_dir) for read in (tables.survey_responses, tables.countries, tables.fx_rates))
    newest = raw.agg(F.max("_bq_loaded_at")).scalar()
    old, new = (
        marts.salary_by_region(survey.survey_pipeline(log, countries, rates)["fact_compensation_source"])
        for log in (raw.where(F.col("_bq_loaded_at") < newest), raw)
    )
    return reports.published_pay_changes(old, new)


def world_pay_index(spark, data_dir):
    """Pay level of every country worldwide beside Europe's for the same roles and tiers."""
    return reports.world_pay_index(_stg(spark, data_dir), tables.countries(spark, data_dir))


def segment_pay_estimates(spark, data_dir):
    """Estimated median pay of every country, role family and tier; publishes how far the estimates are off."""
    fact = build_fact_compensation(spark, data_dir)
    _publish(spark, data_dir, "segment_pay_errors", pay_estimates.estimate_errors(spark, fact))
    roles = marts.dim_role_family(_classified(spark, data_dir))
    return pay_estimates.segment_pay_estimates(spark, fact, marts.dim_country(tables.countries(spark, data_dir)), roles)


def listing_pay_by_city(spark, data_dir):
    """Median advertised yearly EUR pay per city and role family (5+ paid listings)."""
    return reports.listing_pay_by_city(job_listings(spark, data_dir))


def listing_pay_trend(spark, data_dir):
    """Monthly median advertised yearly EUR pay per role family over every scrape."""
    return reports.listing_pay_trend(tables.listing_scrapes(spark, data_dir), tables.fx_rates(spark, data_dir))


def remote_share_by_role(spark, data_dir):
    """Share of remote listings per role family and seniority."""
    return reports.remote_share_by_role(job_listings(spark, data_dir))


# ------------------------------------------------------------------- listings


def listing_history(spark, data_dir, full_refresh=True):
    """Publish each offer's content versions with the span in which each was shown."""
    target = tables.workspace(spark, data_dir, "listing_history")
    return offers.refresh_history(spark, tables.listing_scrapes(spark, data_dir), target, full_refresh)


def listing_time_online(spark, data_dir):
    """Days that offers stay listed per role family and seniority, beside the European benchmark."""
    kpis = marts.job_market_kpis(marts.salary_by_region(compensation(spark, data_dir)))
    return offers.time_online(tables.listing_scrapes(spark, data_dir), kpis)


def distinct_vacancies(spark, data_dir):
    """Real vacancies, with offers that an employer posts again under new ids joined."""
    return offers.distinct_vacancies(tables.listing_scrapes(spark, data_dir))


def latest_scrape_per_offer(spark, data_dir):
    """Newest scrape of every raw offer id, before any filter."""
    return listings.latest_scrape_per_offer(tables.listing_scrapes(spark, data_dir))


def stg_listings(spark, data_dir):
    """Staged listings: newest scrape per offer, IT data roles, parsed pay and location."""
    return listings.stg_listings(tables.listing_scrapes(spark, data_dir))


def salary_text_parse(spark, data_dir):
    """Pay period and amounts of every distinct pay text."""
    return listings.salary_text_parse(tables.listing_scrapes(spark, data_dir))


def location_parse(spark, data_dir):
    """Remote flag and city of every distinct location text."""
    return listings.location_parse(tables.listing_scrapes(spark, data_dir))


def classify_listing_titles(spark, data_dir):
    """IT flag, role family and seniority of every distinct listing title."""
    return listings.classify_listing_titles(tables.listing_scrapes(spark, data_dir))


def listing_key_collisions(spark, data_dir):
    """Offer numbers that several raw id texts map to."""
    return listings.listing_key_collisions(tables.listing_scrapes(spark, data_dir))


def check_not_null(spark, data_dir):
    """Raw listing rows without an offer id."""
    return quality.check_not_null(tables.listing_scrapes(spark, data_dir), "offer_id")


def check_accepted_values(spark, data_dir):
    """Staged and classified values outside their allowed lists."""
    stg = listings.stg_listings(tables.listing_scrapes(spark, data_dir))
    classified = _classified(spark, data_dir)
    parts = [
        ("stg_listings", stg, "salary_period", ACCEPTED_SALARY_PERIODS),
        ("roles_classified", classified, "role_family", ROLE_FAMILY_ORDER),
        ("roles_classified", classified, "seniority_tier", ACCEPTED_TIERS),
    ]
    out = None
    for relation, df, col, values in parts:
        found = quality.check_accepted_values(df, col, values).select(
            F.lit(relation).alias("relation"), F.lit(col).alias("column_name"), "value", "rows"
        )
        out = found if out is None else out.unionByName(found)
    return out


def source_freshness(spark, data_dir, as_of=FRESHNESS_AS_OF):
    """Staleness grade of the survey (400/800 days) and the listing log (3/7 days)."""
    return quality.source_freshness(
        spark,
        [
            ("survey_responses", tables.survey_responses(spark, data_dir), "_bq_loaded_at", 400, 800),
            ("listing_scrapes", tables.listing_scrapes(spark, data_dir), "_scraped_at", 3, 7),
        ],
        as_of,
    )


# -------------------------------------------------------------- incremental runs


def stale_fact_rows(spark, data_dir):
    """Listing fact rows where batch-by-batch maintenance differs from a full rebuild."""
    return history.stale_fact_rows(tables.listing_scrapes(spark, data_dir), tables.fx_rates(spark, data_dir))


def stale_compensation_rows(spark, data_dir):
    """Compensation fact rows where wave-by-wave maintenance differs from a full rebuild."""
    return history.stale_compensation_rows(
        tables.survey_responses(spark, data_dir),
        tables.countries(spark, data_dir),
        tables.fx_rates(spark, data_dir),
    )


# --------------------------------------------------------------- stored pages


def extract_listing_cards(spark, data_dir):
    """Job cards parsed from every stored search-result page."""
    return scrape.extract_listing_cards(tables.listing_pages(spark, data_dir))


def canonical_listing_url(spark, data_dir):
    """Each distinct extracted card link with its canonical listing URL."""
    return scrape.canonical_listing_url(extract_listing_cards(spark, data_dir))


def extract_contact_names(spark, data_dir):
    """Recruiter name from each stored detail page, per batch stamp and URL."""
    return scrape.extract_contact_names(tables.detail_pages(spark, data_dir))


def trim_page_chain(spark, data_dir):
    """Stored result pages a crawl of each batch would have reached."""
    return scrape.trim_page_chain(tables.listing_pages(spark, data_dir))


def scrape_batch_report(spark, data_dir):
    """Per stored scrape batch: listing rows, missing detail pages and why the crawl ended."""
    return scrape.scrape_batch_report(tables.listing_pages(spark, data_dir), tables.detail_pages(spark, data_dir))


def attach_contacts(spark, data_dir):
    """Cards of the reached pages with the recruiter name of their detail page."""
    cards = scrape.cards_with_contacts(tables.listing_pages(spark, data_dir), tables.detail_pages(spark, data_dir))
    return cards.select("_scraped_at", "page_num", "card_pos", "url", "contact_name")


def ingest_pages(spark, data_dir, log_path):
    """Append the rows of the stored pages to the raw listing log at ``log_path`` and return the log.

    A scrape batch already in the log is not appended again. The commit log
    keeps the number of rows of each batch; ``published.appended_rows`` reads it.
    """
    page_ingest.apply_page_batch(tables.listing_pages(spark, data_dir), tables.detail_pages(spark, data_dir), log_path)
    return published.read_appends(spark, log_path, schemas.LISTING_RAW)


def _new_log(spark, data_dir, name):
    # Each run appends to a log of its own, so its result reflects this run only.
    return tables.workspace(spark, data_dir, f"{name}/log-{uuid.uuid4().hex[:12]}")


def scrape_page_ingest(spark, data_dir):
    """Turn stored pages into raw listing rows appended to a raw listing log."""
    return ingest_pages(spark, data_dir, _new_log(spark, data_dir, "page_ingest"))


def daily_listing_refresh(spark, data_dir):
    """Ingest stored pages into the raw log, then refresh the listing fact incrementally."""
    target = tables.workspace(spark, data_dir, "daily/fact_job_listings")
    log = _new_log(spark, data_dir, "daily")
    base = tables.listing_scrapes(spark, data_dir)
    build_fact_job_listings(spark, data_dir, full_refresh=True, raw=base, target=target)
    appended = ingest_pages(spark, data_dir, log)
    combined = base.unionByName(appended)
    return build_fact_job_listings(spark, data_dir, full_refresh=False, raw=combined, target=target)


def survey_reload_refresh(spark, data_dir, at=None):
    """Reload the survey (every row restamped at ``at``) and refresh the fact incrementally.

    ``at`` defaults to one day after the newest load stamp in the table.
    """
    raw = tables.survey_responses(spark, data_dir)
    target = tables.workspace(spark, data_dir, "reload/fact_compensation")
    rel = survey.survey_pipeline(raw, tables.countries(spark, data_dir), tables.fx_rates(spark, data_dir))
    incremental.refresh(spark, rel["fact_compensation_source"], target, "response_id", "_bq_loaded_at", True)
    if at is None:
        newest = incremental.newest_stamp_micros(raw, "_bq_loaded_at")
        at_col = F.timestamp_micros(F.lit(newest + 86_400_000_000))
    else:
        at_col = F.lit(at).cast("timestamp")
    reloaded = loads.overwrite_raw(loads.stamp_batch(raw, "_bq_loaded_at", at_col),
                                   tables.workspace(spark, data_dir, "reload/survey_responses"))
    rel2 = survey.survey_pipeline(reloaded, tables.countries(spark, data_dir), tables.fx_rates(spark, data_dir))
    return incremental.refresh(spark, rel2["fact_compensation_source"], target, "response_id", "_bq_loaded_at")


# ------------------------------------------------------------------ the build


def _build(spark, data_dir, full_refresh):
    return build.build_models(
        spark,
        tables.survey_responses(spark, data_dir),
        tables.listing_scrapes(spark, data_dir),
        tables.countries(spark, data_dir),
        tables.fx_rates(spark, data_dir),
        lambda name: tables.workspace(spark, data_dir, f"build/{name}"),
        full_refresh,
    )


def quality_report(spark, data_dir, enforce=True):
    """Grade every check of the quality suite over a first-run build; with ``enforce`` a failed one raises."""
    report = _publish(spark, data_dir, "build/quality_report", build.quality_suite(_build(spark, data_dir, True)))
    if enforce:
        build.enforce_quality(report)
    return report


def full_model_build(spark, data_dir, full_refresh=True, enforce=True, as_of=FRESHNESS_AS_OF):
    """Build every relation in dependency order, run the quality suite, return row counts.

    By default both facts are rebuilt, so the counts are those of a first run;
    with ``full_refresh=False`` they are refreshed incrementally from what an
    earlier build wrote.

    The graded quality report, and the sources' freshness at ``as_of``, are
    published beside the relations. A failed error-status check then raises,
    unless ``enforce`` is off.
    """
    rel = _build(spark, data_dir, full_refresh)
    _publish(spark, data_dir, "build/source_freshness", source_freshness(spark, data_dir, as_of))
    report = _publish(spark, data_dir, "build/quality_report", build.quality_suite(rel))
    if enforce:
        build.enforce_quality(report)
    return build.row_counts(rel)


def quality_grades(spark, data_dir):
    """The graded quality report, whatever it says."""
    return quality_report(spark, data_dir, enforce=False)


def built_row_counts(spark, data_dir):
    """Row counts of a first-run build, whatever its quality report says."""
    return full_model_build(spark, data_dir, enforce=False)
