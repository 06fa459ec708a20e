"""Offer versions, survey years, pay estimates and crawl reports, on small made-up rows and by literal walks."""

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_equal
from tests.test_pages import render
from wagescope import jobs, schemas
from wagescope.operators.pages import parse_result_page
from wagescope.plans import listing_history, pay_estimates, reports, scrape, survey, survey_years
from wagescope.sources import tables
from wagescope.sources.published import commits

T0 = datetime.datetime(2026, 1, 1, 6, 0, tzinfo=datetime.timezone.utc)


def day(n):
    return T0 + datetime.timedelta(days=n)


def test_versions_of_made_up_offers(spark):
    shown = [("7", "Dev", 0), ("7", "Dev", 1), ("7", "Dev", 1), ("7", None, 2), ("7", None, 5), ("7", "Dev", 6), ("07", "Dev", 6), (None, "x", 1)]
    rows = [(offer, title, "C", "L", None, "dnes", "u", f"Person {n}", day(n)) for offer, title, n in shown]  # made-up names
    found = listing_history.offer_versions(spark.createDataFrame(rows, schemas.LISTING_RAW))
    assert "contact_name" not in found.columns
    got = [(r.offer_id, r.version, r.title, r.n_scrapes, r.valid_to is None) for r in found.orderBy("offer_id", "version").collect()]
    assert got == [("07", 1, "Dev", 1, True), ("7", 1, "Dev", 2, False), ("7", 2, None, 2, False), ("7", 3, "Dev", 1, True)]


def test_history_carried_on_equals_one_built_at_once(spark, odd):
    raw = tables.listing_scrapes(spark, odd)
    path = tempfile.mkdtemp(prefix="wagescope-history-")
    for until in ("2025-09-01", "2026-02-01", "2027-06-01", "2027-07-01"):
        table = listing_history.refresh_history(spark, raw.where(F.col("_scraped_at") < F.lit(until).cast("timestamp")), path)
    ok, why = rows_equal(table.collect(), listing_history.offer_versions(raw).collect())
    assert ok, why
    assert len(commits(spark, path)) == 3  # nothing new in the last run


def test_a_year_is_refreshed_alone(spark, odd):
    path = tempfile.mkdtemp(prefix="wagescope-years-")
    answers = survey_years.answers_of_all_years(tables.survey_responses(spark, odd), tables.survey_archive(spark, odd))
    lookups = tables.countries(spark, odd), tables.fx_rates(spark, odd)
    whole = survey_years.refresh_years(spark, answers, *lookups, path)
    assert whole.groupBy("work_year", "response_id").count().where("count > 1").count() == 0
    before = {r.work_year: r["count"] for r in whole.groupBy("work_year").count().collect()}
    assert set(before) == {2022, 2023, 2024, 2025}
    fewer = answers.where("SurveyYear <> 2023 OR ResponseId % 2 = 0")
    after = survey_years.refresh_years(spark, fewer, *lookups, path, years=[2023])
    now = {r.work_year: r["count"] for r in after.groupBy("work_year").count().collect()}
    assert now[2023] < before[2023] and {y: n for y, n in now.items() if y != 2023} == {y: n for y, n in before.items() if y != 2023}


def test_estimates_beat_the_overall_median_on_respondents_left_out(spark, sf001):
    fact = jobs.compensation(spark, sf001)
    errors = {r.estimate: r.mean_error for r in pay_estimates.estimate_errors(spark, fact).collect()}
    assert errors["all"] <= 0.9 * errors["median"] and errors["left_out"] <= 0.9 * errors["median"]
    assert errors["all"] < errors["left_out"]
    found = jobs.segment_pay_estimates(spark, sf001)
    n = tables.countries(spark, sf001).count() * 5 * 4
    assert found.count() == n and found.where("expected_salary_usd BETWEEN 10000 AND 500000").count() == n
    answered = fact.where("seniority_tier <> 'Unknown'").count()
    assert found.agg(F.sum("respondent_count")).first()[0] == answered


def test_estimates_without_any_respondent(spark, sf0001):
    fact = jobs.compensation(spark, sf0001).limit(0)
    roles = spark.createDataFrame([("Data Science",)], "role_family string")
    found = pay_estimates.segment_pay_estimates(spark, fact, tables.countries(spark, sf0001), roles)
    assert found.where("respondent_count = 0 AND expected_salary_usd BETWEEN 10000 AND 500000").count() == 43 * 4


def test_dashboard_needs_a_published_fact(spark, sf001, tmp_path):
    with pytest.raises(LookupError, match="no compensation fact"):
        jobs.dashboard_extract(spark, str(tmp_path))


def test_dashboard_filters_hold_for_every_chart(spark, sf001):
    jobs.build_fact_compensation(spark, sf001)
    chosen = jobs.dashboard_extract(spark, sf001, regions=["Western Europe"], tiers=["Senior", "Mid"], eu_member=None)
    rows = jobs.published_compensation(spark, sf001).where("eu_region = 'Western Europe' AND seniority_tier IN ('Senior', 'Mid')")
    year = chosen.where("chart = 'year'").collect()
    assert sum(r.respondent_count for r in year) == rows.count()
    assert {r.seniority_tier for r in chosen.where("chart = 'scorecard'").collect()} == {"Senior", "Mid"}
    everyone = jobs.dashboard_extract(spark, sf001, eu_member=None).where("chart = 'country'")
    columns = ["country_name", "respondent_count", "median_salary_usd"]
    ok, why = rows_equal(everyone.select(*columns).collect(), jobs.median_by_country(spark, sf001).select(*columns).collect())
    assert ok, why


def test_crawl_reports_equal_a_literal_walk(spark, odd):
    pages, details = {}, {}
    for row in tables.listing_pages(spark, odd).collect():
        key = row._scraped_at, row.page_num
        pages[key] = min(pages.get(key, row.html), row.html)
    details = {(r._scraped_at, r.url) for r in tables.detail_pages(spark, odd).select("_scraped_at", "url").collect()}
    wanted = {}
    for stamp in {stamp for stamp, _ in pages}:
        n, rows, missing, reason = 0, 0, 0, None
        while reason is None:
            if n == 10:
                reason = "page cap"
            elif (stamp, n + 1) not in pages:
                reason = "missing page"
            else:
                cards, more = parse_result_page(pages[stamp, n + 1])
                if not cards:
                    reason = "empty page"
                else:
                    n, rows = n + 1, rows + len(cards)
                    urls = [scrape.DEFAULT_BASE_URL + c["href"].split("?")[0] for c in cards if c["href"]]
                    missing += sum((stamp, url) not in details for url in urls)
                    reason = None if more else "last page"
        wanted[stamp] = (n, rows, missing, reason)
    found = jobs.scrape_batch_report(spark, odd).collect()
    assert {r._scraped_at: (r.pages_kept, r.rows_appended, r.rows_without_detail, r.stop_reason) for r in found} == wanted
    log = jobs.scrape_page_ingest(spark, odd)
    assert sum(r.rows_appended for r in found) == log.count()
    assert sum(r.rows_with_contact for r in found) == log.where("contact_name IS NOT NULL").count()


def test_of_differing_copies_of_a_page_the_first_text_counts(spark):
    card = {"title": "Data Engineer", "href": "/o/1", "company": "C", "location": "L", "pay": None, "age": "dnes", "id": "1"}
    for titles in (["B", "A"], ["A", "B"]):
        rows = [(T0, 1, render([card | {"title": t}] * (1 + (t == "A")), False)) for t in titles]
        kept = scrape.trim_page_chain(spark.createDataFrame(rows, schemas.LISTING_PAGES)).collect()
        assert [r.n_cards for r in kept] == [2]


def test_vacancies_posted_again(spark):
    # Made-up offers: employer, city, first and last day online. A chain with gaps of 25, 30 and 31 days, then a long run.
    shown = [("A", "X", 0, 10), ("A", "X", 35, 36), ("A", "X", 66, 66), ("A", "X", 97, 97), ("A", None, 5, 5), ("A", None, 6, 6),
             ("B", "X", 0, 200), ("B", "X", 50, 60), ("B", "X", 230, 231), ("B", "X", 262, 262), (None, "X", 0, 1)]
    rows = [(str(n), "Data Engineer", company, city, None, "dnes", "u", None, day(at))
            for n, (company, city, *days) in enumerate(shown, 1) for at in days]
    found = listing_history.distinct_vacancies(spark.createDataFrame(rows, schemas.LISTING_RAW)).collect()
    got = {(r.company_name, r.location_city, r.first_seen.timestamp(), r.last_seen.timestamp(), r.n_offers) for r in found}
    expected = [("A", "X", 0, 66, 3), ("A", "X", 97, 97, 1), ("A", None, 5, 6, 2), ("B", "X", 0, 231, 3), ("B", "X", 262, 262, 1)]
    assert got == {(company, city, day(a).timestamp(), day(b).timestamp(), n) for company, city, a, b, n in expected}
    assert len(found) == len(expected)


def test_rules_that_overrule_others(spark):
    titles = ["Data Engineer, ETL", "ETL and database", "DBA", "Gardener", None]
    rows = spark.createDataFrame([("made-up", title) for title in titles], "source string, title string")
    found = {(r.source, r.substring): (r.matched, r.decided, r.overruled) for r in reports.role_rule_audit(rows, ["made-up", "none"]).collect()}
    hits = {"data engineer": (1, 1, 0), "etl": (2, 1, 0), "database": (1, 0, 1), "dba": (1, 1, 0)}
    assert {rule: counts for (source, rule), counts in found.items() if any(counts)} == hits
    assert len(found) == 2 * 47


def test_europe_as_a_whole_has_pay_index_100(spark, sf001):
    staged = survey.stg_survey(survey.survey_snapshot(tables.survey_responses(spark, sf001)))
    found = reports.world_pay_index(staged, tables.countries(spark, sf001), min_rows=1)
    earned = F.col("avg_salary_usd") * F.col("respondent_count")
    total, usual = found.where("eu_region IS NOT NULL").agg(F.sum(earned), F.sum(100 * earned / F.col("pay_index"))).first()
    assert abs(total / usual - 1) < 1e-9
