"""Roll-ups compound rounding and suppression; the benchmark falls back from tier to role."""

import datetime

from pyspark.sql import functions as F

from wagescope import jobs, schemas
from wagescope.plans import marts

SEG = ("eu_region string, country_name string, role_family string, seniority_tier string, "
       "respondent_count long, avg_salary_usd double, median_salary_usd double")


def _segments(spark):
    rows = [
        ("Western Europe", "Germany", "Data Engineering", "Senior", 5, 80000.0, 78000.0),
        ("Western Europe", "France", "Data Engineering", "Senior", 6, 60000.0, 59000.0),
        ("Western Europe", "Germany", "Data Engineering", "Mid", 5, 50000.0, 49000.0),
    ]
    return spark.createDataFrame(rows, SEG)


def test_kpis_and_role_rollup(spark):
    kpis = marts.job_market_kpis(_segments(spark))
    got = {(r.role_family, r.seniority_tier): r for r in kpis.collect()}
    senior = got[("Data Engineering", "Senior")]
    assert (senior.total_respondents, senior.weighted_avg_salary_usd) == (11, 69091.0)
    assert (senior.min_country_median_usd, senior.max_country_median_usd, senior.salary_spread_usd) == (59000.0, 78000.0, 19000.0)
    role = marts.role_benchmark_rollup(kpis).first()
    assert (role.avg_salary_usd, role.respondent_count) == (63125.0625, 16)
    assert [r.seniority_tier for r in kpis.collect()] == ["Mid", "Senior"]


def test_benchmark_fallback_and_drop(spark):
    kpis = marts.job_market_kpis(_segments(spark))
    day = datetime.date(2026, 1, 5)
    rows = [
        ("a", 1, "u", "t", "Data Engineering", "Senior", "c", "x", False, 30000.0, None, 36000.0, None, day),
        ("b", 2, "u", "t", "Data Engineering", "Junior", "c", "x", False, 30000.0, None, None, None, day),
        ("c", 3, "u", "t", "Data Science", "Mid", "c", "x", False, 30000.0, None, 36000.0, None, day),
        ("d", 4, "u", "t", "Data Engineering", "Senior", "c", "x", False, None, None, None, None, day),
    ]
    cols = ["listing_id", "offer_id", "listing_url", "job_title_raw", "role_family", "seniority", "company_name",
            "location_city", "is_remote", "salary_yearly_eur_min", "salary_yearly_eur_max", "salary_yearly_usd_min",
            "salary_yearly_usd_max", "scraped_date"]
    fact = spark.createDataFrame(rows, "listing_id string, offer_id long, listing_url string, job_title_raw string, "
                                 "role_family string, seniority string, company_name string, location_city string, "
                                 "is_remote boolean, salary_yearly_eur_min double, salary_yearly_eur_max double, "
                                 "salary_yearly_usd_min double, salary_yearly_usd_max double, scraped_date date").select(*cols)
    out = {r.listing_id: r for r in marts.listings_vs_benchmark(fact, kpis).collect()}
    assert set(out) == {"a", "b"}
    assert (out["a"].eu_avg_salary_usd, out["a"].eu_min_country_median_usd, out["a"].eu_max_country_median_usd,
            out["a"].eu_respondent_count) == (69091.0, 59000.0, 78000.0, 11)
    assert (out["b"].eu_avg_salary_usd, out["b"].eu_min_country_median_usd, out["b"].eu_max_country_median_usd,
            out["b"].eu_respondent_count) == (63125.0625, 49000.0, 78000.0, 16)


def test_published_segments_obey_their_laws(spark, sf001):
    seg = jobs.salary_by_region(spark, sf001)
    assert seg.columns == schemas.SALARY_BY_REGION_COLUMNS
    bad = seg.where(
        (F.col("respondent_count") < 5)
        | ~((F.col("min_salary_usd") <= F.col("p25_salary_usd")) & (F.col("p25_salary_usd") <= F.col("median_salary_usd"))
            & (F.col("median_salary_usd") <= F.col("p75_salary_usd")) & (F.col("p75_salary_usd") <= F.col("max_salary_usd")))
    )
    assert bad.count() == 0


def test_approximate_quartiles_within_rank_error(spark, sf001):
    fact = jobs.build_fact_compensation(spark, sf001)
    approx = {tuple(r[:4]): r for r in marts.segment_quantiles_approx(fact).collect()}
    groups = {}
    for r in fact.collect():
        groups.setdefault((r.eu_region, r.country_name, r.role_family, r.seniority_tier), []).append(r.comp_yearly_usd)
    import math
    for key, r in approx.items():
        vals = sorted(groups[key])
        n = len(vals)
        assert r.respondent_count == n
        for q, got in ((0.25, r.p25_salary_usd), (0.5, r.median_salary_usd), (0.75, r.p75_salary_usd)):
            target = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(vals) if round(v) == got]
            assert any(abs(i - target) <= 0.01 * n + 1 for i in ok), (key, q)


def _full_segments(spark):
    cols = schemas.SALARY_BY_REGION_COLUMNS
    base = [5, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0]
    rows = [("Western Europe", "Germany", "Data Engineering", "Senior", *base),
            ("Western Europe", "Switzerland", "Data Science", "Mid", *base),
            ("Eastern Europe", "Poland", "Data Engineering", "Junior", *base),
            ("Northern Europe", "Atlantis", "Data Engineering", "Senior", *base)]  # made-up country
    schema = ", ".join(f"{c} {'string' if i < 4 else ('long' if c == 'respondent_count' else 'double')}"
                       for i, c in enumerate(cols))
    return spark.createDataFrame(rows, schema)


def test_slice_segments_filters(spark):
    seg = _full_segments(spark)
    dim = spark.createDataFrame([("Germany", "Western Europe", True, "EUR"), ("Switzerland", "Western Europe", False, "CHF"),
                                 ("Poland", "Eastern Europe", True, "PLN")],
                                "country_name string, eu_region string, eu_member boolean, typical_currency string")
    names = lambda df: sorted(r.country_name for r in df.collect())
    assert names(marts.slice_segments(seg, dim)) == ["Germany", "Poland"]
    assert names(marts.slice_segments(seg, dim, eu_member=False)) == ["Switzerland"]
    assert names(marts.slice_segments(seg, dim, eu_member=None)) == ["Atlantis", "Germany", "Poland", "Switzerland"]
    assert names(marts.slice_segments(seg, dim, regions=["Western Europe"], roles=["Data Engineering"],
                                      tiers=["Senior"], eu_member=None)) == ["Germany"]


def test_median_by_country_restrictions(spark):
    from wagescope.plans import reports

    rows = [("DE", "Data Engineering", "Senior", float(v)) for v in (1, 2, 3, 4, 5, 6)] + \
           [("DE", "Data Science", "Mid", float(v)) for v in (100, 200, 300, 400, 500)] + \
           [("FR", "Data Engineering", "Senior", float(v)) for v in (7, 8, 9, 10)]
    fact = spark.createDataFrame(rows, "country_name string, role_family string, seniority_tier string, "
                                       "comp_yearly_usd double")
    got = lambda df: sorted((r.country_name, r.respondent_count, r.median_salary_usd) for r in df.collect())
    assert got(reports.median_by_country(fact)) == [("DE", 11, 6.0)]
    assert got(reports.median_by_country(fact, role="Data Engineering")) == [("DE", 6, 3.0)]
    assert got(reports.median_by_country(fact, tier="Mid")) == [("DE", 5, 300.0)]
    card = [(r.role_family, r.seniority_tier, r.respondent_count, r.median_salary_usd)
            for r in reports.salary_scorecard(fact).collect()]
    assert card == [("Data Engineering", "Senior", 10, 5.0)]
    assert reports.salary_scorecard(fact, tier="Junior").count() == 0
