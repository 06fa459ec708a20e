"""SQL statements, for DuckDB, of what each relation holds.

The statements run over the raw tables registered as views under their own
names (``survey_responses``, ``listing_scrapes``, ``countries``,
``fx_rates``). They state each relation as plainly as possible (window
ranks, one CTE per layer) so the distributed plans can be checked against
them. Ranks are computed explicitly instead of relying on an engine's
quantile definition.
"""

import re

from wagescope.functions.rules import (
    IT_JOB_KEYWORDS,
    ROLE_FAMILY_RULES,
    SENIORITY_DIMENSION,
    TITLE_SENIORITY_RULES,
    flat_rules,
    sql_any_match,
    sql_first_match,
    sql_literal,
)
from wagescope.plans.build import BUILD_ORDER, DEFAULT_CHECKS

_ROLE = sql_first_match("lower({})", ROLE_FAMILY_RULES, "Other")
_TITLE_SENIORITY = sql_first_match("lower({})", TITLE_SENIORITY_RULES, "Mid")
_IT_JOB = sql_any_match("lower({})", IT_JOB_KEYWORDS)
_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _role(col):
    return _ROLE.replace("lower({})", f"lower({col})")


def _title_seniority(col):
    return _TITLE_SENIORITY.replace("lower({})", f"lower({col})")


def _it_job(col):
    return _IT_JOB.replace("lower({})", f"lower({col})")


_TIER = (
    "CASE experience_level_code WHEN 'EN' THEN 'Junior' WHEN 'MI' THEN 'Mid' "
    "WHEN 'SE' THEN 'Senior' WHEN 'EX' THEN 'Staff / Lead' ELSE 'Unknown' END"
)
_EXP_CODE = (
    "CASE WHEN WorkExp IS NULL OR isnan(WorkExp) THEN NULL WHEN WorkExp < 3 THEN 'EN' "
    "WHEN WorkExp < 6 THEN 'MI' WHEN WorkExp < 10 THEN 'SE' ELSE 'EX' END"
)
_COUNTRY = (
    "CASE {c} WHEN 'United Kingdom of Great Britain and Northern Ireland' THEN 'United Kingdom' "
    "WHEN 'Republic of Moldova' THEN 'Moldova' ELSE {c} END"
)

SURVEY_CTES = f"""
survey_snapshot AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ResponseId ORDER BY _bq_loaded_at DESC,
      Country ASC NULLS LAST, DevType ASC NULLS LAST, WorkExp ASC NULLS LAST,
      ConvertedCompYearly ASC NULLS LAST, Currency ASC NULLS LAST, Employment ASC NULLS LAST,
      LanguageHaveWorkedWith ASC NULLS LAST) AS rn
    FROM survey_responses) WHERE rn = 1),
stg_survey AS (
  SELECT md5(CAST(ResponseId AS VARCHAR)) AS response_id,
    {_COUNTRY.format(c='Country')} AS country_name,
    DevType AS job_title_raw,
    {_EXP_CODE} AS experience_level_code,
    ConvertedCompYearly AS comp_yearly_usd, Currency AS currency_raw, Employment AS employment_type_code,
    CAST(2025 AS BIGINT) AS work_year, _bq_loaded_at
  FROM survey_snapshot
  WHERE ConvertedCompYearly IS NOT NULL AND NOT isnan(ConvertedCompYearly)
    AND ConvertedCompYearly >= 10000 AND ConvertedCompYearly <= 500000 AND DevType IS NOT NULL),
classified_all AS (
  SELECT s.response_id, c.country_code, s.country_name, c.eu_region, c.eu_member, s.employment_type_code,
    s.job_title_raw, s.experience_level_code, s.comp_yearly_usd, s.currency_raw, s.work_year, s._bq_loaded_at,
    'so_survey' AS source, {_role('s.job_title_raw')} AS role_family, {_TIER} AS seniority_tier
  FROM stg_survey s JOIN countries c ON s.country_name = c.country_name),
roles_classified AS (SELECT * FROM classified_all WHERE role_family <> 'Other'),
country_bounds AS (
  SELECT country_code, count(*) AS n_rows,
    quantile_cont(comp_yearly_usd, 0.01) AS pay_p01, quantile_cont(comp_yearly_usd, 0.99) AS pay_p99
  FROM roles_classified GROUP BY country_code),
salary_filtered AS (
  SELECT r.response_id, r.country_code, r.country_name, r.eu_region, r.eu_member, r.employment_type_code,
    r.job_title_raw, r.role_family, r.seniority_tier, r.experience_level_code, r.comp_yearly_usd,
    r.currency_raw, r.work_year, r._bq_loaded_at
  FROM roles_classified r JOIN country_bounds b ON r.country_code = b.country_code
  WHERE r.comp_yearly_usd >= b.pay_p01 - abs(b.pay_p01) * 1e-9
    AND r.comp_yearly_usd <= b.pay_p99 + abs(b.pay_p99) * 1e-9),
fact_compensation AS (
  SELECT f.response_id, f.country_code, f.country_name, f.eu_region, f.eu_member, f.role_family,
    f.seniority_tier, f.employment_type_code, f.comp_yearly_usd,
    round(f.comp_yearly_usd * r.usd_to_eur, 0) AS comp_yearly_eur, f.work_year, f._bq_loaded_at
  FROM salary_filtered f LEFT JOIN fx_rates r ON f.work_year = r.year)"""

_SEG = "eu_region, country_name, role_family, seniority_tier"

MART_CTES = f"""
fact_ranked AS (
  SELECT *,
    count(*) OVER (PARTITION BY {_SEG}) AS n_usd,
    row_number() OVER (PARTITION BY {_SEG} ORDER BY comp_yearly_usd) AS rn_usd,
    count(comp_yearly_eur) OVER (PARTITION BY {_SEG}) AS n_eur,
    row_number() OVER (PARTITION BY {_SEG} ORDER BY comp_yearly_eur NULLS LAST) AS rn_eur
  FROM fact_compensation),
salary_by_region AS (
  SELECT {_SEG}, CAST(count(*) AS BIGINT) AS respondent_count,
    round(avg(comp_yearly_usd), 0) AS avg_salary_usd,
    round(min(comp_yearly_usd), 0) AS min_salary_usd,
    round(max(CASE WHEN rn_usd = ceil(0.25 * n_usd) THEN comp_yearly_usd END), 0) AS p25_salary_usd,
    round(max(CASE WHEN rn_usd = ceil(0.5 * n_usd) THEN comp_yearly_usd END), 0) AS median_salary_usd,
    round(max(CASE WHEN rn_usd = ceil(0.75 * n_usd) THEN comp_yearly_usd END), 0) AS p75_salary_usd,
    round(max(comp_yearly_usd), 0) AS max_salary_usd,
    round(avg(comp_yearly_eur), 0) AS avg_salary_eur,
    round(min(comp_yearly_eur), 0) AS min_salary_eur,
    round(max(CASE WHEN comp_yearly_eur IS NOT NULL AND rn_eur = ceil(0.25 * n_eur) THEN comp_yearly_eur END), 0) AS p25_salary_eur,
    round(max(CASE WHEN comp_yearly_eur IS NOT NULL AND rn_eur = ceil(0.5 * n_eur) THEN comp_yearly_eur END), 0) AS median_salary_eur,
    round(max(CASE WHEN comp_yearly_eur IS NOT NULL AND rn_eur = ceil(0.75 * n_eur) THEN comp_yearly_eur END), 0) AS p75_salary_eur,
    round(max(comp_yearly_eur), 0) AS max_salary_eur
  FROM fact_ranked GROUP BY {_SEG} HAVING count(*) >= 5),
job_market_kpis AS (
  SELECT role_family, seniority_tier, CAST(sum(respondent_count) AS BIGINT) AS total_respondents,
    round(sum(avg_salary_usd * respondent_count) / sum(respondent_count), 0) AS weighted_avg_salary_usd,
    min(median_salary_usd) AS min_country_median_usd, max(median_salary_usd) AS max_country_median_usd,
    round(max(median_salary_usd) - min(median_salary_usd), 0) AS salary_spread_usd
  FROM salary_by_region GROUP BY role_family, seniority_tier),
role_benchmark AS (
  SELECT role_family,
    sum(weighted_avg_salary_usd * total_respondents) / nullif(sum(total_respondents), 0) AS avg_salary_usd,
    min(min_country_median_usd) AS min_country_median_usd,
    max(max_country_median_usd) AS max_country_median_usd,
    CAST(sum(total_respondents) AS BIGINT) AS respondent_count
  FROM job_market_kpis GROUP BY role_family)"""

_CLEAN_PAY = (
    "regexp_replace(regexp_replace(salary_text, '(\\d)[ \\t\\r\\n](\\d)', '\\1\\2', 'g'), ',\\d+', '', 'g')"
)
_PERIOD = (
    "CASE WHEN strpos(salary_text, 'EUR/mesiac') > 0 THEN 'monthly' "
    "WHEN strpos(salary_text, 'EUR/hod.') > 0 THEN 'hourly' END"
)
_PAY_MIN = f"TRY_CAST(nullif(regexp_extract({_CLEAN_PAY}, '(\\d+)', 1), '') AS BIGINT)"
_PAY_MAX = f"TRY_CAST(nullif(regexp_extract({_CLEAN_PAY}, '\\d+[ \\t\\r\\n]*-[ \\t\\r\\n]*(\\d+)', 1), '') AS BIGINT)"
_REMOTE = "coalesce(strpos(lower(location), 'z domu') > 0 OR strpos(lower(location), 'home office') > 0, false)"
_CITY = f"regexp_replace(split_part(location, ',', 1), '^{_SPACE}+|{_SPACE}+$', '', 'g')"

def _listing_ctes(source="latest_scrape"):
    return f"""
latest_scrape AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY offer_id ORDER BY _scraped_at DESC,
      title ASC NULLS LAST, company ASC NULLS LAST, location ASC NULLS LAST, salary_text ASC NULLS LAST,
      posted_relative ASC NULLS LAST, url ASC NULLS LAST) AS rn
    FROM listing_scrapes) WHERE rn = 1),
stg_listings AS (
  SELECT md5(offer_id) AS listing_id, TRY_CAST(offer_id AS BIGINT) AS offer_id, url AS listing_url,
    title AS job_title_raw, company AS company_name, {_REMOTE} AS is_remote, {_CITY} AS location_city,
    {_PERIOD} AS salary_period, {_PAY_MIN} AS salary_eur_min, {_PAY_MAX} AS salary_eur_max,
    {_role('title')} AS role_family, {_title_seniority('title')} AS seniority, _scraped_at,
    CAST(timezone('UTC', _scraped_at) AS DATE) AS scraped_date,
    CAST(year(timezone('UTC', _scraped_at)) AS BIGINT) AS work_year
  FROM {source}
  WHERE offer_id IS NOT NULL AND {_it_job('title')} AND {_role('title')} <> 'Other'),
fact_job_listings AS (
  SELECT listing_id, offer_id, listing_url, job_title_raw, role_family, seniority, company_name,
    location_city, is_remote, salary_period, salary_eur_min, salary_eur_max,
    CAST(CASE salary_period WHEN 'monthly' THEN salary_eur_min WHEN 'hourly' THEN salary_eur_min * 160 END AS DOUBLE) AS salary_monthly_eur_min,
    CAST(CASE salary_period WHEN 'monthly' THEN salary_eur_max WHEN 'hourly' THEN salary_eur_max * 160 END AS DOUBLE) AS salary_monthly_eur_max,
    CAST(CASE salary_period WHEN 'monthly' THEN salary_eur_min * 12 WHEN 'hourly' THEN salary_eur_min * 160 * 12 END AS DOUBLE) AS salary_yearly_eur_min,
    CAST(CASE salary_period WHEN 'monthly' THEN salary_eur_max * 12 WHEN 'hourly' THEN salary_eur_max * 160 * 12 END AS DOUBLE) AS salary_yearly_eur_max,
    round(CASE salary_period WHEN 'monthly' THEN salary_eur_min * 12 WHEN 'hourly' THEN salary_eur_min * 160 * 12 END * r.eur_to_usd, 0) AS salary_yearly_usd_min,
    round(CASE salary_period WHEN 'monthly' THEN salary_eur_max * 12 WHEN 'hourly' THEN salary_eur_max * 160 * 12 END * r.eur_to_usd, 0) AS salary_yearly_usd_max,
    work_year, scraped_date, _scraped_at
  FROM stg_listings s LEFT JOIN fx_rates r ON s.work_year = r.year)"""


LISTING_CTES = _listing_ctes()

# Batch-by-batch maintenance: per offer and batch the tie-broken newest scrape, kept
# when it passes staging; per offer the last batch that passed.
INCREMENTAL_LISTING_CTES = f"""
per_batch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY offer_id, _scraped_at ORDER BY
      title ASC NULLS LAST, company ASC NULLS LAST, location ASC NULLS LAST, salary_text ASC NULLS LAST,
      posted_relative ASC NULLS LAST, url ASC NULLS LAST) AS rn
    FROM listing_scrapes WHERE offer_id IS NOT NULL) WHERE rn = 1),
passing AS (SELECT * FROM per_batch WHERE {_it_job('title')} AND {_role('title')} <> 'Other'),
newest_passing AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY offer_id ORDER BY _scraped_at DESC) AS rk FROM passing)
  WHERE rk = 1),
""" + _listing_ctes("newest_passing").replace("stg_listings AS", "inc_stg AS").replace(
    "FROM stg_listings s", "FROM inc_stg s").replace("fact_job_listings AS", "incremental_fact AS").replace(
    "latest_scrape AS (", "unused_latest AS (")


def with_ctes(*ctes):
    return "WITH " + ",".join(c.strip().rstrip(",") for c in ctes) + "\n"


_SURVEY = with_ctes(SURVEY_CTES)
_MARTS = with_ctes(SURVEY_CTES, MART_CTES)
_LISTINGS = with_ctes(LISTING_CTES)

SURVEY_SNAPSHOT_SQL = _SURVEY + "SELECT * FROM survey_snapshot"

VALID_RESPONSE_FILTER_SQL = """
SELECT * FROM survey_responses
WHERE ConvertedCompYearly IS NOT NULL AND NOT isnan(ConvertedCompYearly)
  AND ConvertedCompYearly >= 10000 AND ConvertedCompYearly <= 500000 AND DevType IS NOT NULL"""

NORMALIZE_COUNTRY_SQL = f"""
SELECT Country AS country_raw, {_COUNTRY.format(c='Country')} AS country_name, count(*) AS respondents
FROM survey_responses GROUP BY Country"""

EXPERIENCE_TIER_SQL = f"""
SELECT work_exp, experience_level_code, {_TIER} AS seniority_tier FROM (
  SELECT WorkExp AS work_exp, {_EXP_CODE} AS experience_level_code
  FROM (SELECT DISTINCT WorkExp FROM survey_responses))"""

JOIN_COUNTRY_SQL = _SURVEY + f"""
SELECT s.ResponseId, c.country_name, c.country_code, c.eu_region, c.eu_member
FROM survey_snapshot s JOIN countries c ON {_COUNTRY.format(c='s.Country')} = c.country_name"""

STG_SURVEY_SQL = _SURVEY + "SELECT * FROM stg_survey"

ROLES_CLASSIFIED_SQL = _SURVEY + "SELECT * FROM roles_classified"

COUNTRY_PERCENTILE_BOUNDS_SQL = _SURVEY + "SELECT * FROM country_bounds"

SALARY_FILTERED_SQL = _SURVEY + "SELECT * FROM salary_filtered"

TRIM_OUTLIERS_BY_COUNTRY_ROLE_SQL = _SURVEY + """,
role_bounds AS (
  SELECT country_code, role_family, quantile_cont(comp_yearly_usd, 0.01) AS lo,
    quantile_cont(comp_yearly_usd, 0.99) AS hi
  FROM roles_classified GROUP BY country_code, role_family)
SELECT r.response_id, r.country_code, r.country_name, r.eu_region, r.eu_member, r.employment_type_code,
  r.job_title_raw, r.role_family, r.seniority_tier, r.experience_level_code, r.comp_yearly_usd,
  r.currency_raw, r.work_year, r._bq_loaded_at
FROM roles_classified r JOIN role_bounds b ON r.country_code = b.country_code AND r.role_family = b.role_family
WHERE r.comp_yearly_usd >= b.lo - abs(b.lo) * 1e-9 AND r.comp_yearly_usd <= b.hi + abs(b.hi) * 1e-9"""

CLASSIFY_DEV_TYPES_SQL = f"""
SELECT DevType AS dev_type, {_role('DevType')} AS role_family, count(*) AS respondents
FROM survey_responses GROUP BY DevType"""

COUNTRY_FREQUENCY_SQL = _SURVEY + """,
counted AS (SELECT Country AS country, count(*) AS respondents FROM survey_snapshot
            WHERE Country IS NOT NULL GROUP BY Country),
total AS (SELECT CAST(sum(respondents) AS BIGINT) AS t FROM counted)
SELECT country, respondents, ((respondents * 20000 + t) // (2 * t)) / 100.0 AS pct
FROM counted, total ORDER BY respondents DESC, country"""

CHECK_UNIQUE_SQL = """
SELECT ResponseId, count(*) AS occurrences FROM survey_responses
WHERE ResponseId IS NOT NULL GROUP BY ResponseId HAVING count(*) > 1"""

FACT_COMPENSATION_SQL = _SURVEY + "SELECT * FROM fact_compensation"

SALARY_BY_REGION_SQL = _MARTS + "SELECT * FROM salary_by_region"

JOB_MARKET_KPIS_SQL = _MARTS + """
SELECT * FROM job_market_kpis ORDER BY role_family,
  CASE seniority_tier WHEN 'Junior' THEN 1 WHEN 'Mid' THEN 2 WHEN 'Senior' THEN 3
  WHEN 'Staff / Lead' THEN 4 ELSE 9 END"""

ROLE_BENCHMARK_ROLLUP_SQL = _MARTS + "SELECT * FROM role_benchmark"

CHECK_SALARY_FLOOR_SQL = _MARTS + """
SELECT country_name, role_family, seniority_tier, median_salary_usd, respondent_count
FROM salary_by_region WHERE median_salary_usd < 15000"""

SLICE_SEGMENTS_SQL = _MARTS + """
SELECT * FROM salary_by_region
WHERE country_name IN (SELECT country_name FROM countries WHERE eu_member)"""

DIM_COUNTRY_SQL = "SELECT country_name, eu_region, eu_member, typical_currency FROM countries"

_DIM_ROLE_FAMILY_SELECT = """
SELECT md5(role_family) AS role_family_id, role_family,
  CAST(CASE role_family WHEN 'Data Engineering' THEN 1 WHEN 'Data Science' THEN 2
    WHEN 'Data Analytics' THEN 3 WHEN 'ML / AI Engineering' THEN 4
    WHEN 'Database Administration' THEN 5 ELSE 9 END AS BIGINT) AS display_order
FROM (SELECT DISTINCT role_family FROM roles_classified)"""

DIM_ROLE_FAMILY_SQL = _SURVEY + _DIM_ROLE_FAMILY_SELECT


def _median_sql(keys, where="TRUE"):
    k = ", ".join(keys)
    return _SURVEY + f""",
picked AS (SELECT * FROM fact_compensation WHERE {where}),
ranked AS (SELECT {k}, comp_yearly_usd, count(*) OVER (PARTITION BY {k}) AS n,
             row_number() OVER (PARTITION BY {k} ORDER BY comp_yearly_usd) AS rn FROM picked)
SELECT {k}, CAST(count(*) AS BIGINT) AS respondent_count,
  round(max(CASE WHEN rn = ceil(n / 2.0) THEN comp_yearly_usd END), 0) AS median_salary_usd
FROM ranked GROUP BY {k} HAVING count(*) >= 5"""


SALARY_SCORECARD_SQL = _median_sql(
    ["role_family", "seniority_tier"], "role_family = 'Data Engineering' AND seniority_tier = 'Senior'"
)
MEDIAN_BY_COUNTRY_SQL = _median_sql(["country_name"])
SALARY_BY_YEAR_SQL = _median_sql(["work_year"])

COUNTRY_ROLE_HEATMAP_SQL = (
    "WITH cells AS (" + _median_sql(["country_name", "role_family"]) + """)
SELECT c.country_name,
  max(CASE WHEN role_family = 'Data Engineering' THEN median_salary_usd END) AS data_engineering,
  max(CASE WHEN role_family = 'Data Analytics' THEN median_salary_usd END) AS data_analytics,
  max(CASE WHEN role_family = 'Data Science' THEN median_salary_usd END) AS data_science,
  max(CASE WHEN role_family = 'ML / AI Engineering' THEN median_salary_usd END) AS ml_ai_engineering,
  max(CASE WHEN role_family = 'Database Administration' THEN median_salary_usd END) AS database_administration
FROM (""" + _SURVEY + """SELECT DISTINCT country_name FROM fact_compensation) c
LEFT JOIN cells m ON c.country_name = m.country_name GROUP BY c.country_name"""
)

LATEST_SCRAPE_PER_OFFER_SQL = _LISTINGS + "SELECT * FROM latest_scrape"

STG_LISTINGS_SQL = _LISTINGS + "SELECT * FROM stg_listings"

FACT_JOB_LISTINGS_SQL = _LISTINGS + "SELECT * FROM fact_job_listings"

SALARY_TEXT_PARSE_SQL = f"""
SELECT salary_text, {_PERIOD} AS salary_period, {_PAY_MIN} AS salary_eur_min, {_PAY_MAX} AS salary_eur_max
FROM (SELECT DISTINCT salary_text FROM listing_scrapes)"""

LOCATION_PARSE_SQL = f"""
SELECT location, {_REMOTE} AS is_remote, {_CITY} AS location_city
FROM (SELECT DISTINCT location FROM listing_scrapes)"""

CLASSIFY_LISTING_TITLES_SQL = f"""
SELECT title, {_it_job('title')} AS is_it_job, {_role('title')} AS role_family,
  {_title_seniority('title')} AS seniority
FROM (SELECT DISTINCT title FROM listing_scrapes)"""

LISTING_KEY_COLLISIONS_SQL = """
WITH per_text AS (
  SELECT offer_id AS raw_id, TRY_CAST(offer_id AS BIGINT) AS num, count(*) AS n
  FROM listing_scrapes WHERE offer_id IS NOT NULL GROUP BY offer_id)
SELECT num AS offer_id, list(raw_id ORDER BY raw_id) AS raw_ids, CAST(sum(n) AS BIGINT) AS n_rows
FROM per_text WHERE num IS NOT NULL GROUP BY num HAVING count(*) >= 2"""

CHECK_NOT_NULL_SQL = "SELECT * FROM listing_scrapes WHERE offer_id IS NULL"

CHECK_ACCEPTED_VALUES_SQL = with_ctes(SURVEY_CTES, LISTING_CTES) + """
SELECT 'stg_listings' AS relation, 'salary_period' AS column_name, salary_period AS value, count(*) AS rows
FROM stg_listings WHERE salary_period IS NOT NULL AND salary_period NOT IN ('monthly', 'hourly')
GROUP BY salary_period
UNION ALL
SELECT 'roles_classified', 'role_family', role_family, count(*) FROM roles_classified
WHERE role_family NOT IN ('Data Engineering', 'Data Analytics', 'Data Science', 'ML / AI Engineering',
  'Database Administration') GROUP BY role_family
UNION ALL
SELECT 'roles_classified', 'seniority_tier', seniority_tier, count(*) FROM roles_classified
WHERE seniority_tier NOT IN ('Junior', 'Mid', 'Senior', 'Staff / Lead', 'Unknown') GROUP BY seniority_tier"""

_LISTINGS_VS_BENCHMARK_SELECT = """
SELECT l.listing_id, l.offer_id, l.listing_url, l.job_title_raw, l.role_family, l.seniority, l.company_name,
  l.location_city, l.is_remote, l.salary_yearly_eur_min, l.salary_yearly_eur_max, l.salary_yearly_usd_min,
  l.salary_yearly_usd_max, l.scraped_date,
  coalesce(k.weighted_avg_salary_usd, b.avg_salary_usd) AS eu_avg_salary_usd,
  coalesce(k.min_country_median_usd, b.min_country_median_usd) AS eu_min_country_median_usd,
  coalesce(k.max_country_median_usd, b.max_country_median_usd) AS eu_max_country_median_usd,
  coalesce(k.total_respondents, b.respondent_count) AS eu_respondent_count
FROM fact_job_listings l
LEFT JOIN job_market_kpis k ON l.role_family = k.role_family AND l.seniority = k.seniority_tier
LEFT JOIN role_benchmark b ON l.role_family = b.role_family
WHERE l.role_family <> 'Other' AND l.salary_yearly_eur_min IS NOT NULL
  AND coalesce(k.total_respondents, b.respondent_count) IS NOT NULL"""

LISTINGS_VS_BENCHMARK_SQL = with_ctes(SURVEY_CTES, MART_CTES, LISTING_CTES) + _LISTINGS_VS_BENCHMARK_SELECT


def source_freshness_sql(as_of: str) -> str:
    """Freshness grades at ``as_of`` (ISO text with offset)."""
    ts = f"TIMESTAMPTZ '{as_of}'"
    return f"""
WITH s AS (
  SELECT 'survey_responses' AS source_name, max(_bq_loaded_at) AS newest_stamp, 400 AS warn_d, 800 AS err_d
  FROM survey_responses
  UNION ALL
  SELECT 'listing_scrapes', max(_scraped_at), 3, 7 FROM listing_scrapes)
SELECT source_name, newest_stamp,
  (epoch_us({ts}) - epoch_us(newest_stamp)) / 1e6 AS age_seconds,
  CASE WHEN newest_stamp IS NULL THEN 'error'
       WHEN (epoch_us({ts}) - epoch_us(newest_stamp)) / 1e6 > err_d * 86400 THEN 'error'
       WHEN (epoch_us({ts}) - epoch_us(newest_stamp)) / 1e6 > warn_d * 86400 THEN 'warn'
       ELSE 'pass' END AS status
FROM s"""


SOURCE_FRESHNESS_SQL = source_freshness_sql("2027-01-07 00:00:00+00")


LISTING_PAY_BY_CITY_SQL = _LISTINGS + """,
ranked AS (
  SELECT location_city, role_family, salary_yearly_eur_min,
    count(salary_yearly_eur_min) OVER (PARTITION BY location_city, role_family) AS n,
    row_number() OVER (PARTITION BY location_city, role_family ORDER BY salary_yearly_eur_min NULLS LAST) AS rn
  FROM fact_job_listings)
SELECT location_city, role_family, count(*) AS listings, count(salary_yearly_eur_min) AS paid_listings,
  round(max(CASE WHEN salary_yearly_eur_min IS NOT NULL AND rn = ceil(n / 2.0) THEN salary_yearly_eur_min END), 0)
    AS median_yearly_eur_min
FROM ranked GROUP BY location_city, role_family HAVING count(salary_yearly_eur_min) >= 5"""

REMOTE_SHARE_BY_ROLE_SQL = _LISTINGS + """
SELECT role_family, seniority, count(*) AS listings, count(*) FILTER (WHERE is_remote) AS remote_listings,
  ((count(*) FILTER (WHERE is_remote) * 20000 + count(*)) // (2 * count(*))) / 100.0 AS remote_pct
FROM fact_job_listings GROUP BY role_family, seniority"""


LISTING_STREAM_UPSERT_SQL = with_ctes(INCREMENTAL_LISTING_CTES) + "SELECT * FROM incremental_fact"

_FACT_COLS = ["listing_id", "offer_id", "listing_url", "job_title_raw", "role_family", "seniority", "company_name",
              "location_city", "is_remote", "salary_period", "salary_eur_min", "salary_eur_max",
              "salary_monthly_eur_min", "salary_monthly_eur_max", "salary_yearly_eur_min", "salary_yearly_eur_max",
              "salary_yearly_usd_min", "salary_yearly_usd_max", "work_year", "scraped_date", "_scraped_at"]

STALE_FACT_ROWS_SQL = with_ctes(LISTING_CTES, INCREMENTAL_LISTING_CTES) + f"""
SELECT coalesce(i.listing_id, f.listing_id) AS listing_id, i.listing_id IS NOT NULL AS in_incremental,
  f.listing_id IS NOT NULL AS in_full, i._scraped_at AS incremental_scraped_at, f._scraped_at AS full_scraped_at
FROM incremental_fact i FULL OUTER JOIN fact_job_listings f ON i.listing_id = f.listing_id
WHERE {" OR ".join(f"i.{c} IS DISTINCT FROM f.{c}" for c in _FACT_COLS)}"""


def _dim_ctes():
    seniority = ", ".join(f"('{t}', {o}, '{y}')" for t, o, y in SENIORITY_DIMENSION)
    return f"""
dim_country AS (SELECT country_name, eu_region, eu_member, typical_currency FROM countries),
dim_role_family AS (""" + _DIM_ROLE_FAMILY_SELECT + f"""),
dim_seniority AS (
  SELECT * FROM (VALUES {seniority}) AS t(seniority_tier, display_order, years_range)),
listings_vs_benchmark AS ({_LISTINGS_VS_BENCHMARK_SELECT})"""


_BUILD = with_ctes(SURVEY_CTES, MART_CTES, LISTING_CTES, _dim_ctes())


def _check_sql(relation, check, column, values, warn):
    if check == "unique":
        failures = (f"(SELECT count(*) FROM (SELECT {column} FROM {relation} WHERE {column} IS NOT NULL "
                    f"GROUP BY {column} HAVING count(*) > 1))")
    elif check == "not_null":
        failures = f"(SELECT count(*) FROM {relation} WHERE {column} IS NULL)"
    elif check == "accepted_values":
        allowed = ", ".join(sql_literal(v) for v in values)
        failures = (f"(SELECT count(DISTINCT {column}) FROM {relation} "
                    f"WHERE {column} IS NOT NULL AND {column} NOT IN ({allowed}))")
    else:
        failures = "(SELECT count(*) FROM salary_by_region WHERE median_salary_usd < 15000)"
    column_sql = sql_literal(column) if column else "CAST(NULL AS VARCHAR)"
    failing = "'warn'" if warn else "'error'"
    return (f"SELECT '{relation}' AS relation, '{check}' AS check_name, {column_sql} AS column_name, "
            f"CAST({failures} AS BIGINT) AS failures, "
            f"CASE WHEN {failures} = 0 THEN 'pass' ELSE {failing} END AS status")


QUALITY_REPORT_SQL = _BUILD + "\nUNION ALL\n".join(_check_sql(*c) for c in DEFAULT_CHECKS)

FULL_MODEL_BUILD_SQL = _BUILD + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS relation, CAST(count(*) AS BIGINT) AS row_count FROM {name}" for name in BUILD_ORDER
)


def suffixed(ctes, names, suffix, source=None, replacement=None):
    """A copy of a CTE chain with its relation names suffixed and, optionally, another input."""
    out = ctes
    if source is not None:
        out = out.replace(source, replacement)
    for name in names:
        out = re.sub(rf"\b{name}\b", f"{name}{suffix}", out)
    return out


_SURVEY_NAMES = ["survey_snapshot", "stg_survey", "classified_all", "roles_classified", "country_bounds",
                 "salary_filtered", "fact_compensation"]
LISTING_NAMES = ["latest_scrape", "stg_listings", "fact_job_listings"]

# A first-run fact, then every answer reloaded one day after the newest stamp and merged again.
SURVEY_RELOAD_REFRESH_SQL = with_ctes(
    SURVEY_CTES,
    """reloaded AS (SELECT * REPLACE (
      (SELECT max(_bq_loaded_at) FROM survey_responses) + INTERVAL 1 DAY AS _bq_loaded_at) FROM survey_responses)""",
    suffixed(SURVEY_CTES, _SURVEY_NAMES, "_r", "FROM survey_responses)", "FROM reloaded)"),
) + """
SELECT * FROM fact_compensation_r
UNION ALL
SELECT * FROM fact_compensation WHERE response_id NOT IN (SELECT response_id FROM fact_compensation_r)"""

# Every load wave replayed: run r sees the answers loaded up to r, trims with its own
# bounds and merges rows newer than the newest stamp of the earlier runs.
_FACT_COMP_COLS = ["response_id", "country_code", "country_name", "eu_region", "eu_member", "role_family",
                   "seniority_tier", "employment_type_code", "comp_yearly_usd", "comp_yearly_eur", "work_year",
                   "_bq_loaded_at"]

STALE_COMPENSATION_ROWS_SQL = with_ctes(SURVEY_CTES, f"""
runs AS (SELECT DISTINCT _bq_loaded_at AS run FROM survey_responses),
replayed AS (SELECT r.run, s.* FROM survey_responses s JOIN runs r ON s._bq_loaded_at <= r.run),
run_snapshot AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run, ResponseId ORDER BY _bq_loaded_at DESC,
      Country ASC NULLS LAST, DevType ASC NULLS LAST, WorkExp ASC NULLS LAST,
      ConvertedCompYearly ASC NULLS LAST, Currency ASC NULLS LAST, Employment ASC NULLS LAST,
      LanguageHaveWorkedWith ASC NULLS LAST) AS rn
    FROM replayed) WHERE rn = 1),
run_stg AS (
  SELECT run, md5(CAST(ResponseId AS VARCHAR)) AS response_id, {_COUNTRY.format(c='Country')} AS country_name,
    DevType AS job_title_raw, {_EXP_CODE} AS experience_level_code, ConvertedCompYearly AS comp_yearly_usd,
    Employment AS employment_type_code, CAST(2025 AS BIGINT) AS work_year, _bq_loaded_at
  FROM run_snapshot
  WHERE ConvertedCompYearly IS NOT NULL AND NOT isnan(ConvertedCompYearly)
    AND ConvertedCompYearly >= 10000 AND ConvertedCompYearly <= 500000 AND DevType IS NOT NULL),
run_classified AS (
  SELECT * FROM (
    SELECT s.run, s.response_id, c.country_code, s.country_name, c.eu_region, c.eu_member,
      {_role('s.job_title_raw')} AS role_family, {_TIER} AS seniority_tier, s.employment_type_code,
      s.comp_yearly_usd, s.work_year, s._bq_loaded_at
    FROM run_stg s JOIN countries c ON s.country_name = c.country_name)
  WHERE role_family <> 'Other'),
run_bounds AS (
  SELECT run, country_code, quantile_cont(comp_yearly_usd, 0.01) AS lo, quantile_cont(comp_yearly_usd, 0.99) AS hi
  FROM run_classified GROUP BY run, country_code),
run_fact AS (
  SELECT c.run, c.response_id, c.country_code, c.country_name, c.eu_region, c.eu_member, c.role_family,
    c.seniority_tier, c.employment_type_code, c.comp_yearly_usd,
    round(c.comp_yearly_usd * x.usd_to_eur, 0) AS comp_yearly_eur, c.work_year, c._bq_loaded_at
  FROM run_classified c JOIN run_bounds b ON c.run = b.run AND c.country_code = b.country_code
  LEFT JOIN fx_rates x ON c.work_year = x.year
  WHERE c.comp_yearly_usd >= b.lo - abs(b.lo) * 1e-9 AND c.comp_yearly_usd <= b.hi + abs(b.hi) * 1e-9),
run_newest AS (SELECT run, max(_bq_loaded_at) AS newest FROM run_fact GROUP BY run),
run_marks AS (
  SELECT run, max(newest) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM run_newest),
applied AS (
  SELECT f.* FROM run_fact f JOIN run_marks m ON f.run = m.run
  WHERE m.mark IS NULL OR f._bq_loaded_at > m.mark),
incremental_fact AS (
  SELECT * EXCLUDE (run, rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY run DESC) AS rk FROM applied)
  WHERE rk = 1)""") + f"""
SELECT coalesce(i.response_id, f.response_id) AS response_id, i.response_id IS NOT NULL AS in_incremental,
  f.response_id IS NOT NULL AS in_full, i._bq_loaded_at AS incremental_loaded_at, f._bq_loaded_at AS full_loaded_at
FROM incremental_fact i FULL OUTER JOIN fact_compensation f ON i.response_id = f.response_id
WHERE {" OR ".join(f"i.{c} IS DISTINCT FROM f.{c}" for c in _FACT_COMP_COLS)}"""


CURRENCY_MISMATCH_BY_COUNTRY_SQL = with_ctes(SURVEY_CTES) + f"""
SELECT c.country_name, c.typical_currency, count(*) AS respondents,
  count(*) FILTER (WHERE split_part(s.Currency, chr(9), 1) <> c.typical_currency) AS other_currency,
  ((count(*) FILTER (WHERE split_part(s.Currency, chr(9), 1) <> c.typical_currency) * 20000 + count(*))
    // (2 * count(*))) / 100.0 AS other_currency_pct
FROM survey_snapshot s JOIN countries c ON {_COUNTRY.format(c='s.Country')} = c.country_name
WHERE s.Currency IS NOT NULL
GROUP BY c.country_name, c.typical_currency"""


SURVEY_LOAD_WAVES_SQL = """
WITH per_respondent AS (
  SELECT _bq_loaded_at, ResponseId, count(*) AS n FROM survey_responses GROUP BY _bq_loaded_at, ResponseId),
first_wave AS (SELECT ResponseId, min(_bq_loaded_at) AS first FROM per_respondent GROUP BY ResponseId),
waves AS (
  SELECT p._bq_loaded_at, CAST(sum(p.n) AS BIGINT) AS rows, count(*) AS respondents,
    count(*) FILTER (WHERE f.first < p._bq_loaded_at) AS redelivered
  FROM per_respondent p JOIN first_wave f ON p.ResponseId = f.ResponseId GROUP BY p._bq_loaded_at),
copies AS (
  SELECT _bq_loaded_at, CAST(sum(n - 1) AS BIGINT) AS repeated_rows FROM (
    SELECT _bq_loaded_at, count(*) AS n FROM survey_responses
    GROUP BY ResponseId, Country, DevType, WorkExp, ConvertedCompYearly, Currency, Employment,
      LanguageHaveWorkedWith, _bq_loaded_at)
  GROUP BY _bq_loaded_at)
SELECT w._bq_loaded_at AS loaded_at, w.rows, w.respondents, w.redelivered, c.repeated_rows
FROM waves w JOIN copies c ON w._bq_loaded_at = c._bq_loaded_at"""


# Every staged scrape, each offer once per month (its newest scrape), then medians per month and role.
_TREND_TIES = ", ".join(f"{c} ASC NULLS LAST" for c in [
    "job_title_raw", "company_name", "location_city", "is_remote", "salary_period", "salary_eur_min",
    "salary_eur_max", "listing_url"])

LISTING_PAY_TREND_SQL = with_ctes(_listing_ctes("listing_scrapes")) + f""",
monthly AS (SELECT *, CAST(date_trunc('month', scraped_date) AS DATE) AS month FROM fact_job_listings),
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id, month ORDER BY _scraped_at DESC, {_TREND_TIES}) AS rn
    FROM monthly) WHERE rn = 1),
ranked AS (
  SELECT month, role_family, salary_yearly_eur_min,
    count(salary_yearly_eur_min) OVER (PARTITION BY month, role_family) AS n,
    row_number() OVER (PARTITION BY month, role_family ORDER BY salary_yearly_eur_min NULLS LAST) AS rn
  FROM newest)
SELECT month, role_family, count(*) AS offers, count(salary_yearly_eur_min) AS paid_offers,
  round(max(CASE WHEN salary_yearly_eur_min IS NOT NULL AND rn = ceil(n / 2.0) THEN salary_yearly_eur_min END), 0)
    AS median_yearly_eur_min
FROM ranked GROUP BY month, role_family HAVING count(salary_yearly_eur_min) >= 5"""


def _rank_median(value, rank, n):
    return f"round(max(CASE WHEN {rank} = ceil({n} / 2.0) THEN {value} END), 0)"


# Every chart's groups over the fact's rows in EU member countries, one row per row and chart.
DASHBOARD_EXTRACT_SQL = _SURVEY + f""",
charts AS (
  SELECT 'scorecard' AS chart, NULL AS country_name, role_family, seniority_tier, NULL AS work_year, comp_yearly_usd
  FROM fact_compensation WHERE eu_member
  UNION ALL SELECT 'country', country_name, NULL, NULL, NULL, comp_yearly_usd FROM fact_compensation WHERE eu_member
  UNION ALL SELECT 'heatmap', country_name, role_family, NULL, NULL, comp_yearly_usd FROM fact_compensation WHERE eu_member
  UNION ALL SELECT 'year', NULL, NULL, NULL, work_year, comp_yearly_usd FROM fact_compensation WHERE eu_member),
ranked AS (
  SELECT *, count(*) OVER same AS n, row_number() OVER (same ORDER BY comp_yearly_usd) AS rn FROM charts
  WINDOW same AS (PARTITION BY chart, country_name, role_family, seniority_tier, work_year))
SELECT chart, country_name, role_family, seniority_tier, work_year, count(*) AS respondent_count,
  {_rank_median("comp_yearly_usd", "rn", "n")} AS median_salary_usd
FROM ranked GROUP BY ALL HAVING count(*) >= 5"""


def _one_year(year):
    deliveries = f"""FROM (
      SELECT * EXCLUDE (SurveyYear, RemoteWork) FROM survey_archive WHERE SurveyYear = {year}
      {"UNION ALL BY NAME SELECT * FROM survey_responses" if year == 2025 else ""})) WHERE rn = 1)"""
    ctes = SURVEY_CTES.replace("CAST(2025 AS BIGINT)", f"CAST({year} AS BIGINT)")
    return suffixed(ctes, _SURVEY_NAMES, f"_{year}", "FROM survey_responses) WHERE rn = 1)", deliveries)


# The fact of each survey year by itself, then medians per year and role family, and their change.
_YEARS = [2022, 2023, 2024, 2025]
MULTI_YEAR_PAY_TREND_SQL = with_ctes(*map(_one_year, _YEARS)) + f""",
fact AS ({" UNION ALL ".join(f"SELECT * FROM fact_compensation_{year}" for year in _YEARS)}),
ranked AS (
  SELECT *, count(*) OVER same AS n, count(comp_yearly_eur) OVER same AS n_eur,
    row_number() OVER (same ORDER BY comp_yearly_usd) AS rn,
    row_number() OVER (same ORDER BY comp_yearly_eur NULLS LAST) AS rn_eur
  FROM fact WINDOW same AS (PARTITION BY work_year, role_family)),
medians AS (
  SELECT work_year, role_family, count(*) AS respondent_count,
    {_rank_median("comp_yearly_usd", "rn", "n")} AS median_salary_usd,
    {_rank_median("comp_yearly_eur", "rn_eur", "n_eur")} AS median_salary_eur
  FROM ranked GROUP BY work_year, role_family HAVING count(*) >= 5)
SELECT m.*, 100 * (m.median_salary_usd / b.median_salary_usd - 1) AS usd_change_pct
FROM medians m LEFT JOIN medians b ON b.role_family = m.role_family AND b.work_year = m.work_year - 1"""


# One scrape per offer and stamp; a version starts at the first and where any shown text differs from the one before.
LISTING_HISTORY_SQL = """
WITH scrapes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY offer_id, _scraped_at ORDER BY title ASC NULLS LAST,
      company ASC NULLS LAST, location ASC NULLS LAST, salary_text ASC NULLS LAST, posted_relative ASC NULLS LAST,
      url ASC NULLS LAST) AS rn FROM listing_scrapes WHERE offer_id IS NOT NULL)
  WHERE rn = 1),
compared AS (
  SELECT *, row_number() OVER o AS place, lag(title) OVER o AS title_0, lag(company) OVER o AS company_0,
    lag(location) OVER o AS location_0, lag(salary_text) OVER o AS salary_0, lag(url) OVER o AS url_0
  FROM scrapes WINDOW o AS (PARTITION BY offer_id ORDER BY _scraped_at)),
numbered AS (
  SELECT *, sum(CASE WHEN place = 1 OR title IS DISTINCT FROM title_0 OR company IS DISTINCT FROM company_0
      OR location IS DISTINCT FROM location_0 OR salary_text IS DISTINCT FROM salary_0 OR url IS DISTINCT FROM url_0
      THEN 1 ELSE 0 END) OVER (PARTITION BY offer_id ORDER BY _scraped_at) AS version
  FROM compared),
spans AS (
  SELECT offer_id, CAST(version AS BIGINT) AS version, any_value(title) AS title, any_value(company) AS company,
    any_value(location) AS location, any_value(salary_text) AS salary_text, any_value(url) AS url,
    min(_scraped_at) AS valid_from, count(*) AS n_scrapes
  FROM numbered GROUP BY offer_id, version)
SELECT offer_id, version, title, company, location, salary_text, url, valid_from,
  lead(valid_from) OVER (PARTITION BY offer_id ORDER BY version) AS valid_to, n_scrapes
FROM spans"""


LISTING_TIME_ONLINE_SQL = with_ctes(SURVEY_CTES, MART_CTES, LISTING_CTES) + """,
spans AS (
  SELECT md5(offer_id) AS listing_id, (epoch_us(max(_scraped_at)) - epoch_us(min(_scraped_at))) / 86400000000.0 AS days,
    max(_scraped_at) = (SELECT max(_scraped_at) FROM listing_scrapes) AS still
  FROM listing_scrapes WHERE offer_id IS NOT NULL GROUP BY offer_id),
online AS (
  SELECT s.role_family, s.seniority, days, still, count(*) OVER (PARTITION BY s.role_family, s.seniority) AS n,
    row_number() OVER (PARTITION BY s.role_family, s.seniority ORDER BY days) AS rn
  FROM stg_listings s JOIN spans USING (listing_id)),
groups AS (
  SELECT role_family, seniority, count(*) AS offers, count(*) FILTER (WHERE still) AS still_listed,
    avg(days) AS avg_days_online, max(CASE WHEN rn = ceil(n / 2.0) THEN days END) AS median_days_online
  FROM online GROUP BY role_family, seniority)
SELECT g.*, coalesce(k.weighted_avg_salary_usd, r.avg_salary_usd) AS eu_avg_salary_usd
FROM groups g LEFT JOIN job_market_kpis k ON k.role_family = g.role_family AND k.seniority_tier = g.seniority
LEFT JOIN role_benchmark r ON r.role_family = g.role_family"""


LANGUAGE_PAY_PREMIUM_SQL = _SURVEY + f""",
named AS (
  SELECT DISTINCT f.response_id, f.role_family, f.comp_yearly_usd, regexp_replace(l.name, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS language
  FROM fact_compensation f JOIN survey_snapshot s ON f.response_id = md5(CAST(s.ResponseId AS VARCHAR)),
    unnest(string_split(s.LanguageHaveWorkedWith, ';')) AS l(name)),
ranked AS (
  SELECT *, count(*) OVER same AS n, row_number() OVER (same ORDER BY comp_yearly_usd) AS rn
  FROM named WHERE language <> '' WINDOW same AS (PARTITION BY language, role_family)),
family_ranked AS (
  SELECT role_family, comp_yearly_usd, count(*) OVER same AS n, row_number() OVER (same ORDER BY comp_yearly_usd) AS rn
  FROM fact_compensation WINDOW same AS (PARTITION BY role_family)),
families AS (
  SELECT role_family, {_rank_median("comp_yearly_usd", "rn", "n")} AS family_median FROM family_ranked GROUP BY role_family),
medians AS (
  SELECT language, role_family, count(*) AS respondent_count, {_rank_median("comp_yearly_usd", "rn", "n")} AS median_salary_usd
  FROM ranked GROUP BY language, role_family HAVING count(*) >= 5)
SELECT m.*, 100 * (median_salary_usd / family_median - 1) AS premium_pct FROM medians m JOIN families USING (role_family)"""


def _archive_year(year):
    deliveries = f"FROM (SELECT * EXCLUDE (SurveyYear) FROM survey_archive WHERE SurveyYear = {year})) WHERE rn = 1)"
    ctes = SURVEY_CTES.replace("CAST(2025 AS BIGINT)", f"CAST({year} AS BIGINT)").replace(
        "LanguageHaveWorkedWith ASC NULLS LAST)", "LanguageHaveWorkedWith ASC NULLS LAST, RemoteWork ASC NULLS LAST)")
    return suffixed(ctes, _SURVEY_NAMES, f"_{year}", "FROM survey_responses) WHERE rn = 1)", deliveries)


# Each earlier survey year by itself, with the place of work of the current answer.
_ARCHIVE_YEARS = [2022, 2023, 2024]
REMOTE_WORK_PAY_SQL = with_ctes(*map(_archive_year, _ARCHIVE_YEARS)) + f""",
placed AS ({" UNION ALL ".join(f"""
  SELECT f.work_year, f.role_family, s.RemoteWork AS remote_work, f.comp_yearly_usd
  FROM salary_filtered_{year} f JOIN survey_snapshot_{year} s ON f.response_id = md5(CAST(s.ResponseId AS VARCHAR))"""
  for year in _ARCHIVE_YEARS)}),
ranked AS (
  SELECT *, count(*) OVER same AS n, row_number() OVER (same ORDER BY comp_yearly_usd) AS rn FROM placed
  WINDOW same AS (PARTITION BY work_year, role_family, remote_work)),
medians AS (
  SELECT work_year, role_family, remote_work, count(*) AS respondent_count, {_rank_median("comp_yearly_usd", "rn", "n")} AS median_salary_usd
  FROM ranked GROUP BY ALL HAVING count(*) >= 5)
SELECT m.*, 100 * (m.median_salary_usd / p.median_salary_usd - 1) AS premium_pct
FROM medians m LEFT JOIN medians p ON p.work_year = m.work_year AND p.role_family = m.role_family AND p.remote_work = 'In person'"""


EMPLOYER_BENCHMARK_GAP_SQL = f"""
WITH compared AS ({LISTINGS_VS_BENCHMARK_SQL}),
gaps AS (
  SELECT company_name, 100 * (salary_yearly_usd_min / eu_avg_salary_usd - 1) AS gap FROM compared
  WHERE company_name IS NOT NULL AND salary_yearly_usd_min IS NOT NULL AND eu_avg_salary_usd IS NOT NULL)
SELECT company_name, count(*) AS listings, count(*) FILTER (gap < 0) AS below_benchmark,
  list_sort(list(gap))[CAST(ceil(count(*) / 2.0) AS BIGINT)] AS median_gap_pct
FROM gaps GROUP BY company_name"""


_TEXT_COLUMNS = ["offer_id", "title", "company", "location", "salary_text", "posted_relative", "url", "contact_name"]
SCRAPE_FILL_DRIFT_SQL = f"""
WITH scrapes AS (SELECT DISTINCT * FROM listing_scrapes),
shares AS ({" UNION ALL ".join(f"""
  SELECT _scraped_at, '{c}' AS column_name, count(*) AS row_count,
    100.0::DOUBLE * count(*) FILTER (regexp_replace({c}, '{_SPACE}+', '', 'g') <> '') / count(*) AS fill_pct
  FROM scrapes GROUP BY _scraped_at""" for c in _TEXT_COLUMNS)}),
compared AS (
  SELECT *, avg(fill_pct) OVER (PARTITION BY column_name ORDER BY _scraped_at ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS usual_pct
  FROM shares)
SELECT *, coalesce(usual_pct - fill_pct > 20 + 1e-9, false) AS alert FROM compared"""


DISTINCT_VACANCIES_SQL = _LISTINGS + """,
spans AS (
  SELECT md5(offer_id) AS listing_id, min(_scraped_at) AS first_seen, max(_scraped_at) AS last_seen
  FROM listing_scrapes WHERE offer_id IS NOT NULL GROUP BY offer_id),
runs AS (
  SELECT company_name, job_title_raw, location_city, role_family, seniority, first_seen, last_seen,
    max(last_seen) OVER (PARTITION BY company_name, job_title_raw, location_city ORDER BY first_seen, listing_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before, listing_id
  FROM stg_listings JOIN spans USING (listing_id) WHERE company_name IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (epoch_us(first_seen) - epoch_us(seen_before) > 30 * 86400000000) OVER (
    PARTITION BY company_name, job_title_raw, location_city ORDER BY first_seen, listing_id) AS vacancy
  FROM runs)
SELECT company_name, job_title_raw, location_city, role_family, seniority, min(first_seen) AS first_seen,
  max(last_seen) AS last_seen, count(*) AS n_offers
FROM numbered GROUP BY company_name, job_title_raw, location_city, role_family, seniority, vacancy"""


_RULES = ", ".join(f"({n}, {sql_literal(s)}, {sql_literal(role)})" for n, (s, role) in enumerate(flat_rules(ROLE_FAMILY_RULES), 1))
ROLE_RULE_AUDIT_SQL = with_ctes(SURVEY_CTES, LISTING_CTES) + f""",
rules(rule_no, substring, role_family) AS (VALUES {_RULES}),
titles AS (
  SELECT 'survey' AS source, DevType AS title, row_number() OVER () AS id FROM survey_snapshot
  UNION ALL SELECT 'listings', title, row_number() OVER () FROM latest_scrape),
matches AS (
  SELECT source, rule_no, first_value(rule_no) OVER in_order AS first_no, role_family <> first_value(role_family) OVER in_order AS overruled
  FROM titles JOIN rules ON contains(lower(title), substring) WINDOW in_order AS (PARTITION BY source, id ORDER BY rule_no))
SELECT source, rule_no, substring, role_family, count(first_no) AS matched, count(*) FILTER (first_no = rule_no) AS decided,
  count(*) FILTER (overruled) AS overruled
FROM (SELECT DISTINCT source FROM titles) CROSS JOIN rules LEFT JOIN matches USING (source, rule_no) GROUP BY ALL"""


# The regional statistics once over all loads and once without the newest.
PUBLISHED_PAY_CHANGES_SQL = with_ctes(
    SURVEY_CTES, MART_CTES,
    suffixed(SURVEY_CTES + "," + MART_CTES, [*_SURVEY_NAMES, "fact_ranked", "salary_by_region", "job_market_kpis", "role_benchmark"], "_old",
             "FROM survey_responses)", "FROM survey_responses WHERE _bq_loaded_at < (SELECT max(_bq_loaded_at) FROM survey_responses))"),
) + f"""
SELECT {_SEG}, CASE WHEN o.respondent_count IS NULL THEN 'added' WHEN n.respondent_count IS NULL THEN 'withdrawn' ELSE 'changed' END AS change,
  o.respondent_count AS old_respondents, n.respondent_count AS new_respondents, o.median_salary_usd AS old_median_usd,
  n.median_salary_usd AS new_median_usd, 100 * (n.median_salary_usd / o.median_salary_usd - 1) AS median_change_pct
FROM salary_by_region_old o FULL JOIN salary_by_region n USING ({_SEG}) WHERE o IS DISTINCT FROM n"""


WORLD_PAY_INDEX_SQL = _SURVEY + f""",
worldwide AS (
  SELECT *, {_role("job_title_raw")} AS role_family, {_TIER} AS seniority_tier FROM stg_survey WHERE country_name IS NOT NULL),
world_bounds AS (
  SELECT country_name, quantile_cont(comp_yearly_usd, 0.01) AS lo, quantile_cont(comp_yearly_usd, 0.99) AS hi
  FROM worldwide WHERE role_family <> 'Other' GROUP BY country_name),
kept AS (
  SELECT w.*, c.eu_region, c.country_name IS NOT NULL AS european
  FROM worldwide w JOIN world_bounds USING (country_name) LEFT JOIN countries c USING (country_name)
  WHERE role_family <> 'Other' AND comp_yearly_usd BETWEEN lo * (1 - 1e-9) AND hi * (1 + 1e-9)),
usual AS (SELECT role_family, seniority_tier, avg(comp_yearly_usd) AS reference FROM kept WHERE european GROUP BY ALL)
SELECT country_name, eu_region, count(*) AS respondent_count, avg(comp_yearly_usd) AS avg_salary_usd,
  100 * sum(comp_yearly_usd) / sum(reference) AS pay_index
FROM kept JOIN usual USING (role_family, seniority_tier) GROUP BY country_name, eu_region HAVING count(*) >= 5"""
