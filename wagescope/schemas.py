"""Explicit schemas for every raw input and published relation.

Readers pass these to ``spark.read`` so that no job depends on schema
inference, and writers select columns in this order before publishing.
"""

from pyspark.sql import types as T

SURVEY_RAW = T.StructType(
    [
        T.StructField("ResponseId", T.LongType()),
        T.StructField("Country", T.StringType()),
        T.StructField("DevType", T.StringType()),
        T.StructField("WorkExp", T.DoubleType()),
        T.StructField("ConvertedCompYearly", T.DoubleType()),
        T.StructField("Currency", T.StringType()),
        T.StructField("Employment", T.StringType()),
        T.StructField("LanguageHaveWorkedWith", T.StringType()),
        T.StructField("_bq_loaded_at", T.TimestampType()),
    ]
)

# Answers of earlier survey years carry their year and the remote-work answer.
SURVEY_ARCHIVE = T.StructType(
    [T.StructField("SurveyYear", T.LongType()), *SURVEY_RAW.fields[:-1], T.StructField("RemoteWork", T.StringType()),
     SURVEY_RAW.fields[-1]]
)

LISTING_RAW = T.StructType(
    [
        T.StructField("offer_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("salary_text", T.StringType()),
        T.StructField("posted_relative", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("contact_name", T.StringType()),
        T.StructField("_scraped_at", T.TimestampType()),
    ]
)

LISTING_PAGES = T.StructType(
    [
        T.StructField("_scraped_at", T.TimestampType()),
        T.StructField("page_num", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

DETAIL_PAGES = T.StructType(
    [
        T.StructField("_scraped_at", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

COUNTRIES = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("eu_region", T.StringType()),
        T.StructField("eu_member", T.BooleanType()),
        T.StructField("typical_currency", T.StringType()),
    ]
)

FX_RATES = T.StructType(
    [
        T.StructField("year", T.LongType()),
        T.StructField("eur_to_usd", T.DoubleType()),
        T.StructField("usd_to_eur", T.DoubleType()),
    ]
)

# Cards pulled out of stored search-result pages.
LISTING_CARDS = T.StructType(
    [
        T.StructField("_scraped_at", T.TimestampType()),
        T.StructField("page_num", T.IntegerType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("offer_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("salary_text", T.StringType()),
        T.StructField("posted_relative", T.StringType()),
        T.StructField("href", T.StringType()),
        T.StructField("has_next", T.BooleanType()),
    ]
)

# One row per stored page: its card count and next-link flag, from the same parse.
PAGE_SUMMARY = T.StructType(
    [
        T.StructField("_scraped_at", T.TimestampType()),
        T.StructField("page_num", T.IntegerType()),
        T.StructField("n_cards", T.IntegerType()),
        T.StructField("has_next", T.BooleanType()),
    ]
)

DETAIL_CONTACTS = T.StructType(
    [
        T.StructField("_scraped_at", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("contact_name", T.StringType()),
    ]
)

STG_SURVEY_COLUMNS = [
    "response_id",
    "country_name",
    "job_title_raw",
    "experience_level_code",
    "comp_yearly_usd",
    "currency_raw",
    "employment_type_code",
    "work_year",
    "_bq_loaded_at",
]

ROLES_CLASSIFIED_COLUMNS = [
    "response_id",
    "country_code",
    "country_name",
    "eu_region",
    "eu_member",
    "employment_type_code",
    "job_title_raw",
    "experience_level_code",
    "comp_yearly_usd",
    "currency_raw",
    "work_year",
    "_bq_loaded_at",
    "source",
    "role_family",
    "seniority_tier",
]

SALARY_FILTERED_COLUMNS = [
    "response_id",
    "country_code",
    "country_name",
    "eu_region",
    "eu_member",
    "employment_type_code",
    "job_title_raw",
    "role_family",
    "seniority_tier",
    "experience_level_code",
    "comp_yearly_usd",
    "currency_raw",
    "work_year",
    "_bq_loaded_at",
]

FACT_COMPENSATION_COLUMNS = [
    "response_id",
    "country_code",
    "country_name",
    "eu_region",
    "eu_member",
    "role_family",
    "seniority_tier",
    "employment_type_code",
    "comp_yearly_usd",
    "comp_yearly_eur",
    "work_year",
    "_bq_loaded_at",
]

STG_LISTINGS_COLUMNS = [
    "listing_id",
    "offer_id",
    "listing_url",
    "job_title_raw",
    "company_name",
    "is_remote",
    "location_city",
    "salary_period",
    "salary_eur_min",
    "salary_eur_max",
    "role_family",
    "seniority",
    "_scraped_at",
    "scraped_date",
    "work_year",
]

FACT_JOB_LISTINGS_COLUMNS = [
    "listing_id",
    "offer_id",
    "listing_url",
    "job_title_raw",
    "role_family",
    "seniority",
    "company_name",
    "location_city",
    "is_remote",
    "salary_period",
    "salary_eur_min",
    "salary_eur_max",
    "salary_monthly_eur_min",
    "salary_monthly_eur_max",
    "salary_yearly_eur_min",
    "salary_yearly_eur_max",
    "salary_yearly_usd_min",
    "salary_yearly_usd_max",
    "work_year",
    "scraped_date",
    "_scraped_at",
]

SEGMENT_KEYS = ["eu_region", "country_name", "role_family", "seniority_tier"]

SALARY_BY_REGION_COLUMNS = SEGMENT_KEYS + [
    "respondent_count",
    "avg_salary_usd",
    "min_salary_usd",
    "p25_salary_usd",
    "median_salary_usd",
    "p75_salary_usd",
    "max_salary_usd",
    "avg_salary_eur",
    "min_salary_eur",
    "p25_salary_eur",
    "median_salary_eur",
    "p75_salary_eur",
    "max_salary_eur",
]
