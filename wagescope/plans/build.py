"""Building every relation in dependency order, then grading the result.

``build_models`` refreshes both facts (incrementally unless asked for a full
refresh), rebuilds the dimensions and marts from the written facts, and
returns each relation as it was written. ``quality_suite`` runs the checks
over those relations, and ``enforce_quality`` fails a build that has an
error-status check.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagescope.functions.rules import ACCEPTED_SALARY_PERIODS, ACCEPTED_TIERS, ROLE_FAMILY_ORDER
from wagescope.operators import incremental, quality
from wagescope.plans import listings, marts, survey
from wagescope.sources.published import publish_snapshot

# Relations in the order they are built.
BUILD_ORDER = [
    "stg_survey",
    "stg_listings",
    "roles_classified",
    "salary_filtered",
    "fact_compensation",
    "fact_job_listings",
    "dim_country",
    "dim_role_family",
    "dim_seniority",
    "salary_by_region",
    "job_market_kpis",
    "listings_vs_benchmark",
]


class DataQualityError(RuntimeError):
    """Raised when a build's quality suite has a check with status error."""


def build_models(
    spark: SparkSession,
    raw_survey: DataFrame,
    raw_listings: DataFrame,
    countries: DataFrame,
    rates: DataFrame,
    location,
    full_refresh: bool = False,
) -> dict:
    """Write every relation under ``location(name)`` and return them read back.

    Facts are written first; a failed fact write raises before any mart is
    published, so the marts of the previous build stay as they were.
    """
    out = {"survey_responses": raw_survey, "listing_scrapes": raw_listings}
    # Each layer is computed once and read back from its written table by the next.
    out["stg_survey"] = publish_snapshot(survey.stg_survey(survey.survey_snapshot(raw_survey)), location("stg_survey"))
    out["stg_listings"] = publish_snapshot(listings.stg_listings(raw_listings), location("stg_listings"))
    out["roles_classified"] = publish_snapshot(
        survey.roles_classified(out["stg_survey"], countries), location("roles_classified")
    )
    out["salary_filtered"] = publish_snapshot(survey.salary_filtered(out["roles_classified"]), location("salary_filtered"))
    out["fact_compensation"] = incremental.refresh(
        spark,
        survey.fact_compensation_source(out["salary_filtered"], rates),
        location("fact_compensation"),
        "response_id",
        "_bq_loaded_at",
        full_refresh,
    )
    out["fact_job_listings"] = incremental.refresh(
        spark,
        listings.fact_job_listings_source(out["stg_listings"], rates),
        location("fact_job_listings"),
        "listing_id",
        "_scraped_at",
        full_refresh,
    )
    out["dim_country"] = publish_snapshot(marts.dim_country(countries), location("dim_country"))
    out["dim_role_family"] = publish_snapshot(
        marts.dim_role_family(out["roles_classified"]), location("dim_role_family")
    )
    out["dim_seniority"] = publish_snapshot(marts.dim_seniority(spark), location("dim_seniority"))
    out["salary_by_region"] = publish_snapshot(
        marts.salary_by_region(out["fact_compensation"]), location("salary_by_region")
    )
    out["job_market_kpis"] = publish_snapshot(
        marts.job_market_kpis(out["salary_by_region"]), location("job_market_kpis")
    )
    out["listings_vs_benchmark"] = publish_snapshot(
        marts.listings_vs_benchmark(out["fact_job_listings"], out["job_market_kpis"]),
        location("listings_vs_benchmark"),
    )
    return out


# The default suite: (relation, check, column, accepted values, warn only).
# "unique" and "not_null" take no values; "salary_floor" checks published segments.
DEFAULT_CHECKS = [
    ("survey_responses", "unique", "ResponseId", None, False),
    ("survey_responses", "not_null", "ResponseId", None, False),
    ("survey_responses", "not_null", "Country", None, True),
    ("listing_scrapes", "not_null", "offer_id", None, False),
    ("stg_survey", "unique", "response_id", None, False),
    ("stg_survey", "not_null", "response_id", None, False),
    ("stg_survey", "not_null", "country_name", None, False),
    ("stg_survey", "not_null", "comp_yearly_usd", None, False),
    ("stg_survey", "not_null", "job_title_raw", None, False),
    ("stg_listings", "unique", "listing_id", None, False),
    ("stg_listings", "not_null", "listing_id", None, False),
    ("stg_listings", "not_null", "offer_id", None, False),
    ("stg_listings", "accepted_values", "salary_period", ACCEPTED_SALARY_PERIODS, True),
    ("roles_classified", "unique", "response_id", None, False),
    ("roles_classified", "not_null", "response_id", None, False),
    ("roles_classified", "not_null", "role_family", None, False),
    ("roles_classified", "accepted_values", "role_family", ROLE_FAMILY_ORDER, False),
    ("roles_classified", "not_null", "seniority_tier", None, False),
    ("roles_classified", "accepted_values", "seniority_tier", ACCEPTED_TIERS, False),
    ("salary_filtered", "unique", "response_id", None, False),
    ("salary_filtered", "not_null", "response_id", None, False),
    ("dim_country", "unique", "country_name", None, False),
    ("dim_country", "not_null", "country_name", None, False),
    ("dim_role_family", "unique", "role_family_id", None, False),
    ("dim_role_family", "not_null", "role_family_id", None, False),
    ("dim_role_family", "unique", "role_family", None, False),
    ("dim_role_family", "not_null", "role_family", None, False),
    ("dim_seniority", "unique", "seniority_tier", None, False),
    ("dim_seniority", "not_null", "seniority_tier", None, False),
    ("fact_compensation", "unique", "response_id", None, False),
    ("fact_compensation", "not_null", "response_id", None, False),
    ("fact_compensation", "not_null", "comp_yearly_usd", None, False),
    ("fact_job_listings", "unique", "listing_id", None, False),
    ("fact_job_listings", "not_null", "listing_id", None, False),
    ("salary_by_region", "salary_floor", None, None, False),
]


def quality_suite(rel: dict, checks=DEFAULT_CHECKS) -> DataFrame:
    """Run ``checks`` over the relations in ``rel``, one report row each."""
    rows, by_column = [], {}
    for relation, check, column, values, warn in checks:
        if check == "unique":
            rows.append(quality.unique_check(relation, rel[relation], column, warn))
        elif check == "salary_floor":
            rows.append(quality.rows_check(relation, check, marts.check_salary_floor(rel[relation]), warn))
        else:
            by_column.setdefault(relation, []).append((check, column, values, warn))
    rows += [quality.column_checks(relation, rel[relation], of_table) for relation, of_table in by_column.items()]
    return quality.quality_report(rows)


def enforce_quality(report: DataFrame) -> None:
    """Raise ``DataQualityError`` when any check of ``report`` has status error."""
    failed = quality.failed_checks(report)
    if failed:
        names = ", ".join(f"{f['relation']}.{f['column_name'] or f['check_name']} {f['check_name']}"
                          f" ({f['failures']})" for f in failed)
        raise DataQualityError(f"{len(failed)} quality checks failed: {names}")


def row_counts(rel: dict) -> DataFrame:
    """One row per built relation with its row count, in build order."""
    parts = [rel[name].agg(F.count("*").alias("row_count")).select(
        F.lit(name).alias("relation"), F.col("row_count").cast("long")) for name in BUILD_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
