"""Survey side: snapshot, staging, classification, outlier trimming and the fact source.

Every function takes and returns lazy DataFrames, so a whole chain compiles
into one plan and Catalyst prunes columns and pushes filters down to the scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagescope import schemas
from wagescope.functions import classify, text
from wagescope.functions.rules import OTHER_ROLE
from wagescope.operators.dedup import latest_per_key
from wagescope.functions.pay import convert_currency
from wagescope.operators.lookup import join_fx, sized_lookup
from wagescope.operators.ranks import continuous_percentiles

SURVEY_TIE_COLUMNS = [
    "Country",
    "DevType",
    "WorkExp",
    "ConvertedCompYearly",
    "Currency",
    "Employment",
    "LanguageHaveWorkedWith",
]

PAY_LO = 10_000
PAY_HI = 500_000
SURVEY_YEAR = 2025
# Relative slack when comparing pay with an interpolated bound.
BOUND_TOLERANCE = 1e-9


def survey_snapshot(raw: DataFrame, by=()) -> DataFrame:
    """Current answer per respondent: the newest delivery, ties broken by the other columns.

    ``by`` names extra columns that split the log into independent versions
    (each gets its own snapshot); they are carried through.
    """
    return latest_per_key(raw, ["ResponseId", *by], "_bq_loaded_at", SURVEY_TIE_COLUMNS).select(
        *schemas.SURVEY_RAW.fieldNames(), *by
    )


def pay_in_band(pay, lo=PAY_LO, hi=PAY_HI):
    """True when ``pay`` is a number (not NULL, not NaN) inside [lo, hi]."""
    p = F.col(pay) if isinstance(pay, str) else pay
    return p.isNotNull() & ~F.isnan(p) & (p >= lo) & (p <= hi)


def valid_response_filter(raw: DataFrame, lo=PAY_LO, hi=PAY_HI) -> DataFrame:
    """Rows with pay inside the band and a role answer present; repeats stay."""
    return raw.where(pay_in_band("ConvertedCompYearly", lo, hi) & F.col("DevType").isNotNull())


def stg_survey(snapshot: DataFrame, lo=PAY_LO, hi=PAY_HI, year=SURVEY_YEAR, by=()) -> DataFrame:
    """Stage current answers: band filter, renamed columns, country, experience code and key."""
    kept = valid_response_filter(snapshot, lo, hi)
    return kept.select(
        *by,
        text.surrogate_key("ResponseId").alias("response_id"),
        text.normalize_country("Country").alias("country_name"),
        F.col("DevType").alias("job_title_raw"),
        classify.experience_code("WorkExp").alias("experience_level_code"),
        F.col("ConvertedCompYearly").alias("comp_yearly_usd"),
        F.col("Currency").alias("currency_raw"),
        F.col("Employment").alias("employment_type_code"),
        F.lit(year).cast("long").alias("work_year"),
        F.col("_bq_loaded_at"),
    )


def join_country(df: DataFrame, countries: DataFrame, name_col: str = "country_name") -> DataFrame:
    """Inner join on the exact country name; adds code, region and EU flag.

    NULL, non-European and unmatched names drop out. Country names are unique
    in the lookup, so no row multiplies.
    """
    lookup = sized_lookup(
        countries.select(
            F.col("country_name").alias(name_col), "country_code", "eu_region", "eu_member"
        )
    )
    return df.join(lookup, name_col, "inner")


def country_join_of_snapshot(snapshot: DataFrame, countries: DataFrame) -> DataFrame:
    """Current answers attached to their European country, without pay or role filters."""
    named = snapshot.select("ResponseId", text.normalize_country("Country").alias("country_name"))
    return join_country(named, countries).select(
        "ResponseId", "country_name", "country_code", "eu_region", "eu_member"
    )


def roles_classified(stg: DataFrame, countries: DataFrame, by=()) -> DataFrame:
    """European data-role answers with role family and seniority tier."""
    joined = join_country(stg, countries)
    classified = joined.select(
        *[c for c in stg.columns],
        "country_code",
        "eu_region",
        "eu_member",
        F.lit("so_survey").alias("source"),
        classify.role_family("job_title_raw").alias("role_family"),
        classify.tier_from_code("experience_level_code").alias("seniority_tier"),
    )
    return classified.where(F.col("role_family") != OTHER_ROLE).select(
        *by, *schemas.ROLES_CLASSIFIED_COLUMNS
    )


def percentile_bounds(df: DataFrame, keys, p_lo=0.01, p_hi=0.99, value="comp_yearly_usd") -> DataFrame:
    """Exact continuous ``p_lo`` and ``p_hi`` percentiles of pay per group."""
    return continuous_percentiles(df, keys, value, {"pay_p01": p_lo, "pay_p99": p_hi})


def trim_outliers(df: DataFrame, keys, p_lo=0.01, p_hi=0.99, value="comp_yearly_usd") -> DataFrame:
    """Keep rows whose pay lies inside their group's interpolated percentile band.

    Bounds are computed over all rows of a group. A value within
    ``BOUND_TOLERANCE`` (relative) of a bound counts as inside, so tied values
    sitting on a bound stay whatever the interpolation's last bit.

    The bounds are broadcast, so ``keys`` must have few values: countries of
    the lookup, whose size was checked, role families and load waves do.
    """
    bounds = F.broadcast(percentile_bounds(df, keys, p_lo, p_hi, value).select(*keys, "pay_p01", "pay_p99"))
    v = F.col(value)
    lo, hi = F.col("pay_p01"), F.col("pay_p99")
    inside = (v >= lo - F.abs(lo) * BOUND_TOLERANCE) & (v <= hi + F.abs(hi) * BOUND_TOLERANCE)
    return df.join(bounds, list(keys)).where(inside).drop("pay_p01", "pay_p99")


def salary_filtered(classified: DataFrame, p_lo=0.01, p_hi=0.99, by=()) -> DataFrame:
    """Drop each country's pay outliers (bounds over all roles and tiers of the country)."""
    return trim_outliers(classified, ["country_code", *by], p_lo, p_hi).select(
        *by, *schemas.SALARY_FILTERED_COLUMNS
    )


def trim_outliers_by_country_role(classified: DataFrame, p_lo=0.01, p_hi=0.99) -> DataFrame:
    """As ``salary_filtered`` but with bounds per country and role family."""
    return trim_outliers(classified, ["country_code", "role_family"], p_lo, p_hi).select(
        *schemas.SALARY_FILTERED_COLUMNS
    )


def fact_compensation_source(filtered: DataFrame, rates: DataFrame, by=()) -> DataFrame:
    """Trimmed answers with pay in EUR at their year's rate; no rate gives NULL."""
    return join_fx(filtered, rates, "usd_to_eur").select(
        *by,
        *[F.col(c) for c in schemas.FACT_COMPENSATION_COLUMNS if c not in ("comp_yearly_eur",)],
        convert_currency("comp_yearly_usd", "usd_to_eur").alias("comp_yearly_eur"),
    ).select(*by, *schemas.FACT_COMPENSATION_COLUMNS)


def survey_pipeline(raw: DataFrame, countries: DataFrame, rates: DataFrame, year=SURVEY_YEAR, by=()) -> dict:
    """All survey relations from the raw log, as lazy DataFrames keyed by name.

    With ``by``, each value of those columns is an independent version of the
    log, processed side by side in the same plan.
    """
    snap = survey_snapshot(raw, by)
    stg = stg_survey(snap, year=year, by=by)
    classified = roles_classified(stg, countries, by)
    filtered = salary_filtered(classified, by=by)
    return {
        "survey_snapshot": snap,
        "stg_survey": stg,
        "roles_classified": classified,
        "salary_filtered": filtered,
        "fact_compensation_source": fact_compensation_source(filtered, rates, by),
    }
