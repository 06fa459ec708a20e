"""Listing side: newest scrape per offer, staging, pay normalisation and the fact source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagescope import schemas
from wagescope.functions import classify, pay, text
from wagescope.functions.rules import OTHER_ROLE
from wagescope.operators.dedup import latest_per_key
from wagescope.operators.incremental import after_mark
from wagescope.operators.lookup import join_fx

# Tie-break among scrapes of one offer sharing a stamp: the other non-personal columns.
LISTING_TIE_COLUMNS = ["title", "company", "location", "salary_text", "posted_relative", "url"]
# Tie-break on staged rows: every staged column that can differ between scrapes of one offer.
STAGED_TIE_COLUMNS = ["job_title_raw", "company_name", "location_city", "is_remote", "salary_period",
                      "salary_eur_min", "salary_eur_max", "listing_url"]


def latest_scrape_per_offer(raw: DataFrame) -> DataFrame:
    """Newest scrape of every raw offer id text (NULL ids form one group), before any filter."""
    return latest_per_key(raw, ["offer_id"], "_scraped_at", LISTING_TIE_COLUMNS).select(
        *schemas.LISTING_RAW.fieldNames()
    )


def valid_offer_filter(df: DataFrame, offer: str = "offer_id") -> DataFrame:
    """Drop rows without a raw offer id; a non-numeric id stays (its number reads as NULL later)."""
    return df.where(F.col(offer).isNotNull())


def it_job_filter(df: DataFrame, title: str = "title") -> DataFrame:
    """Keep rows whose lower-cased title contains an IT keyword; NULL titles drop out."""
    return df.where(classify.lowered_once(title, classify.has_it_keyword))


def data_role_filter(df: DataFrame, role=None, title: str = "title") -> DataFrame:
    """Drop rows of role family Other (from ``role`` or, without it, classified from ``title``)."""
    return df.where(F.col(role) != OTHER_ROLE if role else classify.has_role_family(title))


def staging_keep(df: DataFrame, title: str = "title", offer: str = "offer_id") -> DataFrame:
    """Staging filters: a raw id present, an IT title and a data role family."""
    return data_role_filter(it_job_filter(valid_offer_filter(df, offer), title), title=title)


def salary_range(df: DataFrame, text_col: str = "salary_text") -> DataFrame:
    """Add the pay period and the integer minimum and maximum parsed from free pay text."""
    return (
        df.withColumn("salary_period", text.salary_period(text_col))
        .withColumn("salary_eur_min", text.salary_min(text_col))
        .withColumn("salary_eur_max", text.salary_max(text_col))
    )


def scrape_calendar(df: DataFrame, ts: str = "_scraped_at") -> DataFrame:
    """Add the UTC date and year of the scrape stamp."""
    return df.withColumn("scraped_date", text.utc_date(ts)).withColumn("work_year", text.utc_year(ts))


def stage_rows(latest: DataFrame) -> DataFrame:
    """Parse and project already-filtered newest scrapes into the staged schema.

    ``contact_name`` is left out here, so personal data never reaches a staged
    relation.
    """
    parsed = scrape_calendar(salary_range(latest))
    return parsed.select(
        text.surrogate_key("offer_id").alias("listing_id"),
        text.offer_number("offer_id").alias("offer_id"),
        F.col("url").alias("listing_url"),
        F.col("title").alias("job_title_raw"),
        F.col("company").alias("company_name"),
        text.remote_flag("location").alias("is_remote"),
        text.location_city("location").alias("location_city"),
        "salary_period",
        "salary_eur_min",
        "salary_eur_max",
        classify.role_family("title").alias("role_family"),
        classify.seniority_from_title("title").alias("seniority"),
        F.col("_scraped_at"),
        "scraped_date",
        "work_year",
    )


def stg_listings(raw: DataFrame) -> DataFrame:
    """Newest scrape per offer, IT and data roles only, parsed and keyed.

    The newest scrape decides: when it fails a filter, no older scrape
    stands in for it.
    """
    return stage_rows(staging_keep(latest_scrape_per_offer(raw)))


def normalize_pay(df: DataFrame, hours: int = pay.HOURS_PER_MONTH, months: int = pay.MONTHS_PER_YEAR) -> DataFrame:
    """Add monthly and yearly EUR pay for both bounds; a NULL period gives NULL amounts."""
    period = F.col("salary_period")
    out = df
    for side in ("min", "max"):
        amount = F.col(f"salary_eur_{side}")
        out = out.withColumn(f"salary_monthly_eur_{side}", pay.monthly_pay(amount, period, hours)).withColumn(
            f"salary_yearly_eur_{side}", pay.yearly_pay(amount, period, hours, months)
        )
    return out


def fact_job_listings_source(stg: DataFrame, rates: DataFrame) -> DataFrame:
    """Staged listings with monthly and yearly EUR pay and yearly USD at the year's rate."""
    joined = normalize_pay(join_fx(stg, rates, "eur_to_usd"))
    period, rate = F.col("salary_period"), F.col("eur_to_usd")
    return joined.select(
        *[c for c in schemas.FACT_JOB_LISTINGS_COLUMNS if c not in ("salary_yearly_usd_min", "salary_yearly_usd_max")],
        pay.convert_currency(pay.yearly_pay_exact(F.col("salary_eur_min"), period), rate).alias("salary_yearly_usd_min"),
        pay.convert_currency(pay.yearly_pay_exact(F.col("salary_eur_max"), period), rate).alias("salary_yearly_usd_max"),
    ).select(*schemas.FACT_JOB_LISTINGS_COLUMNS)


def salary_text_parse(raw: DataFrame) -> DataFrame:
    """Pay period and integer bounds of every distinct pay text (NULL as one row)."""
    return raw.select("salary_text").distinct().select(
        "salary_text",
        text.salary_period("salary_text").alias("salary_period"),
        text.salary_min("salary_text").alias("salary_eur_min"),
        text.salary_max("salary_text").alias("salary_eur_max"),
    )


def location_parse(raw: DataFrame) -> DataFrame:
    """Remote flag and city of every distinct location text (NULL as one row)."""
    return raw.select("location").distinct().select(
        "location",
        text.remote_flag("location").alias("is_remote"),
        text.location_city("location").alias("location_city"),
    )


def classify_listing_titles(raw: DataFrame) -> DataFrame:
    """IT-job flag, role family and seniority of every distinct title (NULL as one row)."""
    return raw.select("title").distinct().select(
        "title",
        classify.is_it_job("title").alias("is_it_job"),
        classify.role_family("title").alias("role_family"),
        classify.seniority_from_title("title").alias("seniority"),
    )


def listing_key_collisions(raw: DataFrame) -> DataFrame:
    """Offer numbers reached from two or more distinct raw id texts.

    Each such number becomes several listings downstream, because the listing
    key hashes the raw text.
    """
    per_text = (
        raw.where(F.col("offer_id").isNotNull())
        .groupBy("offer_id")
        .agg(F.count("*").alias("_rows"))
        .select(F.col("offer_id").alias("raw_id"), text.offer_number("offer_id").alias("offer_id"), "_rows")
        .where(F.col("offer_id").isNotNull())
    )
    return (
        per_text.groupBy("offer_id")
        .agg(
            F.sort_array(F.collect_list("raw_id")).alias("raw_ids"),
            F.sum("_rows").cast("long").alias("n_rows"),
        )
        .where(F.size("raw_ids") >= 2)
    )


def fact_job_listings_since(raw: DataFrame, rates: DataFrame):
    """Source of the listing fact as a function of the target's mark, for ``refresh``.

    With a mark, only raw rows stamped after it are staged. That is exact for
    the strict watermark: an offer with a scrape after the mark has its newest
    scrape (and every scrape tied with it) after the mark, and an offer
    without one contributes no row newer than the mark. So a daily run reads
    the new part of the raw log, and the stamp predicate reaches the scan,
    instead of re-staging the whole history.
    """
    def build(mark):
        return fact_job_listings_source(stg_listings(after_mark(raw, "_scraped_at", mark)), rates)

    return build
