"""Published marts and dimensions built from the two facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagescope import schemas
from wagescope.functions import classify
from wagescope.functions.rules import OTHER_ROLE, SENIORITY_DIMENSION
from wagescope.functions.text import surrogate_key
from wagescope.operators.lookup import sized_lookup
from wagescope.operators.ranks import discrete_quantiles

MIN_SEGMENT_SIZE = 5
SALARY_FLOOR_USD = 15_000
QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}

# Quartiles from the approximate sketch are within rank n / APPROX_ACCURACY of exact.
APPROX_ACCURACY = 10_000


# Segment measures and the suffix of their published columns.
SEGMENT_MEASURES = {"comp_yearly_usd": "usd", "comp_yearly_eur": "eur"}


def segment_stats(fact: DataFrame, keys=schemas.SEGMENT_KEYS, measures=SEGMENT_MEASURES) -> DataFrame:
    """Row count and unrounded mean, minimum and maximum of each measure per segment.

    One partial aggregation; NULL measure values are ignored by the means and
    extremes but counted as respondents.
    """
    aggs = [F.count("*").cast("long").alias("respondent_count")]
    for col, suffix in measures.items():
        aggs += [
            F.avg(col).alias(f"avg_salary_{suffix}"),
            F.min(col).cast("double").alias(f"min_salary_{suffix}"),
            F.max(col).cast("double").alias(f"max_salary_{suffix}"),
        ]
    return fact.groupBy(*keys).agg(*aggs)


def segment_quantiles(fact: DataFrame, keys=schemas.SEGMENT_KEYS, measures=SEGMENT_MEASURES,
                      quantiles=QUARTILES, exact: bool = True, accuracy: int = None) -> DataFrame:
    """Quartiles of each measure per segment: the value at one-based rank ``ceil(q * n)``.

    Exact mode stacks all measures into one long column and selects ranks in
    one pass (``operators.ranks``); approximate mode uses a mergeable sketch
    whose rank error is at most ``n / accuracy``. NULL values are skipped.
    """
    keys = list(keys)
    if not exact:
        acc = accuracy or APPROX_ACCURACY
        aggs = []
        for col, suffix in measures.items():
            sketch = F.percentile_approx(col, list(quantiles.values()), acc)
            aggs += [sketch[i].alias(f"{name}_salary_{suffix}") for i, name in enumerate(quantiles)]
        return fact.groupBy(*keys).agg(*aggs)
    long = fact.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(suffix).alias("_measure"), F.col(col).cast("double").alias("_value"))
                            for col, suffix in measures.items()])).alias("_m"),
    ).select(*keys, "_m._measure", "_m._value")
    ranked = discrete_quantiles(long, keys + ["_measure"], "_value", quantiles)
    return ranked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_measure") == suffix, F.col(name))).alias(f"{name}_salary_{suffix}")
          for suffix in measures.values() for name in quantiles]
    )


def suppress_small_segments(segments: DataFrame, k: int = MIN_SEGMENT_SIZE) -> DataFrame:
    """Drop segments with fewer than ``k`` respondents."""
    return segments.where(F.col("respondent_count") >= k)


def salary_by_region(fact: DataFrame, k: int = MIN_SEGMENT_SIZE) -> DataFrame:
    """Pay statistics per region, country, role family and tier; segments under ``k`` rows are suppressed.

    Quartiles are the values at one-based rank ``ceil(q * n)``; EUR figures
    ignore NULL EUR pay. Every figure is rounded half away from zero.
    """
    keys = schemas.SEGMENT_KEYS
    stats = suppress_small_segments(segment_stats(fact), k)
    joined = stats.join(segment_quantiles(fact), keys, "left")
    figures = [c for c in schemas.SALARY_BY_REGION_COLUMNS if c not in keys + ["respondent_count"]]
    return joined.select(
        *keys,
        "respondent_count",
        *[F.round(F.col(c).cast("double"), 0).alias(c) for c in figures],
    )


def segment_quantiles_approx(fact: DataFrame, k: int = MIN_SEGMENT_SIZE, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per-segment USD quartiles from a mergeable sketch; counts are exact.

    Each quartile is a member of its segment within rank ``n / accuracy`` of
    the exact ``ceil(q * n)``; the sketch is combined map-side, so memory per
    segment stays bounded however large the segment grows.
    """
    keys = schemas.SEGMENT_KEYS
    usd = {"comp_yearly_usd": "usd"}
    stats = suppress_small_segments(segment_stats(fact, keys, usd), k).select(*keys, "respondent_count")
    quartiles = segment_quantiles(fact, keys, usd, exact=False, accuracy=accuracy)
    return stats.join(quartiles, keys).select(
        *keys,
        "respondent_count",
        *[F.round(F.col(f"{name}_salary_usd"), 0).alias(f"{name}_salary_usd") for name in QUARTILES],
    )


KPI_KEYS = ["role_family", "seniority_tier"]


def _weighted_kpi_aggs():
    n, avg = F.col("respondent_count"), F.col("avg_salary_usd")
    return [
        F.sum(n).cast("long").alias("total_respondents"),
        F.round(F.try_divide(F.sum(avg * n), F.sum(n)), 0).cast("double").alias("weighted_avg_salary_usd"),
    ]


def _median_spread_aggs():
    med = F.col("median_salary_usd")
    return [
        F.min(med).alias("min_country_median_usd"),
        F.max(med).alias("max_country_median_usd"),
        F.round(F.max(med) - F.min(med), 0).alias("salary_spread_usd"),
    ]


def weighted_kpi_rollup(segments: DataFrame) -> DataFrame:
    """Per role and tier: total respondents and the count-weighted mean of segment means, rounded."""
    return segments.groupBy(*KPI_KEYS).agg(*_weighted_kpi_aggs())


def median_spread(segments: DataFrame) -> DataFrame:
    """Per role and tier: lowest and highest country median and their rounded difference."""
    return segments.groupBy(*KPI_KEYS).agg(*_median_spread_aggs())


def order_by_tier(df: DataFrame) -> DataFrame:
    """Sort by role family, then tier: Junior, Mid, Senior, Staff / Lead, anything else."""
    return df.orderBy("role_family", classify.tier_order("seniority_tier"))


def job_market_kpis(segments: DataFrame) -> DataFrame:
    """Per role and tier: respondents, count-weighted mean of segment means and median spread.

    Works on published (rounded, suppressed) segments, so respondents of
    suppressed segments count nowhere. Both roll-ups run in one aggregation.
    """
    return order_by_tier(segments.groupBy(*KPI_KEYS).agg(*_weighted_kpi_aggs(), *_median_spread_aggs()))


def role_benchmark_rollup(kpis: DataFrame) -> DataFrame:
    """Per role family: weighted mean pay (unrounded), extreme country medians, respondents."""
    t, w = F.col("total_respondents"), F.col("weighted_avg_salary_usd")
    return kpis.groupBy("role_family").agg(
        F.try_divide(F.sum(w * t), F.sum(t)).cast("double").alias("avg_salary_usd"),
        F.min("min_country_median_usd").alias("min_country_median_usd"),
        F.max("max_country_median_usd").alias("max_country_median_usd"),
        F.sum(t).cast("long").alias("respondent_count"),
    )


def with_benchmark(listings: DataFrame, kpis: DataFrame) -> DataFrame:
    """Attach the European benchmark of each row's role and seniority, else of its role, else NULL.

    Each of the four benchmark columns falls back separately. The KPI table has at most one row per role
    family and tier (five families, five tiers), so both sides are broadcast.
    """
    by_tier = kpis.select(
        "role_family",
        F.col("seniority_tier").alias("seniority"),
        F.col("weighted_avg_salary_usd").alias("_t_avg"),
        F.col("min_country_median_usd").alias("_t_min"),
        F.col("max_country_median_usd").alias("_t_max"),
        F.col("total_respondents").alias("_t_n"),
    )
    by_role = role_benchmark_rollup(kpis).select(
        "role_family",
        F.col("avg_salary_usd").alias("_r_avg"),
        F.col("min_country_median_usd").alias("_r_min"),
        F.col("max_country_median_usd").alias("_r_max"),
        F.col("respondent_count").alias("_r_n"),
    )
    joined = listings.join(F.broadcast(by_tier), ["role_family", "seniority"], "left").join(
        F.broadcast(by_role), "role_family", "left"
    )
    return (
        joined.withColumn("eu_avg_salary_usd", F.coalesce("_t_avg", "_r_avg"))
        .withColumn("eu_min_country_median_usd", F.coalesce("_t_min", "_r_min"))
        .withColumn("eu_max_country_median_usd", F.coalesce("_t_max", "_r_max"))
        .withColumn("eu_respondent_count", F.coalesce("_t_n", "_r_n"))
        .drop("_t_avg", "_t_min", "_t_max", "_t_n", "_r_avg", "_r_min", "_r_max", "_r_n")
    )


def benchmark_fallback_join(listings: DataFrame, kpis: DataFrame) -> DataFrame:
    """Listings with their European benchmark; those without any are dropped."""
    return with_benchmark(listings, kpis).where(F.col("eu_respondent_count").isNotNull())


def listings_vs_benchmark(fact_listings: DataFrame, kpis: DataFrame) -> DataFrame:
    """Data-role listings with yearly EUR pay beside the European benchmark; no gap is computed."""
    listings = fact_listings.where(
        (F.col("role_family") != OTHER_ROLE) & F.col("salary_yearly_eur_min").isNotNull()
    )
    return benchmark_fallback_join(listings, kpis).select(
        "listing_id",
        "offer_id",
        "listing_url",
        "job_title_raw",
        "role_family",
        "seniority",
        "company_name",
        "location_city",
        "is_remote",
        "salary_yearly_eur_min",
        "salary_yearly_eur_max",
        "salary_yearly_usd_min",
        "salary_yearly_usd_max",
        "scraped_date",
        "eu_avg_salary_usd",
        "eu_min_country_median_usd",
        "eu_max_country_median_usd",
        "eu_respondent_count",
    )


def dim_country(countries: DataFrame) -> DataFrame:
    """Country dimension: the lookup without its code, EU flag as boolean."""
    return countries.select(
        "country_name", "eu_region", F.col("eu_member").cast("boolean").alias("eu_member"), "typical_currency"
    )


def dim_role_family(classified: DataFrame) -> DataFrame:
    """Role families observed among classified answers (before trimming), hashed and ordered."""
    return (
        classified.select("role_family")
        .where(F.col("role_family").isNotNull())
        .distinct()
        .select(
            surrogate_key("role_family").alias("role_family_id"),
            "role_family",
            classify.role_display_order("role_family").alias("display_order"),
        )
    )


def dim_seniority(spark: SparkSession) -> DataFrame:
    """The five seniority tiers with display order and experience range labels."""
    return spark.createDataFrame(
        SENIORITY_DIMENSION, "seniority_tier string, display_order long, years_range string"
    )


def check_salary_floor(segments: DataFrame, floor: float = SALARY_FLOOR_USD) -> DataFrame:
    """Published segments whose USD median is strictly below ``floor``."""
    return segments.where(F.col("median_salary_usd") < floor).select(
        "country_name", "role_family", "seniority_tier", "median_salary_usd", "respondent_count"
    )


def slice_segments(
    segments: DataFrame,
    countries_dim: DataFrame,
    regions=None,
    roles=None,
    tiers=None,
    eu_member=True,
) -> DataFrame:
    """Published segments filtered by region, role, tier and EU membership.

    Membership comes from the country dimension; a segment whose country is
    missing there is returned only when ``eu_member`` is None.
    """
    out = segments
    for col, values in (("eu_region", regions), ("role_family", roles), ("seniority_tier", tiers)):
        if values is not None:
            out = out.where(F.col(col).isin(list(values)))
    if eu_member is not None:
        members = countries_dim.where(F.col("eu_member") == F.lit(bool(eu_member))).select("country_name")
        out = out.join(sized_lookup(members), "country_name", "left_semi")
    return out.select(*schemas.SALARY_BY_REGION_COLUMNS)
