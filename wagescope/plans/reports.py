"""Dashboard queries over the compensation fact and the survey snapshot.

Medians are the value at one-based rank ``ceil(n / 2)``, rounded half away
from zero, and groups with fewer than five rows are left out. They come from
the fact, because country medians cannot be combined into a wider median.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagescope.functions.rules import (
    DATA_ANALYTICS,
    DATA_ENGINEERING,
    DATA_SCIENCE,
    DATABASE_ADMINISTRATION,
    ML_AI_ENGINEERING,
    OTHER_ROLE,
    ROLE_FAMILY_RULES,
    flat_rules,
)
from wagescope.functions.classify import role_family, tier_from_code
from wagescope.operators.dedup import latest_per_key
from wagescope.operators.lookup import sized_lookup
from wagescope.operators.ranks import discrete_quantiles, join_on_keys
from wagescope.functions.text import normalize_country, surrogate_key, unicode_trim
from wagescope.plans import survey
from wagescope.schemas import SALARY_BY_REGION_COLUMNS, SEGMENT_KEYS

MIN_GROUP_SIZE = 5

# Heat-map column for each data role family.
HEATMAP_COLUMNS = [
    ("data_engineering", DATA_ENGINEERING),
    ("data_analytics", DATA_ANALYTICS),
    ("data_science", DATA_SCIENCE),
    ("ml_ai_engineering", ML_AI_ENGINEERING),
    ("database_administration", DATABASE_ADMINISTRATION),
]


# The columns that each dashboard chart groups by.
CHARTS = {
    "scorecard": ["role_family", "seniority_tier"],
    "country": ["country_name"],
    "heatmap": ["country_name", "role_family"],
    "year": ["work_year"],
}
CHART_COLUMNS = ["country_name", "role_family", "seniority_tier", "work_year"]


def matching(fact: DataFrame, regions=None, roles=None, tiers=None, eu_member=None) -> DataFrame:
    """The fact's rows under the dashboard's filters: lists of exact values, and EU membership; None for all."""
    for column, values in (("eu_region", regions), ("role_family", roles), ("seniority_tier", tiers)):
        if values is not None:
            fact = fact.where(F.col(column).isin(list(values)))
    return fact if eu_member is None else fact.where(F.col("eu_member") == F.lit(bool(eu_member)))


def median_pay(fact: DataFrame, keys, min_rows: int = MIN_GROUP_SIZE) -> DataFrame:
    """``keys + [respondent_count, median_salary_usd]`` for groups of at least ``min_rows``."""
    med = discrete_quantiles(fact, keys, "comp_yearly_usd", {"median_salary_usd": 0.5})
    return med.where(F.col("_count") >= min_rows).select(
        *keys,
        F.col("_count").cast("long").alias("respondent_count"),
        F.round("median_salary_usd", 0).alias("median_salary_usd"),
    )


def salary_scorecard(fact: DataFrame, role: str = DATA_ENGINEERING, tier: str = "Senior") -> DataFrame:
    """Europe-wide median for one role family and tier; no row under five respondents."""
    subset = fact.where((F.col("role_family") == role) & (F.col("seniority_tier") == tier))
    return median_pay(subset, ["role_family", "seniority_tier"])


def median_by_country(fact: DataFrame, role: str = None, tier: str = None) -> DataFrame:
    """Median per country, optionally for one role family and/or tier."""
    subset = fact
    if role is not None:
        subset = subset.where(F.col("role_family") == role)
    if tier is not None:
        subset = subset.where(F.col("seniority_tier") == tier)
    return median_pay(subset, ["country_name"])


def country_role_heatmap(fact: DataFrame) -> DataFrame:
    """One row per country, one median column per data role family (all tiers together)."""
    cells = median_pay(fact, ["country_name", "role_family"])
    pivot = cells.groupBy("country_name").agg(
        *[F.max(F.when(F.col("role_family") == role, F.col("median_salary_usd"))).alias(name)
          for name, role in HEATMAP_COLUMNS]
    )
    countries = fact.select("country_name").distinct()
    return countries.join(pivot, "country_name", "left").select(
        "country_name", *[name for name, _ in HEATMAP_COLUMNS]
    )


def salary_by_year(fact: DataFrame) -> DataFrame:
    """Median pay per survey year."""
    return median_pay(fact, ["work_year"])


def dashboard_extract(fact: DataFrame) -> DataFrame:
    """Every chart's groups with their respondents and median pay, from one read of the fact.

    Each row counts once in each chart, under the columns that chart groups by
    (the others are NULL); counts per group and pay value are combined before
    the shuffle.
    """
    def in_chart(chart, keys):
        values = [(F.col(c) if c in keys else F.lit(None).cast(fact.schema[c].dataType)).alias(c) for c in CHART_COLUMNS]
        return F.struct(F.lit(chart).alias("chart"), *values)

    charts = F.explode(F.array(*[in_chart(chart, keys) for chart, keys in CHARTS.items()]))
    rows = fact.select(charts.alias("c"), "comp_yearly_usd").select("c.*", "comp_yearly_usd")
    return median_pay(rows, ["chart", *CHART_COLUMNS])


def language_pay_premium(fact: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Median pay per programming language and role family, and how far it lies above that of the whole family.

    A respondent counts once under each language named in the multi-select
    answer and under none without an answer. The premium is in percent of the
    family's median, which takes in everyone.
    """
    named = F.filter(F.transform(F.split("LanguageHaveWorkedWith", ";"), unicode_trim), lambda name: name != "")
    spoken = snapshot.select(surrogate_key("ResponseId").alias("response_id"), F.array_distinct(named).alias("languages"))
    users = fact.join(spoken, "response_id").select(F.explode("languages").alias("language"), "role_family", "comp_yearly_usd")
    families = median_pay(fact, ["role_family"], min_rows=1).select("role_family", F.col("median_salary_usd").alias("family_median"))
    return median_pay(users, ["language", "role_family"]).join(families, "role_family").select(
        "language", "role_family", "respondent_count", "median_salary_usd",
        (100 * (F.col("median_salary_usd") / F.col("family_median") - 1)).alias("premium_pct"),
    )


def country_frequency(snapshot: DataFrame) -> DataFrame:
    """Respondents per non-NULL survey country label and their share, largest first.

    The share is rounded half away from zero to two decimals with integer
    arithmetic, so it never depends on binary floating point. The total is a
    window over the already-aggregated labels, one row per label.
    """
    counts = (
        snapshot.where(F.col("Country").isNotNull())
        .groupBy("Country")
        .agg(F.count("*").alias("respondents"))
    )
    total = F.sum("respondents").over(Window.partitionBy())
    with_total = counts.withColumn("_total", total)
    scaled = F.expr("(respondents * 20000 + _total) div (_total * 2)")
    return with_total.select(
        F.col("Country").alias("country"),
        F.col("respondents").cast("long").alias("respondents"),
        (scaled.cast("double") / 100).alias("pct"),
    ).orderBy(F.col("respondents").desc(), F.col("country").asc())


def listing_pay_by_city(fact_listings: DataFrame, min_rows: int = MIN_GROUP_SIZE) -> DataFrame:
    """Advertised pay per city and role family from the listing fact.

    Per (location_city, role_family): listings, listings that state a yearly
    EUR minimum, and the median of that minimum (value at rank ``ceil(n / 2)``,
    rounded). Groups with fewer than ``min_rows`` paid listings are left out.
    """
    keys = ["location_city", "role_family"]
    counts = fact_listings.groupBy(*keys).agg(
        F.count("*").alias("listings"), F.count("salary_yearly_eur_min").alias("paid_listings")
    )
    med = discrete_quantiles(fact_listings, keys, "salary_yearly_eur_min", {"median_yearly_eur_min": 0.5})
    paid = counts.where(F.col("paid_listings") >= min_rows)
    return join_on_keys(paid, med.drop("_count"), keys).select(
        *keys,
        F.col("listings").cast("long").alias("listings"),
        F.col("paid_listings").cast("long").alias("paid_listings"),
        F.round("median_yearly_eur_min", 0).alias("median_yearly_eur_min"),
    )


def remote_share_by_role(fact_listings: DataFrame) -> DataFrame:
    """Listings, remote listings and their share in percent per role family and seniority.

    The share is rounded half away from zero to two decimals with integer
    arithmetic.
    """
    counts = fact_listings.groupBy("role_family", "seniority").agg(
        F.count("*").alias("listings"), F.count_if(F.col("is_remote")).alias("remote_listings")
    )
    scaled = F.expr("(remote_listings * 20000 + listings) div (listings * 2)")
    return counts.select(
        "role_family",
        "seniority",
        F.col("listings").cast("long").alias("listings"),
        F.col("remote_listings").cast("long").alias("remote_listings"),
        (scaled.cast("double") / 100).alias("remote_pct"),
    )


def currency_mismatch_by_country(snapshot: DataFrame, countries: DataFrame) -> DataFrame:
    """Per European country: current answers stating a currency, and how many name another one.

    The stated currency is the code before the tab in the survey's currency
    answer; answers without a currency are not counted. The share is in
    percent, rounded half away from zero to two decimals with integer
    arithmetic.
    """
    stated = snapshot.where(F.col("Currency").isNotNull()).select(
        normalize_country("Country").alias("country_name"),
        F.substring_index("Currency", "\t", 1).alias("code"),
    )
    typical = sized_lookup(countries.select("country_name", "typical_currency"))
    counts = stated.join(typical, "country_name").groupBy("country_name", "typical_currency").agg(
        F.count("*").alias("respondents"),
        F.count_if(F.col("code") != F.col("typical_currency")).alias("other_currency"),
    )
    scaled = F.expr("(other_currency * 20000 + respondents) div (respondents * 2)")
    return counts.select(
        "country_name",
        "typical_currency",
        F.col("respondents").cast("long").alias("respondents"),
        F.col("other_currency").cast("long").alias("other_currency"),
        (scaled.cast("double") / 100).alias("other_currency_pct"),
    )


def survey_load_waves(raw: DataFrame) -> DataFrame:
    """Per load instant of the survey log: rows, respondents, re-deliveries and exact repeats.

    ``redelivered`` counts respondents of the wave already delivered in an
    earlier wave; ``repeated_rows`` counts rows that exactly copy another row
    of the same wave. Every step is a map-side combining aggregation on the
    delivery log, joined on the (few) load instants.
    """
    per_respondent = raw.groupBy("_bq_loaded_at", "ResponseId").agg(F.count("*").alias("_rows"))
    first_wave = per_respondent.groupBy("ResponseId").agg(F.min("_bq_loaded_at").alias("_first"))
    waves = (
        per_respondent.join(first_wave, "ResponseId")
        .groupBy("_bq_loaded_at")
        .agg(
            F.sum("_rows").cast("long").alias("rows"),
            F.count("*").cast("long").alias("respondents"),
            F.count_if(F.col("_first") < F.col("_bq_loaded_at")).cast("long").alias("redelivered"),
        )
    )
    copies = (
        raw.groupBy(*raw.columns)
        .agg(F.count("*").alias("_n"))
        .groupBy("_bq_loaded_at")
        .agg(F.sum(F.col("_n") - 1).cast("long").alias("repeated_rows"))
    )
    return waves.join(copies, "_bq_loaded_at").select(
        F.col("_bq_loaded_at").alias("loaded_at"), "rows", "respondents", "redelivered", "repeated_rows"
    )


def listing_pay_trend(raw: DataFrame, rates: DataFrame, min_rows: int = MIN_GROUP_SIZE) -> DataFrame:
    """Monthly advertised pay per role family over the whole scrape log.

    Every scrape that passes staging counts, but each offer once per calendar
    month (UTC): its newest scrape of that month. Per month and role family:
    offers seen, offers stating a yearly EUR minimum, and the median of that
    minimum (rank ``ceil(n / 2)``, rounded); months with fewer than
    ``min_rows`` paid offers are left out.
    """
    from wagescope.plans import listings

    scrapes = listings.fact_job_listings_source(listings.stage_rows(listings.staging_keep(raw)), rates)
    monthly = scrapes.withColumn("month", F.trunc("scraped_date", "month"))
    newest = latest_per_key(monthly, ["listing_id", "month"], "_scraped_at", listings.STAGED_TIE_COLUMNS)
    keys = ["month", "role_family"]
    counts = newest.groupBy(*keys).agg(
        F.count("*").alias("offers"), F.count("salary_yearly_eur_min").alias("paid_offers")
    )
    med = discrete_quantiles(newest, keys, "salary_yearly_eur_min", {"median_yearly_eur_min": 0.5})
    return join_on_keys(counts.where(F.col("paid_offers") >= min_rows), med.drop("_count"), keys).select(
        *keys,
        F.col("offers").cast("long").alias("offers"),
        F.col("paid_offers").cast("long").alias("paid_offers"),
        F.round("median_yearly_eur_min", 0).alias("median_yearly_eur_min"),
    )


def employer_benchmark_gap(compared: DataFrame) -> DataFrame:
    """Per employer: listings with pay, those below the European benchmark, and the median gap in percent.

    ``compared`` holds listings beside their benchmark; those without an
    employer, USD pay or a benchmark are left out. Employers are told apart by
    their exact name.
    """
    gap = 100 * (F.col("salary_yearly_usd_min") / F.col("eu_avg_salary_usd") - 1)
    gaps = compared.select("company_name", gap.alias("gap_pct")).where("company_name IS NOT NULL AND gap_pct IS NOT NULL")
    below = gaps.groupBy("company_name").agg(F.count_if(F.col("gap_pct") < 0).alias("below_benchmark"))
    medians = discrete_quantiles(gaps, ["company_name"], "gap_pct", {"median_gap_pct": 0.5})
    return medians.join(below, "company_name").select(
        "company_name", F.col("_count").cast("long").alias("listings"), "below_benchmark", "median_gap_pct"
    )


def role_rule_audit(titles: DataFrame, sources, rules=ROLE_FAMILY_RULES) -> DataFrame:
    """How often each role rule matches, decides, and is overruled by an earlier rule with another role family.

    ``titles`` has source and title, one row per title to classify. Every rule
    has a row for each of ``sources``, with zeros if it never matches.
    """
    numbered = [(number, *rule) for number, rule in enumerate(flat_rules(rules), 1)]
    title = F.lower("title")
    as_rule = [F.struct(F.lit(number).cast("long").alias("rule_no"), F.lit(substring).alias("substring"), F.lit(role).alias("role_family"))
               for number, substring, role in numbered]
    every = titles.sparkSession.createDataFrame(
        [(source, *rule) for source in sources for rule in numbered], "source string, rule_no long, substring string, role_family string"
    )
    tried = titles.select("source", F.array_compact(F.array(
        *[F.when(title.contains(substring), rule) for (_, substring, _), rule in zip(numbered, as_rule, strict=True)]
    )).alias("matching"))
    matches = tried.select("source", F.get("matching", F.lit(0)).alias("first"), F.inline("matching"))
    counts = matches.groupBy("source", "rule_no").agg(
        F.count("*").alias("matched"),
        F.count_if(F.col("first.rule_no") == F.col("rule_no")).alias("decided"),
        F.count_if(F.col("first.role_family") != F.col("role_family")).alias("overruled"),
    )
    return every.join(counts, ["source", "rule_no"], "left").na.fill(0, ["matched", "decided", "overruled"])


def published_pay_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Segments that only one of two builds of the regional pay statistics holds, or whose figures differ.

    The median's change is in percent, unrounded, and NULL unless both builds have the segment.
    """
    def build(table, name):
        return table.select(*SEGMENT_KEYS, F.struct(*SALARY_BY_REGION_COLUMNS).alias(name))

    both = build(old, "old").join(build(new, "new"), SEGMENT_KEYS, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    return both.select(
        *SEGMENT_KEYS,
        change.alias("change"),
        F.col("old.respondent_count").alias("old_respondents"),
        F.col("new.respondent_count").alias("new_respondents"),
        F.col("old.median_salary_usd").alias("old_median_usd"),
        F.col("new.median_salary_usd").alias("new_median_usd"),
        (100 * (F.col("new.median_salary_usd") / F.col("old.median_salary_usd") - 1)).alias("median_change_pct"),
    )


def world_pay_index(staged: DataFrame, countries: DataFrame, min_rows: int = MIN_GROUP_SIZE) -> DataFrame:
    """Pay level of every country worldwide, where 100 is what Europeans earn in the same roles and tiers.

    ``staged`` holds staged survey answers. Each country's pay outliers are
    dropped first. Answers whose role and tier no European has are left out,
    as are countries with fewer than ``min_rows`` answers then.
    """
    mix = ["role_family", "seniority_tier"]
    lookup = countries.select("country_name", "eu_region", F.lit(True).alias("european"))
    classified = staged.where("country_name IS NOT NULL").select(
        "country_name", "comp_yearly_usd", role_family("job_title_raw").alias("role_family"),
        tier_from_code("experience_level_code").alias("seniority_tier"),
    ).where(F.col("role_family") != OTHER_ROLE)
    kept = survey.trim_outliers(classified, ["country_name"]).join(sized_lookup(lookup), "country_name", "left")
    usual = kept.where("european").groupBy(*mix).agg(F.avg("comp_yearly_usd").alias("reference"))
    compared = kept.join(F.broadcast(usual), mix)  # at most one row per role family and tier
    return compared.groupBy("country_name", "eu_region").agg(
        F.count("*").alias("respondent_count"),
        F.avg("comp_yearly_usd").alias("avg_salary_usd"),
        (100 * F.sum("comp_yearly_usd") / F.sum("reference")).alias("pay_index"),
    ).where(F.col("respondent_count") >= min_rows)
