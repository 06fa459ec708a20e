"""One compensation fact over several survey years, kept in a part per year, and how pay moves between them.

Every survey year numbers its respondents anew, converts pay at its own rate
and is trimmed by its own percentiles, so each year is built by itself and a
reload of one leaves the others as they are.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagescope import schemas
from wagescope.operators.dedup import latest_per_key
from wagescope.plans import marts, reports, survey
from wagescope.sources.published import publish_part, read_parts

MEDIAN = {"median": 0.5}


def answers_of_all_years(current: DataFrame, archive: DataFrame, year: int = survey.SURVEY_YEAR) -> DataFrame:
    """Deliveries of the current survey and of earlier ones, with their ``SurveyYear``."""
    columns = ["SurveyYear", *schemas.SURVEY_RAW.fieldNames()]
    dated = current.withColumn("SurveyYear", F.lit(year).cast("long"))
    return archive.select(*columns).unionByName(dated.select(*columns))


def refresh_years(spark: SparkSession, answers: DataFrame, countries: DataFrame, rates: DataFrame, path: str,
                  years=None) -> DataFrame:
    """Rebuild the fact of some ``years`` (by default of all in ``answers``) and return the whole table.

    The table has one row per ``work_year`` and ``response_id``. The survey
    year filter reaches the scan, so refreshing one year reads only that year.
    A year without an exchange rate keeps its rows without EUR pay.
    """
    if years is None:
        years = [row[0] for row in answers.select("SurveyYear").distinct().collect()]
    schema = None
    for year in sorted(years):
        raw = answers.where(F.col("SurveyYear") == year).drop("SurveyYear")
        fact = survey.survey_pipeline(raw, countries, rates, year)["fact_compensation_source"]
        publish_part(fact, path, str(year))
        schema = fact.schema
    return read_parts(spark, path, schema)


def pay_trend(fact: DataFrame, min_rows: int = marts.MIN_SEGMENT_SIZE) -> DataFrame:
    """Median pay per survey year and role family, and its change in percent from the year before.

    Groups under ``min_rows`` respondents are left out. The change is NULL
    where the year before is missing or was left out.
    """
    keys = ["work_year", "role_family"]
    counts = fact.groupBy(*keys).agg(F.count("*").alias("respondent_count")).where(F.col("respondent_count") >= min_rows)
    medians = marts.segment_quantiles(fact, keys, quantiles=MEDIAN)
    rows = counts.join(medians, keys).select(
        *keys, "respondent_count", *[F.round(f"median_salary_{m}", 0).alias(f"median_salary_{m}") for m in ("usd", "eur")]
    )
    by_year = Window.partitionBy("role_family").orderBy("work_year")
    before = F.when(F.lag("work_year").over(by_year) == F.col("work_year") - 1, F.lag("median_salary_usd").over(by_year))
    return rows.withColumn("usd_change_pct", 100 * (F.col("median_salary_usd") / before - 1))


def remote_work_pay(archive: DataFrame, countries: DataFrame, min_rows: int = marts.MIN_SEGMENT_SIZE) -> DataFrame:
    """Median pay per survey year, role family and place of work, and how far it lies above work in person.

    All survey years are staged and trimmed side by side in one plan, each by
    its own percentiles. Respondents who don't say where they work form a group
    of their own; groups under ``min_rows`` are left out. The premium is in
    percent, NULL where nobody else's pay in person was published.
    """
    by = ["SurveyYear", "RemoteWork"]
    current = latest_per_key(archive, ["ResponseId", "SurveyYear"], "_bq_loaded_at", [*survey.SURVEY_TIE_COLUMNS, "RemoteWork"])
    classified = survey.roles_classified(survey.stg_survey(current, by=by), countries, by)
    kept = survey.trim_outliers(classified, ["country_code", "SurveyYear"]).select(
        F.col("SurveyYear").alias("work_year"), "role_family", F.col("RemoteWork").alias("remote_work"), "comp_yearly_usd"
    )
    medians = reports.median_pay(kept, ["work_year", "role_family", "remote_work"], min_rows)
    in_person = F.max(F.when(F.col("remote_work") == "In person", F.col("median_salary_usd")))
    base = in_person.over(Window.partitionBy("work_year", "role_family"))
    return medians.withColumn("premium_pct", 100 * (F.col("median_salary_usd") / base - 1))
