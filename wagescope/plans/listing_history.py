"""What each offer showed and when: the versions of its content, and how long it stayed online."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagescope.functions.text import surrogate_key
from wagescope.operators.dedup import latest_per_key
from wagescope.operators.incremental import after_mark, newest_stamp_micros
from wagescope.operators.ranks import discrete_quantiles
from wagescope.plans import listings, marts
from wagescope.sources.published import publish_snapshot, read_snapshot, table_versions

# The published texts of an offer; a change in any of them makes a new version. Recruiters' names are not kept.
CONTENT = ["title", "company", "location", "salary_text", "url"]

HISTORY_COLUMNS = ["offer_id", "version", *CONTENT, "valid_from", "valid_to", "n_scrapes"]

SECONDS_PER_DAY = 86_400


def offer_versions(raw: DataFrame, open_versions: DataFrame = None) -> DataFrame:
    """The versions of every offer in ``raw``, oldest first from 1, with the span in which each was shown.

    Per offer id text and stamp one scrape counts, the first by the other
    columns. A version begins where any content differs from the scrape
    before, NULL being equal to NULL; an offer that disappears and returns
    unchanged continues its version. ``valid_to`` is the start of the next
    version and NULL for the last. Rows without an offer id are left out.

    ``open_versions`` are the last versions of an earlier history; the scrapes
    in ``raw`` must be newer and carry them on.
    """
    scrapes = latest_per_key(raw.where(F.col("offer_id").isNotNull()), ["offer_id", "_scraped_at"], "_scraped_at",
                             listings.LISTING_TIE_COLUMNS)
    seen = scrapes.select("offer_id", *CONTENT, "_scraped_at", F.lit(1).cast("long").alias("n_scrapes"),
                          F.lit(None).cast("long").alias("number"))
    if open_versions is not None:
        seen = seen.unionByName(open_versions.select(
            "offer_id", *CONTENT, F.col("valid_from").alias("_scraped_at"), "n_scrapes", F.col("version").alias("number")
        ))
    in_time = Window.partitionBy("offer_id").orderBy("_scraped_at")
    content = F.struct(*CONTENT)
    first = F.coalesce(F.max("number").over(Window.partitionBy("offer_id")), F.lit(1))
    changed = (F.lag("_scraped_at").over(in_time).isNotNull() & ~content.eqNullSafe(F.lag(content).over(in_time))).cast("long")
    numbered = seen.withColumn("_changed", changed).withColumn("version", first + F.sum("_changed").over(in_time))
    spans = numbered.groupBy("offer_id", "version", *CONTENT).agg(
        F.min("_scraped_at").alias("valid_from"), F.sum("n_scrapes").alias("n_scrapes")
    )
    until = F.lead("valid_from").over(Window.partitionBy("offer_id").orderBy("version"))
    return spans.withColumn("valid_to", until).select(*HISTORY_COLUMNS)


def refresh_history(spark: SparkSession, raw: DataFrame, path: str, full_refresh: bool = False) -> DataFrame:
    """Bring the history at ``path`` up to date with the scrape log and return it.

    Only scrapes newer than the last one applied are read; they carry on each
    offer's last version. Scrapes that arrive later with an older stamp are
    taken in by a full refresh.
    """
    current = None if full_refresh else read_snapshot(spark, path)
    mark = None if current is None else int(table_versions(spark, path)[-1].tag)
    new = after_mark(raw, "_scraped_at", mark)
    newest = newest_stamp_micros(new, "_scraped_at")
    if newest is None and current is not None:
        return current
    if current is None:
        history = offer_versions(new)
    else:
        still_open = F.col("valid_to").isNull()
        history = current.where(~still_open).unionByName(offer_versions(new, current.where(still_open)))
    return publish_snapshot(history, path, tag=str(newest or 0))


def time_online(raw: DataFrame, kpis: DataFrame) -> DataFrame:
    """Days that staged offers were listed, per role family and seniority, beside the European benchmark.

    An offer's time runs from its first to its last scrape under exactly its
    raw id, whatever those scrapes say. Offers in the newest scrape are still
    listed, so their time isn't over; ``still_listed`` counts them.
    """
    keys = ["role_family", "seniority"]
    newest = raw.agg(F.max("_scraped_at")).scalar()
    spans = raw.where(F.col("offer_id").isNotNull()).groupBy("offer_id").agg(
        F.unix_micros(F.min("_scraped_at")).alias("first"), F.unix_micros(F.max("_scraped_at")).alias("last"),
        (F.max("_scraped_at") == newest).alias("still_listed"),
    )
    days = (F.col("last") - F.col("first")) / (1_000_000 * SECONDS_PER_DAY)
    online = listings.stg_listings(raw).select("listing_id", *keys).join(
        spans.select(surrogate_key("offer_id").alias("listing_id"), days.alias("days"), "still_listed"), "listing_id"
    )
    groups = online.groupBy(*keys).agg(
        F.count("*").alias("offers"), F.count_if("still_listed").alias("still_listed"), F.avg("days").alias("avg_days_online")
    )
    medians = discrete_quantiles(online, keys, "days", {"median_days_online": 0.5}).drop("_count")
    return marts.with_benchmark(groups.join(medians, keys), kpis).select(
        *keys, "offers", "still_listed", "avg_days_online", "median_days_online", "eu_avg_salary_usd"
    )


def distinct_vacancies(raw: DataFrame, gap_days: int = 30) -> DataFrame:
    """Real vacancies: offers that an employer posts again or in parallel under new ids count as one.

    Staged offers with equal employer, title and city (NULL equals NULL) belong
    together if their times online overlap or lie at most ``gap_days`` apart,
    also through other offers. Offers without an employer are left out.

    Offers that start within one stretch of ``gap_days`` always belong
    together. They are combined before the shuffle, so an agency with any
    number of equal offers leaves one row per stretch to put in order.
    """
    texts = ["company_name", "job_title_raw", "location_city"]
    gap = gap_days * SECONDS_PER_DAY * 1_000_000
    spans = raw.where(F.col("offer_id").isNotNull()).groupBy("offer_id").agg(
        F.min("_scraped_at").alias("first_seen"), F.max("_scraped_at").alias("last_seen")
    )
    offers = listings.stg_listings(raw).where("company_name IS NOT NULL").select("listing_id", *texts, "role_family", "seniority")
    online = offers.join(spans.withColumn("listing_id", surrogate_key("offer_id")), "listing_id")
    whole = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    stretch = F.floor(F.unix_micros("first_seen") / max(gap, 1)).alias("_stretch")
    runs = online.groupBy(*texts, "role_family", "seniority", stretch).agg(*whole, F.count("*").alias("n_offers"))
    in_time = Window.partitionBy(*texts).orderBy("_stretch")
    seen_before = F.max("last_seen").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = (F.unix_micros("first_seen") - F.unix_micros(seen_before) > gap).cast("long")
    numbered = runs.withColumn("_apart", F.coalesce(apart, F.lit(0))).withColumn("_vacancy", F.sum("_apart").over(in_time))
    vacancies = numbered.groupBy(*texts, "role_family", "seniority", "_vacancy").agg(*whole, F.sum("n_offers").alias("n_offers"))
    return vacancies.drop("_vacancy")
