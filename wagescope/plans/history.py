"""What batch-by-batch maintenance of the facts leaves behind, compared with a rebuild.

An incrementally maintained fact never deletes, and it applies only rows
stamped after its newest stamp. Replaying the raw log batch by batch therefore
keeps rows a full rebuild would drop (an offer retitled to a non-data role, a
respondent trimmed later) and can differ where percentile bounds moved.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagescope.operators.dedup import latest_per_key
from wagescope.operators.lookup import MAX_BROADCAST_ROWS
from wagescope.plans import listings, survey


def incremental_listing_fact(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """The listing fact after applying every scrape batch in stamp order to an empty target.

    Each run stages the raw rows received so far and merges rows newer than
    the target's newest stamp. A staged row newer than that mark can only
    come from the run's own batch, so the runs collapse into one plan: per
    offer and batch take the tie-broken newest scrape, keep it when it passes
    the staging filters, and per offer keep the last batch that passed. Both
    steps are top-1-per-key windows with a map-side limit.
    """
    per_batch = latest_per_key(
        raw.where(F.col("offer_id").isNotNull()),
        ["offer_id", "_scraped_at"],
        "_scraped_at",
        listings.LISTING_TIE_COLUMNS,
    )
    newest_passing = latest_per_key(listings.staging_keep(per_batch), ["offer_id"], "_scraped_at", [])
    return listings.fact_job_listings_source(listings.stage_rows(newest_passing), rates)


def diff_facts(incremental: DataFrame, full: DataFrame, key: str, ts: str, inc_ts: str, full_ts: str) -> DataFrame:
    """Keys whose rows differ between two versions of a fact, or that only one holds."""
    cols = [c for c in incremental.columns]
    inc = incremental.select(F.col(key), F.struct(*cols).alias("_inc"))
    ful = full.select(F.col(key), F.struct(*cols).alias("_full"))
    joined = inc.join(ful, key, "full_outer")
    return joined.where(~F.col("_inc").eqNullSafe(F.col("_full"))).select(
        key,
        F.col("_inc").isNotNull().alias("in_incremental"),
        F.col("_full").isNotNull().alias("in_full"),
        F.col(f"_inc.{ts}").alias(inc_ts),
        F.col(f"_full.{ts}").alias(full_ts),
    )


def stale_fact_rows(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Listing keys where batch-by-batch maintenance and a full rebuild disagree."""
    full = listings.fact_job_listings_source(listings.stg_listings(raw), rates)
    inc = incremental_listing_fact(raw, rates)
    return diff_facts(inc, full, "listing_id", "_scraped_at", "incremental_scraped_at", "full_scraped_at")


def incremental_compensation_fact(raw: DataFrame, countries: DataFrame, rates: DataFrame) -> DataFrame:
    """The compensation fact after applying every survey load wave in stamp order.

    Run ``j`` stages and trims the rows of waves 1..j (percentile bounds move
    with every wave) and merges rows newer than the target's newest stamp.
    All runs are computed side by side in one plan:

    * per respondent and load instant the tie-broken delivery is taken once;
      it is the respondent's current answer from its own wave until the wave
      of the respondent's next delivery, so it is replayed into those runs
      only (a window over one respondent's few load instants finds the end);
    * staging and trimming are keyed by run;
    * the target's newest stamp before run ``j`` is the greatest newest source
      stamp of the earlier runs, because a merge only ever adds rows newer
      than the mark; an empty target has no mark and takes the whole source;
    * per respondent the row of the last run that applied it wins.

    The replay holds one row per respondent and run (load waves are whole
    survey deliveries, a handful); the wave and mark tables have at most one
    row per wave, so one count of the waves tells whether both are broadcast.
    """
    stamps = raw.select("_bq_loaded_at").distinct()
    waves = stamps.select("_bq_loaded_at", F.dense_rank().over(Window.orderBy("_bq_loaded_at")).alias("_wave"))
    last_wave = waves.agg(F.max("_wave")).scalar()
    lookup = F.broadcast if waves.count() <= MAX_BROADCAST_ROWS else (lambda table: table)
    per_load = latest_per_key(
        raw, ["ResponseId", "_bq_loaded_at"], "_bq_loaded_at", survey.SURVEY_TIE_COLUMNS
    ).join(lookup(waves), "_bq_loaded_at")
    next_wave = F.lead("_wave").over(Window.partitionBy("ResponseId").orderBy("_wave"))
    current = (
        per_load.withColumn("_until", F.coalesce(next_wave - 1, last_wave))
        .withColumn("_run", F.explode(F.sequence(F.col("_wave"), F.col("_until"))))
        .drop("_wave", "_until")
    )
    by = ("_run",)
    staged = survey.stg_survey(current, by=by)
    filtered = survey.salary_filtered(survey.roles_classified(staged, countries, by), by=by)
    source = survey.fact_compensation_source(filtered, rates, by)
    earlier = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    marks = (
        source.groupBy("_run")
        .agg(F.max("_bq_loaded_at").alias("_newest"))
        .select("_run", F.max("_newest").over(earlier).alias("_mark"))
    )
    applied = source.join(lookup(marks), "_run").where(
        F.col("_mark").isNull() | (F.col("_bq_loaded_at") > F.col("_mark"))
    )
    return latest_per_key(applied, ["response_id"], "_run", []).drop("_run", "_mark")


def stale_compensation_rows(raw: DataFrame, countries: DataFrame, rates: DataFrame) -> DataFrame:
    """Respondent keys where wave-by-wave maintenance and a full rebuild disagree."""
    full = survey.survey_pipeline(raw, countries, rates)["fact_compensation_source"]
    inc = incremental_compensation_fact(raw, countries, rates)
    return diff_facts(inc, full, "response_id", "_bq_loaded_at", "incremental_loaded_at", "full_loaded_at")
