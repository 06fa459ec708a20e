"""Stream stored result pages into the raw listing log as scrape batches complete.

Scrape batches are stored in stamp order, each batch's detail pages before
its result pages, and a batch's result pages may arrive over several files
and micro-batches. A batch is therefore complete once a page of a newer batch
has arrived (or the crawl is declared finished): then every one of its pages
and detail pages is in place.

Each micro-batch adds its pages to the pages still waiting, ingests the
complete batches (parse, keep the pages a crawl reached, attach recruiter
names from the detail pages, append the rows to the log) and keeps the newest
batch waiting in a small pending table. The log knows each scrape batch by its
stamp, so pages replayed after a failure, or by a new checkpoint, add nothing.
Progress lives in the stream's checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagescope import schemas
from wagescope.plans.scrape import DEFAULT_BASE_URL, MAX_PAGES, ingest_rows
from wagescope.sources.published import append_batches, publish_snapshot, read_appends, read_snapshot


def apply_page_batch(pages: DataFrame, details: DataFrame, log_path: str,
                     base: str = DEFAULT_BASE_URL, max_pages: int = MAX_PAGES) -> dict:
    """Append the listing rows of complete scrape batches, each once.

    Returns the rows appended per batch, by stamp in microseconds.
    """
    stamp = F.unix_micros("_scraped_at")
    stamps = {str(row[0]): row[0] for row in pages.select(stamp).distinct().collect()}

    def read(tags):
        wanted = [stamps[tag] for tag in tags]
        # Literal bounds reach the scan, so only the detail pages of these batches are read.
        bounds = [F.timestamp_micros(F.lit(bound)) for bound in (min(wanted), max(wanted))]
        wanted = F.col("_scraped_at").between(*bounds) & stamp.isin(wanted)
        rows = ingest_rows(pages.where(wanted), details.where(wanted), base, max_pages)
        return rows.withColumn("_batch", stamp.cast("string"))

    return append_batches(pages.sparkSession, read, log_path, "_batch", sorted(stamps))


def _waiting(spark: SparkSession, pending_path: str) -> DataFrame:
    current = read_snapshot(spark, pending_path, schemas.LISTING_PAGES)
    return current if current is not None else spark.createDataFrame([], schemas.LISTING_PAGES)


def advance(pages: DataFrame, details: DataFrame, log_path: str, pending_path: str,
            finished: bool = False, base: str = DEFAULT_BASE_URL, max_pages: int = MAX_PAGES) -> None:
    """Ingest every complete batch among the waiting and new pages; keep the rest waiting.

    With ``finished`` the crawl is over and every waiting batch is complete.
    """
    spark = pages.sparkSession
    arrived = _waiting(spark, pending_path).unionByName(pages.select(*schemas.LISTING_PAGES.fieldNames())).distinct()
    newest = arrived.agg(F.max(F.unix_micros("_scraped_at"))).first()[0]
    if newest is None:
        return
    newest_col = F.timestamp_micros(F.lit(newest))
    complete = arrived if finished else arrived.where(F.col("_scraped_at") < newest_col)
    apply_page_batch(complete, details, log_path, base, max_pages)
    still = arrived.where(F.lit(False)) if finished else arrived.where(F.col("_scraped_at") >= newest_col)
    publish_snapshot(still, pending_path)


def start_page_ingest(
    spark: SparkSession,
    pages_dir: str,
    details_dir: str,
    log_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = None,
    base: str = DEFAULT_BASE_URL,
    max_pages: int = MAX_PAGES,
):
    """Start the stream over result-page files in ``pages_dir``; returns the running query.

    ``log_path`` names the raw listing log; waiting pages are kept in a table
    beside it. Call ``finish_page_ingest`` when the crawl is over.
    """
    reader = spark.readStream.schema(schemas.LISTING_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(pages_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        # Listed afresh per micro-batch, so detail pages stored since the last one are seen.
        details = spark.read.schema(schemas.DETAIL_PAGES).parquet(details_dir)
        advance(batch, details, log_path, pending_path(log_path), base=base, max_pages=max_pages)

    return (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def finish_page_ingest(spark: SparkSession, details_dir: str, log_path: str, base: str = DEFAULT_BASE_URL, max_pages: int = MAX_PAGES) -> None:
    """Ingest the batches still waiting once no further pages will arrive."""
    details = spark.read.schema(schemas.DETAIL_PAGES).parquet(details_dir)
    empty = spark.createDataFrame([], schemas.LISTING_PAGES)
    advance(empty, details, log_path, pending_path(log_path), finished=True, base=base, max_pages=max_pages)


def pending_path(log_path: str) -> str:
    return f"{log_path.rstrip('/')}_pending_pages"


def read_log(spark: SparkSession, log_path: str):
    """Every row appended to the log so far, or None when nothing was appended."""
    return read_appends(spark, log_path, schemas.LISTING_RAW)
