"""From stored result and detail pages to raw listing rows.

The crawler that fetched the pages is not part of this library; its data
work is: parse result pages into cards, decide which pages a crawl would
have reached, canonicalise links, read recruiter names from detail pages and
attach them, then append the rows to the raw listing log with the batch stamp.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagescope import schemas
from wagescope.functions.text import unicode_trim
from wagescope.operators import pages as page_parser
from wagescope.operators.dedup import latest_per_key
from wagescope.operators.lookup import sized_lookup

DEFAULT_BASE_URL = "https://jobboard.example"
MAX_PAGES = 10

_PARSED_PAGE = T.StructType(
    [
        T.StructField("_scraped_at", T.TimestampType()),
        T.StructField("page_num", T.IntegerType()),
        T.StructField("page_hash", T.LongType()),
        T.StructField("n_cards", T.IntegerType()),
        T.StructField("has_next", T.BooleanType()),
        T.StructField(
            "cards",
            T.ArrayType(
                T.StructType(
                    [T.StructField("card_pos", T.IntegerType())]
                    + [T.StructField(f, T.StringType()) for f in page_parser.CARD_FIELDS]
                )
            ),
        ),
    ]
)


def parse_result_pages(result_pages: DataFrame) -> DataFrame:
    """One row per stored page: ``_scraped_at, page_num, page_hash, n_cards, has_next, cards``.

    The HTML is parsed where it is read, in Arrow batches on the executors,
    before any shuffle; only the card fields and a 64-bit hash of the page
    travel on.
    """
    return result_pages.select(
        "_scraped_at", "page_num", F.xxhash64("html").alias("page_hash"), "html"
    ).mapInArrow(page_parser.parse_result_batches, _PARSED_PAGE)


def explode_cards(parsed: DataFrame) -> DataFrame:
    """One row per extracted card, with its page's next-link flag."""
    return parsed.select("_scraped_at", "page_num", "has_next", F.explode("cards").alias("c")).select(
        "_scraped_at",
        "page_num",
        F.col("c.card_pos").alias("card_pos"),
        *[F.col(f"c.{f}").alias(f) for f in page_parser.CARD_FIELDS if f != "href"],
        F.col("c.href").alias("href"),
        "has_next",
    )


def extract_listing_cards(result_pages: DataFrame) -> DataFrame:
    """Every card with a title and a link on every stored page (a page stored twice counts twice)."""
    return explode_cards(parse_result_pages(result_pages)).select(*schemas.LISTING_CARDS.fieldNames())


def canonical_url(href, base: str = DEFAULT_BASE_URL):
    """Base URL plus the link up to its first '?'; an empty link gives NULL."""
    h = F.col(href) if isinstance(href, str) else href
    return F.when(h != "", F.concat(F.lit(base), F.substring_index(h, "?", 1)))


def canonical_listing_url(cards: DataFrame, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Each distinct card link with its canonical listing URL."""
    return cards.select("href").distinct().select("href", canonical_url("href", base).alias("url"))


def extract_contact_names(detail_pages: DataFrame) -> DataFrame:
    """Recruiter name per (batch stamp, url); the least non-NULL name when a page is stored twice."""
    names = detail_pages.select("_scraped_at", "url", "html").mapInArrow(
        page_parser.parse_detail_batches, schemas.DETAIL_CONTACTS
    )
    return names.groupBy("_scraped_at", "url").agg(F.min("contact_name").alias("contact_name"))


def within_cap(result_pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Stored pages a crawl could reach at all; pages past the cap are never parsed.

    The predicate on the page number reaches the Parquet scan.
    """
    return result_pages.where(F.col("page_num") <= max_pages)


def distinct_pages(parsed: DataFrame, result_pages: DataFrame) -> DataFrame:
    """One parsed copy per (batch, page number) when a page was stored more than once.

    If the copies differ, the one whose HTML comes first by code point counts.
    Only pages with differing copies have their HTML compared; all others are
    told apart by their hashes.
    """
    page = ["_scraped_at", "page_num"]
    stored = result_pages.select(*page, F.xxhash64("html").alias("page_hash"), "html")
    differing = stored.groupBy(*page).agg(F.min("page_hash").alias("a"), F.max("page_hash").alias("b")).where("a <> b")
    first = stored.join(sized_lookup(differing.select(*page)), page, "left_semi").groupBy(*page).agg(
        F.min_by("page_hash", "html").alias("first_hash")
    )
    marked = parsed.join(first, page, "left").withColumn("_other", F.coalesce(F.col("page_hash") != F.col("first_hash"), F.lit(False)))
    return latest_per_key(marked, page, "_scraped_at", ["_other", "page_hash"]).select(*parsed.columns)


def walked_pages(parsed: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Parsed pages up to the cap, and whether a crawl of their batch would have ``reached`` each.

    A crawl walks pages 1, 2, ... and stops before a missing page, before a
    page past ``max_pages`` and before a page without cards, and stops after a
    page without a next link. Each page yields an upper bound on the last page
    reached; the smallest bound of the batch is where the walk ends. The
    window spans at most ``max_pages`` pages per batch.
    """
    in_batch = Window.partitionBy("_scraped_at")
    with_seq = within_cap(parsed, max_pages).withColumn("_seq", F.row_number().over(in_batch.orderBy("page_num")))
    bound = (
        F.when(F.col("page_num") != F.col("_seq"), F.col("_seq") - 1)
        .when(F.col("n_cards") == 0, F.col("page_num") - 1)
        .when(~F.col("has_next"), F.col("page_num"))
        .otherwise(F.lit(max_pages))
    )
    with_last = with_seq.withColumn("_last", F.min(bound).over(in_batch))
    reached = (F.col("page_num") == F.col("_seq")) & (F.col("page_num") <= F.col("_last"))
    return with_last.withColumn("reached", reached).drop("_seq", "_last")


def reached_pages(parsed: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Parsed pages a crawl of each batch would have reached."""
    return walked_pages(parsed, max_pages).where("reached").drop("reached")


def crawlable_pages(result_pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """One parsed copy of each stored page up to the cap."""
    capped = within_cap(result_pages, max_pages)
    return distinct_pages(parse_result_pages(capped), capped)


def trim_page_chain(result_pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Kept pages of each batch with their card counts and next-link flags."""
    return reached_pages(crawlable_pages(result_pages, max_pages), max_pages).select("_scraped_at", "page_num", "n_cards", "has_next")


def attach_contacts(cards: DataFrame, contacts: DataFrame) -> DataFrame:
    """Cards with the recruiter name of their detail page; NULL without page, name or url.

    ``contacts`` holds one row per (stamp, url), so a card never multiplies.
    """
    return cards.join(contacts, ["_scraped_at", "url"], "left")


def kept_cards(result_pages: DataFrame, base: str = DEFAULT_BASE_URL, max_pages: int = MAX_PAGES) -> DataFrame:
    """Cards of the pages a crawl reached, with canonical URLs."""
    reached = reached_pages(crawlable_pages(result_pages, max_pages), max_pages)
    return explode_cards(reached).withColumn("url", canonical_url("href", base))


def cards_with_contacts(result_pages: DataFrame, detail_pages: DataFrame, base: str = DEFAULT_BASE_URL,
                        max_pages: int = MAX_PAGES) -> DataFrame:
    """Kept cards with their recruiter names."""
    return attach_contacts(kept_cards(result_pages, base, max_pages), extract_contact_names(detail_pages))


def ingest_rows(result_pages: DataFrame, detail_pages: DataFrame, base: str = DEFAULT_BASE_URL,
                max_pages: int = MAX_PAGES) -> DataFrame:
    """Raw listing rows (the nine log columns) from stored pages, stamped with their batch."""
    return cards_with_contacts(result_pages, detail_pages, base, max_pages).select(
        *schemas.LISTING_RAW.fieldNames()
    )


def scrape_batch_report(result_pages: DataFrame, detail_pages: DataFrame, base: str = DEFAULT_BASE_URL,
                        max_pages: int = MAX_PAGES) -> DataFrame:
    """What each stored scrape batch adds to the raw listing log, and why its crawl ended.

    Per batch, those that add nothing included: pages kept, listing rows, rows
    with a recruiter's name, rows whose linked detail page is missing, and the
    reason to stop: the last page had no next link, the page cap, an empty page
    or a missing one.
    """
    page = F.explode_outer(F.when(F.col("reached"), F.col("cards")))
    cards = walked_pages(crawlable_pages(result_pages, max_pages), max_pages).select(
        "_scraped_at", "page_num", "has_next", "reached", page.alias("card")
    ).withColumn("url", canonical_url("card.href", base))
    stored = extract_contact_names(detail_pages).withColumn("has_detail", F.lit(True))
    per_batch = cards.join(stored, ["_scraped_at", "url"], "left").groupBy("_scraped_at").agg(
        F.max(F.when(F.col("reached"), F.col("page_num"))).alias("last"),
        F.bool_and(F.when(F.col("reached"), F.col("has_next"))).alias("more"),
        F.collect_set("page_num").alias("pages"),
        F.count("card").alias("rows_appended"),
        F.count("contact_name").alias("rows_with_contact"),
        F.count_if(F.col("url").isNotNull() & F.col("has_detail").isNull()).alias("rows_without_detail"),
    )
    batches = result_pages.select("_scraped_at").distinct().join(per_batch, "_scraped_at", "left")
    last = F.coalesce("last", F.lit(0))
    reason = (
        F.when(~F.col("more"), "last page")
        .when(last == max_pages, "page cap")
        .when(F.array_contains("pages", last + 1), "empty page")
        .otherwise("missing page")
    )
    counts = ["rows_appended", "rows_with_contact", "rows_without_detail"]
    return batches.select(
        "_scraped_at", last.cast("long").alias("pages_kept"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        reason.alias("stop_reason"),
    )


def scrape_fill_drift(raw: DataFrame, batches: int = 10, points: float = 20) -> DataFrame:
    """Per scrape batch and text column, the share of rows with a value beside that of the batches before.

    ``usual_pct`` is the mean share over up to ``batches`` batches before, by
    stamp; ``alert`` marks a share more than ``points`` percentage points
    below it, as when a changed page layout empties a field. Blank texts are no
    value, and exact copies of a row count once. Only one row per batch and
    column reaches the window.
    """
    columns = [c for c in schemas.LISTING_RAW.fieldNames() if c != "_scraped_at"]
    filled = raw.select(*schemas.LISTING_RAW.fieldNames()).distinct().groupBy("_scraped_at").agg(
        F.count("*").alias("row_count"), *[F.count_if(unicode_trim(c) != "").alias(c) for c in columns]
    )
    shares = filled.unpivot(["_scraped_at", "row_count"], columns, "column_name", "n_filled")
    before = Window.partitionBy("column_name").orderBy("_scraped_at").rowsBetween(-batches, -1)
    compared = shares.withColumn("fill_pct", 100 * F.col("n_filled") / F.col("row_count"))
    compared = compared.withColumn("usual_pct", F.avg("fill_pct").over(before))
    alert = F.coalesce(F.col("usual_pct") - F.col("fill_pct") > points + 1e-9, F.lit(False))
    return compared.select("_scraped_at", "column_name", "row_count", "fill_pct", "usual_pct", alert.alias("alert"))
