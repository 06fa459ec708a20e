"""Keep the listing fact current as scrape batches arrive on a file stream.

New raw listing files are read with Structured Streaming; each micro-batch
is applied to the fact table as an incremental refresh, which writes only the
rows that change, and published as a new version in one commit. Progress lives in the stream's checkpoint folder.
Only rows stamped after the fact's newest stamp are merged, so a micro-batch
replayed after a failure, or by a new checkpoint, changes nothing.

Each micro-batch may hold several whole scrape batches. Per offer and scrape
batch the tie-broken newest row is taken; when it passes the staging filters
it is a candidate, and the newest candidate per offer is merged. That equals
applying the scrape batches one by one, because batches arrive in ascending
stamp order, so rows newer than the fact's mark can only come from the batch
at hand. ``row_number`` cannot run on a stream, which is why the work happens
inside ``foreachBatch``; the target table is the only state.
"""

from pyspark.sql import DataFrame, SparkSession

from wagescope import schemas
from wagescope.operators.incremental import after_mark, newest_stamp_micros
from wagescope.plans.history import incremental_listing_fact
from wagescope.sources.published import publish_changes, publish_snapshot, read_snapshot


def apply_listing_batch(batch: DataFrame, rates: DataFrame, target_path: str) -> None:
    """Merge one micro-batch of raw listing rows into the fact at ``target_path``."""
    current = read_snapshot(batch.sparkSession, target_path)
    mark = None if current is None else newest_stamp_micros(current, "_scraped_at")
    # Rows up to the mark can't change the fact, so they are left out before any are staged.
    changes = incremental_listing_fact(after_mark(batch, "_scraped_at", mark), rates)
    if mark is None:
        publish_snapshot(changes, target_path)
    else:
        publish_changes(changes, target_path, "listing_id", allow_empty=False)


def start_listing_upsert(
    spark: SparkSession,
    source_dir: str,
    rates: DataFrame,
    target_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = None,
):
    """Start the stream over raw listing files in ``source_dir``; returns the running query.

    The query processes what is available and stops (``availableNow``), so a
    scheduler can run it after every delivery; a continuous trigger works too.
    """
    reader = spark.readStream.schema(schemas.LISTING_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_listing_batch(batch, rates, target_path)

    return (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def read_listing_fact(spark: SparkSession, target_path: str):
    """The fact as last committed by the stream, or None before the first batch."""
    return read_snapshot(spark, target_path)

