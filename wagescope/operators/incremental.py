"""Incremental maintenance of keyed fact tables.

A refresh either rebuilds the target from its source (first run, empty
target or full refresh) or applies only source rows stamped strictly later
than the newest stamp already in the target, replacing rows with the same key
and adding the rest. Nothing is ever deleted. Only the applied rows are
written, as a new version of the target, so readers keep seeing the previous
one until the write has committed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagescope.sources.published import publish_changes, publish_snapshot, read_snapshot


def newest_stamp_micros(df: DataFrame, ts: str):
    """Greatest ``ts`` of ``df`` in microseconds since the epoch; None when empty."""
    return df.agg(F.max(F.unix_micros(F.col(ts)))).first()[0]


def after_mark(df: DataFrame, ts: str, mark_micros) -> DataFrame:
    """Rows strictly newer than the mark; all rows when there is no mark.

    The mark becomes a timestamp literal, so the predicate reaches the
    Parquet scan and can skip row groups and date partitions.
    """
    if mark_micros is None:
        return df
    return df.where(F.col(ts) > F.timestamp_micros(F.lit(mark_micros)))


def watermark_filter(source: DataFrame, target: DataFrame, ts: str) -> DataFrame:
    """Source rows stamped strictly after the target's newest stamp (all when it is empty)."""
    return after_mark(source, ts, newest_stamp_micros(target, ts))


def merge_upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key is in ``changes`` and insert the rest; delete nothing.

    ``changes`` must hold one row per key. The anti join shuffles by key, or
    broadcasts the change keys when adaptive execution finds them small.
    """
    kept = target.join(changes.select(key), key, "left_anti")
    return kept.unionByName(changes.select(*target.columns))


def refresh(
    spark: SparkSession,
    source,
    target_path: str,
    key: str,
    ts: str,
    full_refresh: bool = False,
) -> DataFrame:
    """Bring the table at ``target_path`` up to date with ``source`` and return it.

    ``source`` is a DataFrame, or a function of the target's mark (newest
    stamp in microseconds, None for a rebuild) returning one; a function may
    read only what can be newer than the mark, when that gives the same rows.
    A missing or empty target, or ``full_refresh``, makes the target exactly
    the source. Otherwise source rows newer than the target's newest stamp are
    merged on ``key``. A run that has nothing to apply writes nothing.
    """
    build = source if callable(source) else (lambda _mark: source)
    current = read_snapshot(spark, target_path)
    mark = None if current is None else newest_stamp_micros(current, ts)
    if full_refresh or mark is None:
        return publish_snapshot(build(None), target_path)
    changes = after_mark(build(mark), ts, mark)
    if changes.isEmpty():
        return current
    return publish_changes(changes.select(*current.columns), target_path, key)
