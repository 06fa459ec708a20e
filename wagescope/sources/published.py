"""Publishing tables so that readers never see a partial result.

A published table is a folder holding complete Parquet versions in their own
sub-folders plus a small append-only commit log (``commit_log``, one folder of
JSON lines per commit, so that writers never share a folder). A write goes to a
fresh sub-folder first; only after Spark's job commit has succeeded does one
commit row make it visible. Readers follow the log:

* a *snapshot* commit replaces the table (facts, marts, dimensions);
* a *changes* commit holds only the rows that differ from the version before.
  Readers take the newest row of each key; after a number of such commits the
  table is written whole again;
* an *append* commit adds a batch (raw logs). An append carries a tag, and a
  tag that is already committed is skipped, so a replayed batch never lands
  twice.

Every commit ranks above the ones before it, whatever the clock says. Old versions stay readable until
``remove_old_versions`` retires them.
"""

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagescope.operators.dedup import latest_per_key

COMMIT_SCHEMA = "seq long, kind string, dir string, tag string, rows long, committed_at double, key string"

# So many changes commits are followed by a snapshot of the merged table.
COMPACT_AFTER = 16

# Data folders that this process wrote; it deletes no others.
_written = set()


def _commit_path(path: str) -> str:
    return f"{path.rstrip('/')}/commit_log"


def commits(spark: SparkSession, path: str) -> list:
    """Commit rows of the table at ``path``, oldest first; empty when it does not exist."""
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).json(f"{_commit_path(path)}/*").collect()
    except AnalysisException:
        return []
    return sorted(rows, key=lambda r: r.seq)


def _new_dir(path: str, kind: str) -> str:
    return f"{path.rstrip('/')}/{kind}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _next_seq(log) -> int:
    """Commit sequence number: the clock in nanoseconds, kept above the last commit."""
    now = time.time_ns()
    return max(now, log[-1].seq + 1) if log else now


def _write_entries(spark, path, entries):
    """Add commit rows (the columns of ``COMMIT_SCHEMA``) in a folder of their own."""
    folder = f"{_commit_path(path)}/{entries[0][0]:020d}-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame(entries, COMMIT_SCHEMA).coalesce(1).write.json(folder)


def _delete(spark, folder):
    data = spark._jvm.org.apache.hadoop.fs.Path(folder)
    data.getFileSystem(spark._jsc.hadoopConfiguration()).delete(data, True)


def _publish(df, path, kind, tag=None, key=None, at=None, allow_empty=True):
    """Write ``df`` to a new folder and commit it, dated ``at`` (seconds since the epoch, by default now).

    Unless ``allow_empty``, rows are committed only if there are any.
    """
    spark = df.sparkSession
    data_dir = _new_dir(path, kind)
    df.write.parquet(data_dir)
    if not allow_empty and not _has_rows(spark, data_dir):
        _delete(spark, data_dir)
        return
    _written.add(data_dir)
    seq = _next_seq(commits(spark, path))
    _write_entries(spark, path, [(seq, kind, data_dir, tag, None, time.time() if at is None else float(at), key)])
    return data_dir


def publish_snapshot(df: DataFrame, path: str, tag: str = None, at: float = None) -> DataFrame:
    """Write ``df`` as the new complete content of the table and return it read back."""
    data_dir = _publish(df, path, "snapshot", tag, at=at)
    return df.sparkSession.read.schema(df.schema).parquet(data_dir)


def publish_changes(df: DataFrame, path: str, key: str, at: float = None, compact_after: int = COMPACT_AFTER,
                    allow_empty: bool = True) -> DataFrame:
    """Replace the table's rows whose ``key`` is in ``df``, add the rest, and return the table.

    ``df`` holds one row per key. Only its rows are written, but for every
    ``compact_after``-th time, when the merged table is written whole. Without
    rows a version equal to the one before is committed, or none unless
    ``allow_empty``.
    """
    spark = df.sparkSession
    _publish(df, path, "changes", key=key, at=at, allow_empty=allow_empty)
    versions = table_versions(spark, path)
    merged = _read_version(spark, versions, df.schema)
    return publish_snapshot(merged, path, at=at) if len(_parts(versions)) > compact_after else merged


def table_versions(spark: SparkSession, path: str) -> list:
    """The commits that each made a version of the table, oldest first."""
    return [c for c in commits(spark, path) if c.kind in ("snapshot", "changes")]


def _parts(versions) -> list:
    """The commits that the last of these versions is made of: a snapshot and the changes since."""
    last = max((i for i, c in enumerate(versions) if c.kind == "snapshot"), default=0)
    return versions[last:]


def _read_version(spark, versions, schema=None):
    base, *changes = _parts(versions)
    table = (spark.read.schema(schema) if schema is not None else spark.read).parquet(base.dir)
    if not changes:
        return table
    numbered = [spark.read.schema(table.schema).parquet(c.dir).withColumn("_version", F.lit(i)) for i, c in enumerate(changes)]
    rows = numbered[0]
    for more in numbered[1:]:
        rows = rows.unionByName(more)
    key = changes[0].key
    newest = latest_per_key(rows, [key], "_version", []).drop("_version")
    return table.join(newest.select(key), key, "left_anti").select(*table.columns).unionByName(newest)


def read_snapshot(spark: SparkSession, path: str, schema=None, at: float = None):
    """The table as last committed, or as it stood ``at`` a moment; None when there was none."""
    versions = [c for c in table_versions(spark, path) if at is None or c.committed_at <= at]
    return _read_version(spark, versions, schema) if versions else None


def publish_part(df: DataFrame, path: str, part: str) -> None:
    """Replace one part of a table that is kept in parts, such as a year."""
    _publish(df, path, "part", part)


def read_parts(spark: SparkSession, path: str, schema) -> DataFrame:
    """All parts of such a table, each as last committed."""
    newest = {c.tag: c.dir for c in commits(spark, path) if c.kind == "part"}
    return spark.read.schema(schema).parquet(*newest.values()) if newest else spark.createDataFrame([], schema)


def remove_old_versions(spark: SparkSession, path: str, as_of: float, keep_days: int) -> None:
    """Retire the versions that no reader of the last ``keep_days`` before ``as_of`` can need.

    A version is needed from its own date to that of the next one, so it goes
    when the next one is dated more than ``keep_days`` before ``as_of``; the
    newest always stays. The log keeps a retired version's row count. Its data
    is deleted unless a version that stays is built on it. Only folders written
    by this process are deleted here; those of earlier ones are left to the
    storage's expiry rules, which the log tells what is retired.
    """
    log, versions = commits(spark, path), table_versions(spark, path)
    retired = {c.dir for c in log if c.kind == "removed"}
    old = {v.dir for v, later in zip(versions, versions[1:]) if later.committed_at < as_of - keep_days * 86_400}
    new = [i for i, v in enumerate(versions) if v.dir in old - retired]
    if new:
        seq = _next_seq(log)
        rows = [_read_version(spark, versions[: i + 1]).count() for i in new]
        _write_entries(spark, path, [(seq + n, "removed", versions[i].dir, None, rows[n], float(as_of), None) for n, i in enumerate(new)])
    staying = [i for i, v in enumerate(versions) if v.dir not in old | retired]
    needed = {part.dir for i in staying for part in _parts(versions[: i + 1])}
    for folder in ((old | retired) - needed) & _written:
        _delete(spark, folder)
        _written.discard(folder)


def version_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per version ever published: its date, rows, and whether it is live or was removed."""
    versions = table_versions(spark, path)
    removed = {c.dir: c.rows for c in commits(spark, path) if c.kind == "removed"}
    rows = []
    for i, version in enumerate(versions):
        gone = version.dir in removed
        count = removed[version.dir] if gone else _read_version(spark, versions[: i + 1]).count()
        rows.append((round(version.committed_at * 1_000_000), count, i == len(versions) - 1, gone))
    report = spark.createDataFrame(rows, "at long, row_count long, is_live boolean, removed boolean")
    return report.select(F.timestamp_micros("at").alias("published_at"), "row_count", "is_live", "removed")


def appended_rows(spark: SparkSession, path: str) -> dict:
    """How many rows each committed tag appended to the table at ``path``."""
    return {c.tag: c.rows for c in commits(spark, path) if c.kind == "append"}


def append_batches(spark: SparkSession, read, path: str, batch_col: str, tags) -> dict:
    """Append several batches at once, one commit row (with its row count) per batch.

    ``tags`` lists every batch of the delivery, empty ones included. ``read``
    takes the tags that are not committed yet and returns exactly their rows,
    with the tag in ``batch_col``. They are written by one job and committed
    together. Returns ``{tag: rows}`` for all ``tags``.
    """
    log = commits(spark, path)
    done = {c.tag: c.rows for c in log if c.tag is not None}
    pending = [t for t in tags if t not in done]
    counts = {}
    if pending:
        data_dir = _new_dir(path, "append")
        read(pending).write.parquet(data_dir)
        written = spark.read.parquet(data_dir) if _has_rows(spark, data_dir) else None
        if written is not None:
            counts = {r[0]: r[1] for r in written.groupBy(batch_col).count().collect()}
        if not counts.keys() <= set(pending):
            raise ValueError(f"rows of unknown batches: {sorted(counts.keys() - set(pending))[:3]}")
        seq = _next_seq(log)
        now = time.time()
        entries = [(seq + i, "append", data_dir if counts.get(t, 0) else None, t, counts.get(t, 0), now, None)
                   for i, t in enumerate(pending)]
        _write_entries(spark, path, entries)
    return {t: done.get(t, counts.get(t, 0)) for t in tags}


def _has_rows(spark, data_dir):
    try:
        return spark.read.parquet(data_dir).limit(1).count() > 0
    except AnalysisException:
        return False


def read_appends(spark: SparkSession, path: str, schema):
    """All committed appended batches of the table as one DataFrame, or None."""
    dirs = []
    for c in commits(spark, path):
        if c.kind == "append" and c.dir is not None and c.dir not in dirs:
            dirs.append(c.dir)
    if not dirs:
        return None
    return spark.read.schema(schema).parquet(*dirs)
