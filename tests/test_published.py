"""Published tables under several writers and an unsteady clock."""

import os
import tempfile
import time
from concurrent.futures import ThreadPoolExecutor

from wagescope import jobs
from wagescope.sources import published


def test_a_commit_outranks_the_last_one_when_the_clock_is_behind(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="wagescope-published-")
    published.publish_snapshot(spark.range(1), path)
    now = time.time_ns()
    monkeypatch.setattr(published.time, "time_ns", lambda: now - 60_000_000_000)
    published.publish_snapshot(spark.range(2), path)
    assert published.read_snapshot(spark, path).count() == 2


def test_writers_at_the_same_time_all_commit(spark):
    path = tempfile.mkdtemp(prefix="wagescope-published-")
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda n: published.publish_snapshot(spark.range(n), path), range(1, 13)))
    assert len(published.commits(spark, path)) == 12


def test_reports_run_beside_a_refresh(spark, sf0001):
    work = [jobs.salary_scorecard, jobs.median_by_country, jobs.fact_compensation_refresh, jobs.salary_by_year] * 2
    with ThreadPoolExecutor(4) as pool:
        assert all(n > 0 for n in pool.map(lambda job: job(spark, sf0001).count(), work))


def test_kpis_are_ordered(spark, sf0001):
    roles = [row.role_family for row in jobs.job_market_kpis(spark, sf0001).collect()]
    assert roles == sorted(roles)


def _pay(spark, *rows):
    return spark.createDataFrame(rows, "name string, pay long")


def test_changes_are_merged_when_read_and_written_whole_in_time(spark):
    path = tempfile.mkdtemp(prefix="wagescope-published-")
    published.publish_snapshot(_pay(spark, ("a", 1), ("b", 2)), path)
    for n in range(5):
        table = published.publish_changes(_pay(spark, ("b", 10 + n), (f"new{n}", n)), path, "name", compact_after=3)
        assert dict(table.collect()) == {"a": 1, "b": 10 + n, **{f"new{i}": i for i in range(n + 1)}}
        assert sorted(published.read_snapshot(spark, path).collect()) == sorted(table.collect())
    kinds = [c.kind for c in published.table_versions(spark, path)]
    assert kinds == ["snapshot", "changes", "changes", "changes", "snapshot", "changes", "changes"]
    written = [spark.read.parquet(c.dir).count() for c in published.table_versions(spark, path) if c.kind == "changes"]
    assert written == [2] * 5


def test_old_versions_go_unless_a_reader_may_need_them(spark):
    path = tempfile.mkdtemp(prefix="wagescope-published-")
    day = 86_400
    published.publish_snapshot(_pay(spark, ("a", 0)), path, at=0)
    for n in (10, 20, 30):
        published.publish_changes(_pay(spark, ("a", n), (str(n), n)), path, "name", at=n * day)
    published.remove_old_versions(spark, path, as_of=100 * day, keep_days=75)
    found = [(row.row_count, row.is_live, row.removed) for row in published.version_report(spark, path).orderBy("published_at").collect()]
    assert found == [(1, False, True), (2, False, True), (3, False, False), (4, True, False)]
    # The first snapshot stays on disk, because the changes after it build on it.
    assert dict(published.read_snapshot(spark, path, at=25 * day).collect()) == {"a": 20, "10": 10, "20": 20}
    assert published.read_snapshot(spark, path).count() == 4
    before = len(published.commits(spark, path))
    published.remove_old_versions(spark, path, as_of=100 * day, keep_days=75)
    assert len(published.commits(spark, path)) == before
    # A whole new version lets all older data go.
    published.publish_snapshot(_pay(spark, ("z", 1)), path, at=40 * day)
    old = [c.dir for c in published.table_versions(spark, path)[:-1]]
    published.remove_old_versions(spark, path, as_of=200 * day, keep_days=10)
    assert not any(os.path.exists(folder) for folder in old)
    assert published.read_snapshot(spark, path).collect() == [("z", 1)]


def test_folders_of_other_writers_are_not_deleted(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="wagescope-published-")
    published.publish_snapshot(_pay(spark, ("a", 0)), path, at=0)
    monkeypatch.setattr(published, "_written", set())
    published.publish_snapshot(_pay(spark, ("b", 0)), path, at=1)
    published.remove_old_versions(spark, path, as_of=1_000_000, keep_days=1)
    first = published.table_versions(spark, path)[0]
    assert os.path.exists(first.dir) and published.version_report(spark, path).where("removed").count() == 1
