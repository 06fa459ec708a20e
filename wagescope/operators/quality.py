"""Data-quality checks as queries whose rows are the violations.

``unique`` and ``accepted_values`` ignore NULL and count offending values;
``not_null`` counts rows. A check fails with status ``error`` unless it is
marked as a warning. The ``not_null`` and ``accepted_values`` checks of a table
share one aggregate and so one scan; the other checks are one aggregate each.
A report unions them all into one Spark job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAY_SECONDS = 86_400

REPORT_SCHEMA = "relation string, check_name string, column_name string, failures long, status string"


def check_unique(df: DataFrame, col: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``col`` that occur in two or more rows, with their row counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count("*").alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL, repeats kept."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """Distinct non-NULL values of ``col`` outside ``values``, with how many rows carry each."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count("*").alias("rows"))
    )


def _status(failures, warn: bool):
    return F.when(failures == 0, "pass").otherwise("warn" if warn else "error")


def _row(relation, check, column, failures_df: DataFrame, warn: bool) -> DataFrame:
    f = F.coalesce(F.col("_f"), F.lit(0)).cast("long")
    return failures_df.select(
        F.lit(relation).alias("relation"),
        F.lit(check).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"),
        f.alias("failures"),
        _status(f, warn).alias("status"),
    )


def unique_check(relation: str, df: DataFrame, col: str, warn: bool = False) -> DataFrame:
    failures = check_unique(df, col).agg(F.count("*").alias("_f"))
    return _row(relation, "unique", col, failures, warn)


def column_checks(relation: str, df: DataFrame, checks) -> DataFrame:
    """``not_null`` and ``accepted_values`` checks of one table, graded in a single pass over it.

    ``checks`` holds ``(check, column, values, warn)``; the report has a row for each.
    """
    failures, rows = [], []
    for n, (check, column, values, warn) in enumerate(checks):
        col = F.col(column)
        if check == "not_null":
            failures.append(F.count_if(col.isNull()).alias(f"_f{n}"))
        elif check == "accepted_values":
            failures.append(F.count_distinct(F.when(~col.isin(list(values)), col)).alias(f"_f{n}"))
        else:
            raise ValueError(f"unknown check {check!r}")
        found = F.col(f"_f{n}")
        rows.append(
            F.struct(
                F.lit(relation).alias("relation"),
                F.lit(check).alias("check_name"),
                F.lit(column).alias("column_name"),
                found.alias("failures"),
                _status(found, warn).alias("status"),
            )
        )
    return df.agg(*failures).select(F.inline(F.array(*rows)))


def rows_check(relation: str, check: str, violations: DataFrame, warn: bool = False) -> DataFrame:
    """A custom check whose failures are the rows of ``violations``."""
    failures = violations.agg(F.count("*").alias("_f"))
    return _row(relation, check, None, failures, warn)


def quality_report(checks) -> DataFrame:
    """Union of check rows into one report: relation, check, column, failures, status."""
    checks = list(checks)
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def failed_checks(report: DataFrame) -> list:
    """Checks with status error, collected from the (small) report."""
    return [r.asDict() for r in report.where(F.col("status") == "error").collect()]


def source_freshness(spark: SparkSession, sources, as_of) -> DataFrame:
    """Grade the age of each source's newest stamp against warn and error thresholds.

    ``sources`` holds ``(name, df, ts_column, warn_days, error_days)``. Age is
    ``as_of`` minus the newest stamp in seconds; a threshold trips when the age
    is strictly greater. An empty source has no stamp and grades as error.
    """
    as_of_col = F.lit(as_of).cast("timestamp")
    rows = []
    for name, df, ts, warn_days, error_days in sources:
        newest = df.agg(F.max(ts).alias("newest_stamp"))
        age = (F.unix_micros(as_of_col) - F.unix_micros(F.col("newest_stamp"))) / 1_000_000
        rows.append(
            newest.select(
                F.lit(name).alias("source_name"),
                F.col("newest_stamp"),
                age.cast("double").alias("age_seconds"),
            ).select(
                "source_name",
                "newest_stamp",
                "age_seconds",
                F.when(F.col("newest_stamp").isNull(), "error")
                .when(F.col("age_seconds") > error_days * DAY_SECONDS, "error")
                .when(F.col("age_seconds") > warn_days * DAY_SECONDS, "warn")
                .otherwise("pass")
                .alias("status"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
