"""Joins against small lookup tables, broadcast only behind a size check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups above this many rows are joined by shuffle instead of broadcast.
MAX_BROADCAST_ROWS = 100_000


def sized_lookup(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast when it has at most ``max_rows`` rows.

    Counting a Parquet lookup reads only file footers. A lookup that has
    grown past the limit is returned unmarked, and Spark's adaptive execution
    picks a shuffle join (with skew splitting) instead.
    """
    if lookup.count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


def join_fx(df: DataFrame, rates: DataFrame, rate: str, year_col: str = "work_year") -> DataFrame:
    """Left-join the year's exchange rate column ``rate``; a year without a rate keeps its rows."""
    fx = sized_lookup(rates.select(F.col("year").alias(year_col), rate))
    return df.join(fx, year_col, "left")
