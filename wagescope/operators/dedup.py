"""Keep the newest row of each key with a deterministic tie-break."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys, ts: str, tie_columns) -> DataFrame:
    """One row per ``keys`` value: the newest ``ts``, ties broken by ``tie_columns``.

    Tie columns are compared in the order given, each ascending with NULLs
    last; strings compare by code point and NaN sorts above every number, as
    in Spark's ordering. NULL keys form one group of their own. Exact repeats
    therefore collapse to one row.

    ``row_number() == 1`` lets Catalyst insert a window group limit before the
    shuffle, so each map task forwards at most one row per key and a hot key
    never reaches a reducer whole.
    """
    order = [F.col(ts).desc()] + [F.col(c).asc_nulls_last() for c in tie_columns]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
