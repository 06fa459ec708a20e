"""Records of CSV files whose quoted fields may hold line breaks, found by many tasks per file.

A line break ends a record unless a quoted field is open there, which depends on everything before it. So each line
tells how it leaves that state for either state before it: ``closed`` if no field was open, ``opened`` if one was (1: a
field is open after the line). Lines are followed up within each block of a file, then the few blocks within each file.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The inside of a quoted field: a quote in it is doubled, or stands where no field can end.
_INSIDE = r'(?:[^"]++|""|"(?!\s*+(?:,|\z)))*+'
# Whole fields, then one that is still open when the line ends.
_LEFT_OPEN = rf'(?:(?:"{_INSIDE}"\s*+|[^",][^,]*+)?+,)*+"{_INSIDE}\z'


def _followed(rows: DataFrame, seen) -> DataFrame:
    """With ``flips`` and ``fixed``, from which ``_state`` tells whether a field is open after each row."""
    rows = rows.withColumn("flips", F.sum(F.expr("int(closed > opened)")).over(seen))
    return rows.withColumn("fixed", F.last(F.expr("if(closed = opened, closed + flips, null)"), ignorenulls=True).over(seen))


def _state(before: int):
    return (F.coalesce("fixed", F.lit(before)) + F.col("flips")) % 2


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``, the text of every record of the comma-separated files at ``path`` but for each file's header."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").rlike("^" + _LEFT_OPEN).cast("int").alias("closed"),
        F.col("value").rlike(rf'^{_INSIDE}(?:\z|"\s*+,{_LEFT_OPEN})').cast("int").alias("opened"),
        "value",
    )
    in_block = Window.partitionBy("file", "block").orderBy("line")
    so_far = in_block.rowsBetween(Window.unboundedPreceding, 0)
    lines = _followed(lines, so_far).withColumns({f"after_{s}": _state(s) for s in (0, 1)})
    lines = lines.withColumns({f"before_{s}": F.lag(f"after_{s}", 1, s).over(in_block) for s in (0, 1)})

    # Per block: the state it begins in, and the record begun last before it, which may reach into it.
    blocks = lines.groupBy("file", "block").agg(
        F.max_by("after_0", "line").alias("closed"),
        F.max_by("after_1", "line").alias("opened"),
        *[F.max(F.when(F.col(f"before_{s}") == 0, F.col("line"))).alias(f"last_{s}") for s in (0, 1)],
    )
    in_file = Window.partitionBy("file").orderBy("block")
    blocks = _followed(blocks, in_file.rowsBetween(Window.unboundedPreceding, 0)).withColumn("after", _state(0))
    blocks = blocks.withColumn("start", F.lag("after", 1, 0).over(in_file))
    carried = F.last(F.expr("if(start = 0, last_0, last_1)"), ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("file", "block", "start", carried.alias("carried"))

    begun = F.last(F.expr("if(if(start = 0, before_0, before_1) = 0, line, null)"), ignorenulls=True).over(so_far)
    is_first = (F.col("block") == 0) & F.lag("line").over(in_block).isNull()
    parts = lines.join(F.broadcast(blocks), ["file", "block"]).select(
        F.coalesce(begun, "carried").alias("begun"), is_first.alias("is_header"), "block", "line", "value"
    )
    records = parts.groupBy("begun").agg(
        F.max("is_header").alias("is_header"), F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("parts")
    )
    text = F.regexp_replace(F.array_join("parts.value", "\n"), r"\r\z", "")
    return records.where("NOT is_header").select(text.alias("record")).where("record <> ''")
