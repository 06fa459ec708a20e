"""Loading delivered files into the raw tables.

* ``load_survey_csv``: a survey export (CSV with a byte-order mark, quoted
  fields that may hold tabs, line breaks and doubled quotes) read by header
  name, typed, null tokens mapped, stamped with one load instant.
* ``load_listing_json``: scrape batches delivered as JSON-lines files under a
  fixed schema.
* ``load_countries`` / ``load_rates``: the lookup CSVs under explicit schemas.
* ``stamp_batch``, ``overwrite_raw``: stamp a load and replace a raw table.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagescope import schemas
from wagescope.sources.csv_records import csv_records
from wagescope.sources.published import append_batches, publish_snapshot

# Field texts that stand for a missing value in a survey export.
NULL_TOKENS = ["NA", "N/A", "null", "NULL", ""]

# Texts that are numbers, NaN included. A cast alone also takes type suffixes, as in 5d.
NUMBER = r"^\s*(NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def stamp_batch(df: DataFrame, column: str, at) -> DataFrame:
    """Give every row of a load the same instant ``at`` (a Column, string or datetime)."""
    value = at if isinstance(at, Column) else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)


def overwrite_raw(df: DataFrame, path: str) -> DataFrame:
    """Replace the raw table at ``path`` with ``df`` and return it read back."""
    return publish_snapshot(df, path)


def _mapped(col: str):
    c = F.col(f"`{col}`")
    return F.when(c.isin(NULL_TOKENS), F.lit(None)).otherwise(c)


def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """The survey columns of a CSV export, typed, with null tokens mapped.

    Columns are picked by header name, so their order in the file and any
    extra columns do not matter; an export without one of them is refused.
    Large files are read by many tasks, though fields may hold line breaks.
    """
    options = {
        "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
        "unescapedQuoteHandling": "STOP_AT_CLOSING_QUOTE", "emptyValue": "",
    }
    # Only the header is read this way.
    names = spark.read.options(header=True, **options).csv(path).columns
    wanted = [name for name in schemas.SURVEY_RAW.fieldNames() if name != "_bq_loaded_at"]
    missing = [name for name in wanted if name not in names]
    if missing:
        raise ValueError(f"the survey export {path} lacks the columns {', '.join(missing)}")
    layout = ", ".join("`{}` string".format(name.replace("`", "``")) for name in names)
    raw = csv_records(spark, path).select(F.from_csv("record", layout, options).alias("fields")).select("fields.*")
    cols = []
    for field in schemas.SURVEY_RAW.fields:
        if field.name == "_bq_loaded_at":
            continue
        value = _mapped(field.name)
        if field.dataType.typeName() != "string":
            value = F.when(value.rlike(NUMBER), value).try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def load_survey_csv(spark: SparkSession, path: str, at, target: str):
    """Replace the raw survey table at ``target`` with the export at ``path``.

    Returns ``(table, row_count)``: the loaded table read back and how many
    rows it holds.
    """
    typed = stamp_batch(read_survey_csv(spark, path), "_bq_loaded_at", at)
    table = overwrite_raw(typed.select(*schemas.SURVEY_RAW.fieldNames()), target)
    return table, table.count()


def read_listing_json(spark: SparkSession, paths) -> DataFrame:
    """Listing records from JSON-lines files under the fixed raw schema.

    Unknown fields are ignored and missing ones read as NULL; the stamp is
    ISO-8601 text with an offset and is cast to an instant. ``_file`` names
    the file each record came from.
    """
    text_schema = ", ".join(f"`{f.name}` string" for f in schemas.LISTING_RAW.fields)
    df = spark.read.schema(text_schema).json(paths)
    return df.select(
        F.regexp_replace("_metadata.file_path", "^file:/+", "file:/").alias("_file"),
        *[F.col(f.name) for f in schemas.LISTING_RAW.fields if f.name != "_scraped_at"],
        F.col("_scraped_at").cast("timestamp").alias("_scraped_at"),
    )


def load_listing_json(spark: SparkSession, paths, target: str) -> dict:
    """Append each delivered JSON-lines file to the raw listing folder ``target``.

    Files are known by their full path. All pending files are read and written
    by one Spark job and committed together with one row count per file; a file
    already committed is not read again and an empty file adds nothing. Returns
    ``{path: rows appended}``.
    """
    by_name = {_full_name(spark, path): path for path in paths}

    def read(names):
        return read_listing_json(spark, [by_name[name] for name in names])

    counts = append_batches(spark, read, target, "_file", list(by_name))
    return {path: counts[name] for name, path in by_name.items()}


def _full_name(spark: SparkSession, path: str) -> str:
    """The name that Spark's file metadata gives the file at ``path``."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    name = file.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(file).toUri().toString()
    return re.sub("^file:/+", "file:/", name)


def load_countries(spark: SparkSession, path: str) -> DataFrame:
    """The country lookup from a CSV with a header line, typed by an explicit schema."""
    return spark.read.schema(schemas.COUNTRIES).option("header", True).csv(path)


def load_rates(spark: SparkSession, path: str) -> DataFrame:
    """The exchange-rate lookup from a CSV with a header line, typed by an explicit schema."""
    return spark.read.schema(schemas.FX_RATES).option("header", True).csv(path)


def seed_scan(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Load lookup ``name`` (``countries`` or ``fx_rates``) from its CSV under an explicit schema."""
    readers = {"countries": load_countries, "fx_rates": load_rates}
    return readers[name](spark, path)
