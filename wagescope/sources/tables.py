"""Readers for the raw input tables and the session settings jobs rely on.

Every raw table is one Parquet dataset named after the table inside a data
folder. Readers pass an explicit schema, so a missing column fails loudly and
nothing is inferred.
"""

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from wagescope import schemas

RAW_SCHEMAS = {
    "survey_responses": schemas.SURVEY_RAW,
    "survey_archive": schemas.SURVEY_ARCHIVE,
    "listing_scrapes": schemas.LISTING_RAW,
    "listing_pages": schemas.LISTING_PAGES,
    "detail_pages": schemas.DETAIL_PAGES,
    "countries": schemas.COUNTRIES,
    "fx_rates": schemas.FX_RATES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` under its fixed schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def survey_responses(spark, data_dir):
    return read_raw(spark, data_dir, "survey_responses")


def survey_archive(spark, data_dir):
    return read_raw(spark, data_dir, "survey_archive")


def listing_scrapes(spark, data_dir):
    return read_raw(spark, data_dir, "listing_scrapes")


def listing_pages(spark, data_dir):
    return read_raw(spark, data_dir, "listing_pages")


def detail_pages(spark, data_dir):
    return read_raw(spark, data_dir, "detail_pages")


def countries(spark, data_dir):
    return read_raw(spark, data_dir, "countries")


def fx_rates(spark, data_dir):
    return read_raw(spark, data_dir, "fx_rates")


def warehouse_dir(spark: SparkSession) -> str:
    """Root for published tables: the session's SQL warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def workspace(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of a published relation built from the tables in ``data_dir``.

    Relations built from different input folders live apart, so two data
    sets never merge into one another's facts.
    """
    tag = hashlib.md5(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:10]
    return f"{warehouse_dir(spark)}/wagescope_{tag}/{name}"
