"""Tables written between the steps of a job, so that a lost executor costs one step at most."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's folder for checkpoints, spark.checkpoint.dir; a local session without one gets a temporary folder."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


#: Spark's switch that deletes a query's shuffle files when it ends, instead of when its plan is garbage collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(table: DataFrame) -> DataFrame:
    """`table`, written to the shared folder and read back.

    What it was computed from is shuffled for this once, so the shuffle files go as soon as it is written.
    """
    spark = table.sparkSession
    path, before = f"{shared_folder(spark)}/step-{uuid4().hex}", spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        table.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(table.schema).parquet(path)
