"""Readers for the plant's landed and staged tables, one parquet dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "form_catalog", "form_registry", "etl_control", "list_pages", "submission_docs",
    "stg_submission", "stg_response", "intake_fact", "run_logs", "report_rows",
)


# With it, the last of the repeated keys counts, as in most JSON readers.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

# The JVM never compiles a method above 8,000 bytes, so Spark should not fuse a long projection into one.
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections push down to the scan.

    Landed JSON may repeat a key in an object, which Spark's VARIANT takes only when the session allows it. Every job
    reads its tables here, so the setting holds in sessions that callers bring along, too.
    """
    spark.conf.set(REPEATED_KEYS, "true")
    spark.conf.set(METHOD_LIMIT, "8000")
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).stg_response``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
