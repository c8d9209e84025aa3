"""Deduplication: one row per key by an explicit order, and listing dedupe by arrival.

Order is always data (run, page, position, load time), never the order rows happen to be
read in, so results do not depend on partitioning. Top-1-per-key windows plan as
``WindowGroupLimit``, which drops losers before the sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key by ``order`` (use ``desc_nulls_last`` etc. for direction)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def dedupe_last_seen(items: DataFrame) -> DataFrame:
    """Per (run, submission): the first arrival's form, page and position, and the last
    arrival's ``created_at``. Arrival is (requested form, page, position); null ids dropped.

    Pure aggregation: ``min`` and ``max_by`` over the arrival struct, so no row list is
    gathered per id.
    """
    arrival = F.struct("requested_form_id", "page", "position")
    return (items.where(F.col("submission_id").isNotNull())
            .groupBy("run_id", "submission_id")
            .agg(F.min(arrival).alias("first"),
                 F.max_by("created_at", arrival).alias("created_at"),
                 F.max_by(F.struct([c for c in items.columns if c not in ("run_id", "submission_id")]), arrival)
                 .alias("last"))
            .select("run_id", "submission_id",
                    F.col("first.requested_form_id").alias("first_form_id"),
                    F.col("first.page").alias("first_page"),
                    F.col("first.position").alias("first_position"),
                    "created_at", "last"))
