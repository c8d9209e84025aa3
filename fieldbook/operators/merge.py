"""Keyed merges: upsert, replace-children and insert-if-absent, as joins returning the new table.

Parquet has no MERGE; each merge is one full outer (or anti) join on the key whose result is
written to a new location, never over the table being read. Keys are unique on both sides,
so the joins cannot fan out and are not skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION_INSERT = "INSERT"
ACTION_UPDATE = "UPDATE"


def upsert(target: DataFrame, source: DataFrame, keys: list[str], set_columns: list[str],
           stamp: dict[str, Column] | None = None, keep_target: tuple[str, ...] = ()) -> DataFrame:
    """MERGE semantics: matched rows take every ``set_columns`` value from the source, null
    included; source-only rows are inserted; target-only rows stay as they are. Columns in
    ``keep_target`` keep the target's value on a match (null on insert). ``stamp`` sets a
    column on every matched or inserted row. Adds ``action`` (UPDATE, INSERT or null).

    Output columns: the target's columns in order, then ``action``.
    """
    stamp = stamp or {}
    t = target.withColumn("__t", F.lit(True))
    s = source.select(*keys, *[F.col(c).alias(f"__s_{c}") for c in set_columns]).withColumn("__s", F.lit(True))
    j = t.join(s, keys, "full_outer")
    in_s = F.coalesce(F.col("__s"), F.lit(False))
    in_t = F.coalesce(F.col("__t"), F.lit(False))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in stamp:
            out.append(F.when(in_s, stamp[c]).otherwise(F.col(c)).alias(c))
        elif c in set_columns:
            out.append(F.when(in_s, F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c))
        elif c in keep_target:
            out.append(F.col(c))
        else:
            out.append(F.col(c))
    action = F.when(in_s & in_t, ACTION_UPDATE).when(in_s, ACTION_INSERT)
    return j.select(*out, action.alias("action"))


def action_counts(merged: DataFrame) -> DataFrame:
    """Rows per INSERT and UPDATE action; a missing action counts 0."""
    c = merged.agg(F.count_if(F.col("action") == ACTION_INSERT).alias(ACTION_INSERT),
                   F.count_if(F.col("action") == ACTION_UPDATE).alias(ACTION_UPDATE))
    return c.select(F.explode(F.array(
        F.struct(F.lit(ACTION_INSERT).alias("action"), F.col(ACTION_INSERT).alias("rows")),
        F.struct(F.lit(ACTION_UPDATE).alias("action"), F.col(ACTION_UPDATE).alias("rows")))).alias("r")) \
        .select("r.action", "r.rows")


def replace_children(children: DataFrame, touched: DataFrame, new_children: DataFrame, key: str) -> DataFrame:
    """Delete every child row of the touched parents and insert the new set.

    ``touched`` holds the parent keys being reloaded (a parent with no new children ends up
    with none). Adds ``origin``: kept or inserted.
    """
    kept = children.join(touched.select(key).distinct(), key, "left_anti").withColumn("origin", F.lit("kept"))
    ins = new_children.withColumn("origin", F.lit("inserted"))
    return kept.unionByName(ins, allowMissingColumns=True)


def insert_if_absent(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add a row with only the key set for every key the table lacks; known rows untouched."""
    new = keys.select(key).where(F.col(key).isNotNull()).distinct().join(table.select(key), key, "left_anti")
    return table.unionByName(new, allowMissingColumns=True)
