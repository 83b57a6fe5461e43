"""Running positions within groups, however large one group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a group that one task puts in order.
PART_ROWS = 2_000


def running_total(rows: DataFrame, group: str, order: list[str], size: Column, name: str) -> DataFrame:
    """The rows with column `name`: the sum of `size` over the rows before each one in its group.

    Each group is dealt by a hash of the `order` columns into parts of about
    PART_ROWS, which stand one after another; rows are ordered only within
    their part.  The `order` columns tell the rows of a group apart.  `rows` is
    read three times, so it should be a stored table.
    """
    split = rows.groupBy(group).agg(F.ceil(F.count("*") / PART_ROWS).alias("_parts"))
    dealt = rows.withColumn("_size", size).join(split, rows[group].eqNullSafe(split[group])).drop(split[group])
    dealt = dealt.withColumn("_part", F.pmod(F.xxhash64(*order), F.col("_parts"))).drop("_parts")
    totals = dealt.groupBy(group, "_part").agg(F.sum("_size").alias("_total"))
    parts = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col(group).alias("_group"), F.col("_part").alias("_at"), F.coalesce(F.sum("_total").over(parts), F.lit(0)).alias("_base"))
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("_before", F.coalesce(F.sum("_size").over(within), F.lit(0)))
    placed = placed.join(starts, placed[group].eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_at")))
    return placed.withColumn(name, F.col("_base") + F.col("_before")).drop("_part", "_size", "_before", "_group", "_at", "_base")
