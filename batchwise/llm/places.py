"""The place of each row within its group, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwise.llm.texts import saved

#: monotonically_increasing_id() counts the rows of a partition in this many low bits.
_ROW_BITS = 33


def with_places(frame: DataFrame, group: str, order: list[Column | str]) -> DataFrame:
    """Append `place`, each row's number from 0 in the order of its group, and `total`, the group's rows.

    Rows are dealt by range over group and order, equal rows too. Only the number of rows of each group
    in each partition is added up in one place. A null group is a group; nulls come first in the order.
    """
    keys = [group, *order, "_given"]
    given = frame.withColumn("_given", F.monotonically_increasing_id())
    ordered = given.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_given")
    ordered = saved(ordered.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", _ROW_BITS)
    parts = ordered.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_rows")
    )
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "_group", "_part", F.sum("_rows").over(whole).alias("total"),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_part"))
    placed = ordered.join(parts, same).withColumn("place", F.col("_at") + F.col("_shift"))
    return placed.select(*frame.columns, "place", "total")
