"""The daily statistics: count of non-NULL ids, total and mean of non-NULL values.

Spark's own aggregates already carry the required semantics: count(id) skips
NULL ids, sum/avg skip NULL values, both are NULL when no value is present and
NaN propagates. All three are algebraic, so Spark aggregates them partially on
the map side and a hot day never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAT_COLUMNS = ["record_count", "total_value", "avg_value"]


def day_stats() -> list[Column]:
    """record_count, total_value, avg_value aggregate expressions."""
    return [
        F.count("id").alias("record_count"),
        F.sum("value").cast("double").alias("total_value"),
        F.avg("value").cast("double").alias("avg_value"),
    ]


def exact_value(c="value") -> Column:
    """A value rounded half away from zero to DECIMAL(18,2); NULL when NaN, infinite or too large."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c.try_cast("decimal(18,2)"))


def analysis_time(at: str | None = None) -> Column:
    """Run time text 'yyyy-MM-dd HH:mm:ss' in the session time zone, or a fixed text."""
    if at is not None:
        return F.lit(at)
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")
