"""batchwise: daily batch loading and analysis of date-partitioned tables on Spark.

The library loads delivered batches into per-target fact tables by write mode
(replace, append, replace_dates), computes daily count / total / average
statistics, and keeps tables healthy with load logs, file inventories and
small-file compaction. Every computation is a Spark DataFrame plan.
"""

__all__ = ["sources", "functions", "plans", "operators", "tables", "jobs", "streaming"]
