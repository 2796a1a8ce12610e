-- Rows added and removed, partitions touched and running total per load.
WITH loads AS (
  SELECT table_name, load_id, min(loaded_at) AS loaded_at, min(operation) AS operation,
         sum(added_records) AS added, sum(removed_records) AS removed,
         count(DISTINCT coalesce(partition_value, '<null>')) AS partitions_touched
  FROM (SELECT DISTINCT * FROM load_log)
  GROUP BY table_name, load_id
)
SELECT table_name, load_id, operation, CAST(added AS BIGINT) AS added, CAST(removed AS BIGINT) AS removed,
       partitions_touched,
       CAST(sum(added - removed) OVER (PARTITION BY table_name ORDER BY load_id) AS BIGINT) AS table_total
FROM loads
