-- All, live, orphan and expired files per table.
WITH logged AS (SELECT DISTINCT table_name, load_id, partition_value FROM load_log),
state AS (
  SELECT f.*,
         CASE WHEN f.load_id IS NULL THEN 'no_load'
              WHEN NOT EXISTS (SELECT 1 FROM logged g WHERE g.table_name = f.table_name AND g.load_id = f.load_id
                                 AND g.partition_value IS NOT DISTINCT FROM f.partition_value) THEN 'unlogged_load'
              WHEN EXISTS (SELECT 1 FROM load_log x WHERE x.table_name = f.table_name AND x.load_id > f.load_id
                             AND x.partition_value IS NOT DISTINCT FROM f.partition_value AND x.removed_records > 0)
                   THEN 'expired'
              ELSE 'live' END AS state
  FROM file_listing f
)
SELECT table_name, count(*) AS files, CAST(sum(file_size_bytes) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE state = 'live') AS live_files,
       CAST(coalesce(sum(file_size_bytes) FILTER (WHERE state = 'live'), 0) AS BIGINT) AS live_bytes,
       count(*) FILTER (WHERE state IN ('no_load', 'unlogged_load')) AS orphan_files,
       count(*) FILTER (WHERE state = 'expired') AS expired_files
FROM state GROUP BY table_name
