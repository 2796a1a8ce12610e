-- Loads in order with their parent and whether a later replace discarded them.
WITH loads AS (
  SELECT table_name, load_id, min(loaded_at) AS loaded_at, min(operation) AS operation,
         sum(added_records) AS added, sum(removed_records) AS removed,
         count(DISTINCT coalesce(partition_value, '<null>')) AS partitions_touched
  FROM (SELECT DISTINCT * FROM load_log)
  GROUP BY table_name, load_id
),
last_replace AS (SELECT table_name, max(load_id) AS lr FROM loads WHERE operation = 'replace' GROUP BY table_name)
SELECT l.table_name, l.load_id, l.loaded_at, l.operation,
       CASE WHEN l.operation = 'replace' THEN NULL
            ELSE lag(l.load_id) OVER (PARTITION BY l.table_name ORDER BY l.load_id) END AS parent_id,
       (r.lr IS NULL OR l.load_id >= r.lr) AS is_current
FROM loads l LEFT JOIN last_replace r USING (table_name)
