-- The current facts: rows of applied batches that no later batch of the same
-- target removed (a replace, or a replace_dates of the same date).
WITH checked AS (
  SELECT b.*,
         CASE WHEN regexp_full_match(b.run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   AND CAST(split_part(b.run_date, '-', 1) AS INT) >= 1
              THEN strftime(try(make_date(CAST(split_part(b.run_date, '-', 1) AS INT),
                                          CAST(split_part(b.run_date, '-', 2) AS INT),
                                          CAST(split_part(b.run_date, '-', 3) AS INT))), '%Y-%m-%d')
         END AS date,
         t.table_name IS NOT NULL AS known
  FROM feed_batches b LEFT JOIN load_targets t ON b.table_name = t.table_name
),
counts AS (SELECT batch_id, count(*) AS n FROM feed_rows GROUP BY batch_id),
applied AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.table_name ORDER BY c.submitted_at, c.batch_id) AS ord
  FROM checked c JOIN counts USING (batch_id)
  WHERE c.date IS NOT NULL AND c.known AND c.mode IN ('replace', 'append', 'replace_dates') AND counts.n > 0
)
SELECT a.table_name, r.batch_id, r.id, r.name, r.value, a.date, r.created_at
FROM feed_rows r JOIN applied a USING (batch_id)
WHERE NOT EXISTS (
  SELECT 1 FROM applied k
  WHERE k.table_name = a.table_name AND k.ord > a.ord
    AND (k.mode = 'replace' OR (k.mode = 'replace_dates' AND k.date = a.date))
)
