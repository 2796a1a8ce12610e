-- Landed rows that cannot be loaded, with the first failing check.
WITH checked AS (
  SELECT b.*, CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   AND CAST(split_part(run_date, '-', 1) AS INT) >= 1
              THEN strftime(try(make_date(CAST(split_part(run_date, '-', 1) AS INT),
                                          CAST(split_part(run_date, '-', 2) AS INT),
                                          CAST(split_part(run_date, '-', 3) AS INT))), '%Y-%m-%d')
         END AS date,
         t.table_name IS NOT NULL AS known
  FROM feed_batches b LEFT JOIN load_targets t ON b.table_name = t.table_name
)
SELECT r.batch_id, r.id, r.name, r.value, r.created_at, r.received_at, c.table_name, c.run_date,
       CASE WHEN c.batch_id IS NULL THEN 'unknown_batch'
            WHEN c.date IS NULL THEN 'invalid_date'
            WHEN NOT c.known THEN 'unknown_table'
            ELSE 'unknown_mode' END AS reason
FROM feed_rows r LEFT JOIN checked c USING (batch_id)
WHERE c.batch_id IS NULL OR c.date IS NULL OR NOT c.known
   OR c.mode IS NULL OR c.mode NOT IN ('replace', 'append', 'replace_dates')
