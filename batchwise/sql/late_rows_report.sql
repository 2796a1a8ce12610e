-- Rows created a day or more before their run date, per target and run date.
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
SELECT c.table_name, c.date, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', CAST(r.created_at AS DATE), CAST(c.date AS DATE)) >= 1) AS late_rows,
       count(*) FILTER (WHERE r.created_at IS NULL) AS null_created,
       CAST(max(date_diff('day', CAST(r.created_at AS DATE), CAST(c.date AS DATE)))
            FILTER (WHERE date_diff('day', CAST(r.created_at AS DATE), CAST(c.date AS DATE)) >= 1) AS INT) AS max_days_late
FROM feed_rows r JOIN checked c USING (batch_id)
WHERE c.date IS NOT NULL AND c.known
GROUP BY c.table_name, c.date
