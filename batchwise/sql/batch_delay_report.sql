-- Submission delay after the run date and resubmissions, per target and run date.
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
SELECT table_name, date, count(*) AS batches, count(*) FILTER (WHERE attempt >= 2) AS retries,
       min(submitted_at) AS first_submitted_at, max(submitted_at) AS last_submitted_at,
       (epoch_us(min(submitted_at)) - epoch_us(CAST(CAST(date AS DATE) AS TIMESTAMPTZ))) / 3600000000.0 AS first_delay_hours,
       (epoch_us(max(submitted_at)) - epoch_us(CAST(CAST(date AS DATE) AS TIMESTAMPTZ))) / 3600000000.0 AS last_delay_hours
FROM checked
WHERE date IS NOT NULL AND known
GROUP BY table_name, date
