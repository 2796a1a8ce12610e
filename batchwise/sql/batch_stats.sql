-- What each delivered batch carried.
WITH v AS (SELECT batch_id, CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   AND CAST(split_part(run_date, '-', 1) AS INT) >= 1
              THEN strftime(try(make_date(CAST(split_part(run_date, '-', 1) AS INT),
                                          CAST(split_part(run_date, '-', 2) AS INT),
                                          CAST(split_part(run_date, '-', 3) AS INT))), '%Y-%m-%d')
         END AS date FROM feed_batches),
agg AS (
  SELECT r.batch_id, count(*) AS rows, count(r.id) AS record_count, sum(r.value) AS total_value,
         avg(r.value) AS avg_value, min(r.received_at) AS first_received_at, max(r.received_at) AS last_received_at,
         count(*) FILTER (WHERE r.created_at < CAST(v.date AS DATE)::TIMESTAMPTZ) AS late
  FROM feed_rows r JOIN v USING (batch_id) GROUP BY r.batch_id
)
SELECT v.batch_id, coalesce(a.rows, 0) AS rows, coalesce(a.record_count, 0) AS record_count,
       a.total_value, a.avg_value, a.first_received_at, a.last_received_at,
       CASE WHEN v.date IS NOT NULL THEN coalesce(a.late, 0) END AS late_rows
FROM v LEFT JOIN agg a USING (batch_id)
