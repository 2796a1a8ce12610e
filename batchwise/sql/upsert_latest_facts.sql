-- Latest delivered version of every record per target.
WITH checked AS (
  SELECT b.*, CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   AND CAST(split_part(run_date, '-', 1) AS INT) >= 1
              THEN strftime(try(make_date(CAST(split_part(run_date, '-', 1) AS INT),
                                          CAST(split_part(run_date, '-', 2) AS INT),
                                          CAST(split_part(run_date, '-', 3) AS INT))), '%Y-%m-%d')
         END AS date,
         t.table_name IS NOT NULL AS known
  FROM feed_batches b LEFT JOIN load_targets t ON b.table_name = t.table_name
),
stamped AS (
  SELECT c.table_name, r.*, c.submitted_at, c.date FROM feed_rows r JOIN checked c USING (batch_id)
  WHERE c.date IS NOT NULL AND c.known AND c.mode IN ('replace', 'append', 'replace_dates') AND r.id IS NOT NULL
)
SELECT table_name, id, name, value, created_at, batch_id, date FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, id
    ORDER BY submitted_at DESC, batch_id DESC, received_at DESC, value DESC NULLS LAST, name DESC NULLS LAST,
             created_at DESC NULLS LAST) AS rn
  FROM stamped) WHERE rn = 1
