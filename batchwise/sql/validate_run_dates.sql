-- Each batch's run date as given, normalized when it names a real date.
SELECT batch_id, run_date AS raw_run_date, CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   AND CAST(split_part(run_date, '-', 1) AS INT) >= 1
              THEN strftime(try(make_date(CAST(split_part(run_date, '-', 1) AS INT),
                                          CAST(split_part(run_date, '-', 2) AS INT),
                                          CAST(split_part(run_date, '-', 3) AS INT))), '%Y-%m-%d')
         END AS normalized_date,
       (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   AND CAST(split_part(run_date, '-', 1) AS INT) >= 1
              THEN strftime(try(make_date(CAST(split_part(run_date, '-', 1) AS INT),
                                          CAST(split_part(run_date, '-', 2) AS INT),
                                          CAST(split_part(run_date, '-', 3) AS INT))), '%Y-%m-%d')
         END) IS NOT NULL AS is_valid
FROM feed_batches
