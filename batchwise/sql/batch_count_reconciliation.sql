-- Declared against received rows per batch.
WITH got AS (SELECT batch_id, count(*) AS n FROM feed_rows GROUP BY batch_id)
SELECT b.batch_id, b.declared_rows, CAST(coalesce(g.n, 0) AS BIGINT) AS received_rows,
       coalesce(g.n, 0) - b.declared_rows AS difference,
       CASE WHEN b.declared_rows IS NULL THEN 'undeclared'
            WHEN b.declared_rows = coalesce(g.n, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM feed_batches b LEFT JOIN got g USING (batch_id)
