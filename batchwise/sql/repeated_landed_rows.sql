-- Groups of landed rows equal in every column.
SELECT id, name, value, batch_id, created_at, received_at, count(*) AS copies
FROM feed_rows
GROUP BY ALL
HAVING count(*) >= 2
