-- The raw table without the less complete loads of files that were loaded twice.
WITH n AS (
    SELECT l.load_batch, row_number() OVER (PARTITION BY file_name ORDER BY coalesce(c.n, 0) DESC, started_at, l.load_batch) AS place
    FROM load_log l LEFT JOIN (SELECT load_batch, count(*) AS n FROM miles_events GROUP BY load_batch) c ON l.load_batch = c.load_batch
    WHERE status = 'done'
)
SELECT * FROM miles_events WHERE load_batch NOT IN (SELECT load_batch FROM n WHERE place > 1)
