-- Each load attempt's reported row count against the rows it left in the raw table.
WITH p AS (SELECT load_batch, COUNT(*) AS n FROM miles_events GROUP BY load_batch)
SELECT COALESCE(l.load_batch, p.load_batch) AS load_batch, l.file_name, l.status, l.rows_loaded,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS rows_present,
       CASE WHEN l.rows_loaded IS NOT NULL THEN l.rows_loaded = COALESCE(p.n, 0) END AS matches
FROM load_log l FULL JOIN p ON p.load_batch = l.load_batch
