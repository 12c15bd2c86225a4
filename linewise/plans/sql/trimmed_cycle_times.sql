-- Rows strictly inside their day's 1st and 99th percentile durations.
WITH rows AS (
    SELECT name, x_time, duration_ms, CAST(x_time AS DATE) AS day
    FROM legacy_cycles WHERE x_time IS NOT NULL AND duration_ms IS NOT NULL
),
bounds AS (
    SELECT name, day, quantile_cont(duration_ms, 0.01) AS lo, quantile_cont(duration_ms, 0.99) AS hi
    FROM rows GROUP BY ALL
)
SELECT r.name, r.x_time AS time, r.duration_ms AS value
FROM rows r JOIN bounds b USING (name, day)
WHERE r.duration_ms > b.lo AND r.duration_ms < b.hi
