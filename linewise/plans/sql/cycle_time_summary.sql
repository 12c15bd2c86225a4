-- Per name and day: count, median and 95th percentile of the trimmed durations.
WITH rows AS (
    SELECT name, x_time, duration_ms, CAST(x_time AS DATE) AS day
    FROM legacy_cycles WHERE x_time IS NOT NULL AND duration_ms IS NOT NULL
),
bounds AS (
    SELECT name, day, quantile_cont(duration_ms, 0.01) AS lo, quantile_cont(duration_ms, 0.99) AS hi
    FROM rows GROUP BY ALL
),
kept AS (
    SELECT r.name, r.day, r.duration_ms FROM rows r JOIN bounds b USING (name, day)
    WHERE r.duration_ms > b.lo AND r.duration_ms < b.hi
)
SELECT name, day, count(*) AS n, quantile_cont(duration_ms, 0.5) AS median_ms,
       quantile_cont(duration_ms, 0.95) AS p95_ms
FROM kept GROUP BY ALL
