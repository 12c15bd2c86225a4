-- Weekly medians of the trimmed durations, and their change since the calendar week before.
WITH rows AS (
    SELECT name, x_time, duration_ms, CAST(x_time AS DATE) AS day
    FROM legacy_cycles WHERE x_time IS NOT NULL AND duration_ms IS NOT NULL
),
bounds AS (
    SELECT name, day, quantile_cont(duration_ms, 0.01) AS lo, quantile_cont(duration_ms, 0.99) AS hi
    FROM rows GROUP BY ALL
),
weeks AS (
    SELECT r.name, CAST(date_trunc('week', r.x_time) AS DATE) AS week, count(*) AS n, median(r.duration_ms) AS median_ms
    FROM rows r JOIN bounds b USING (name, day)
    WHERE r.duration_ms > b.lo AND r.duration_ms < b.hi
    GROUP BY ALL
)
SELECT w.name, w.week, w.n, w.median_ms, p.median_ms AS prev_median_ms, w.median_ms - p.median_ms AS change_ms,
       CASE WHEN p.median_ms > 0 THEN (w.median_ms - p.median_ms) / p.median_ms END AS change_ratio
FROM weeks w LEFT JOIN weeks p ON p.name = w.name AND p.week + 7 = w.week
