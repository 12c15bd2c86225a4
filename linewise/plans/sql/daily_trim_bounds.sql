-- Per name and day: rows and the linear 1st / 99th percentile durations.
SELECT name, CAST(x_time AS DATE) AS day, count(*) AS n,
       quantile_cont(duration_ms, 0.01) AS lower, quantile_cont(duration_ms, 0.99) AS upper
FROM legacy_cycles WHERE x_time IS NOT NULL AND duration_ms IS NOT NULL
GROUP BY ALL
