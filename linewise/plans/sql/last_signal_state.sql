-- Last level of each mapped signal in (file_mtime, file_path, row_no) order; 0 if never logged.
WITH mapped AS (
    SELECT DISTINCT x AS signal FROM signal_map WHERE x IS NOT NULL
    UNION SELECT DISTINCT y FROM signal_map WHERE y IS NOT NULL
),
last AS (
    SELECT signal, arg_max(coalesce(level, 0), (file_mtime, file_path, row_no)) AS level
    FROM signal_samples GROUP BY signal
)
SELECT m.signal, CAST(coalesce(l.level, 0) AS TINYINT) AS level
FROM mapped m LEFT JOIN last l USING (signal)
