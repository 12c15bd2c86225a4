-- FIFO pairs kept between 1 s and 10 min (inclusive), after pairing.
WITH samples AS (
    SELECT file_path, file_mtime, row_no, signal,
           any_value(time_text) AS time_text,
           coalesce(any_value(level), 0) AS level
    FROM signal_samples
    GROUP BY file_path, file_mtime, row_no, signal
),
ordered AS (
    SELECT *,
           lag(level) OVER (PARTITION BY signal ORDER BY file_mtime, file_path, row_no) AS prev
           
    FROM samples
),
edges AS (
    SELECT signal, file_path, file_mtime, row_no,
           CASE WHEN regexp_full_match(replace(time_text, '/', '-'),
                                       '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d+)?)?')
                THEN try_cast(replace(time_text, '/', '-') AS TIMESTAMP) END AS ts
    FROM ordered
    WHERE level = 1 AND coalesce(prev, 0) = 0 
),
sides AS (
    SELECT name, 'X' AS io, x AS signal FROM signal_map WHERE x IS NOT NULL
    UNION ALL
    SELECT name, 'Y' AS io, y AS signal FROM signal_map WHERE y IS NOT NULL
),
events AS (
    SELECT s.name, s.io, e.ts, e.file_mtime, e.file_path, e.signal, e.row_no
    FROM edges e JOIN sides s ON e.signal = s.signal
    WHERE e.ts IS NOT NULL
),
scanned AS (
    SELECT *,
           sum(CASE WHEN io = 'X' THEN 1 ELSE -1 END) OVER w AS s,
           sum(CASE WHEN io = 'X' THEN 1 ELSE 0 END) OVER w AS nx
    FROM events
    WINDOW w AS (PARTITION BY name ORDER BY file_mtime, file_path, ts, io, signal, row_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
floored AS (
    SELECT *,
           least(0, coalesce(min(s) OVER (PARTITION BY name
                     ORDER BY file_mtime, file_path, ts, io, signal, row_no
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS lo
    FROM scanned
),
xs AS (SELECT name, nx AS k, ts AS x_time FROM floored WHERE io = 'X'),
ys AS (SELECT name, nx - s + lo AS k, ts AS y_time FROM floored WHERE io = 'Y' AND s >= lo),
pairs AS (
    SELECT xs.name, x_time, y_time, (epoch_us(y_time) - epoch_us(x_time)) // 1000 AS duration_ms
    FROM xs JOIN ys ON xs.name = ys.name AND xs.k = ys.k
)
SELECT * FROM pairs WHERE duration_ms BETWEEN 1000 AND 600000
