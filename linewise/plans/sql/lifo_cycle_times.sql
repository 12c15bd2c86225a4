-- LIFO cycle pairs: the stack depth is s - floor after a start and
-- s + 1 - floor before a matched end; at one depth starts and ends alternate,
-- so the j-th start at a depth pairs with the j-th end there.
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
live AS (
    SELECT name, io, ts, file_mtime, file_path, signal, row_no,
           CASE WHEN io = 'X' THEN s - lo ELSE s + 1 - lo END AS depth
    FROM floored WHERE io = 'X' OR s >= lo
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY name, depth, io
                                 ORDER BY file_mtime, file_path, ts, signal, row_no) AS k
    FROM live
),
pairs AS (
    SELECT x.name, x.ts AS x_time, y.ts AS y_time,
           (epoch_us(y.ts) - epoch_us(x.ts)) // 1000 AS duration_ms
    FROM ranked x JOIN ranked y
      ON x.name = y.name AND x.depth = y.depth AND x.k = y.k AND x.io = 'X' AND y.io = 'Y'
)
SELECT * FROM pairs
