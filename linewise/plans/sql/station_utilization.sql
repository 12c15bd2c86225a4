-- Per name and day, every stretch between two neighbouring limits of any file or cycle is
-- looked up: does a file cover it, does a cycle? Cycles are the newest-first pairs.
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
),
file_times AS (
    SELECT file_path, min(ms) AS a, max(ms) AS b
    FROM (SELECT file_path, epoch_ms(CASE WHEN regexp_full_match(replace(time_text, '/', '-'),
                                                                 '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d+)?)?')
                                          THEN try_cast(replace(time_text, '/', '-') AS TIMESTAMP) END) AS ms
          FROM signal_samples)
    GROUP BY file_path
),
observed AS (
    SELECT DISTINCT m.name, f.a, f.b
    FROM signal_map m JOIN (SELECT DISTINCT file_path, signal FROM signal_samples) s ON s.signal = m.x JOIN file_times f USING (file_path)
    WHERE f.b > f.a
),
busy AS (
    SELECT DISTINCT name, epoch_ms(x_time) AS a, epoch_ms(y_time) AS b FROM pairs
    WHERE epoch_ms(y_time) - epoch_ms(x_time) BETWEEN 1 AND 600000
),
limits AS (
    SELECT name, a AS ms FROM observed UNION SELECT name, b FROM observed
    UNION SELECT name, a FROM busy UNION SELECT name, b FROM busy
    UNION SELECT name, unnest(range((a // 86400000 + 1) * 86400000, b, 86400000)) FROM observed
),
parts AS (
    SELECT name, ms AS a, lead(ms) OVER (PARTITION BY name ORDER BY ms) AS b FROM limits
),
judged AS (
    SELECT p.name, p.a, p.b, p.a // 86400000 AS day,
           EXISTS (SELECT 1 FROM busy c WHERE c.name = p.name AND c.a <= p.a AND c.b >= p.b) AS runs
    FROM parts p
    WHERE EXISTS (SELECT 1 FROM observed o WHERE o.name = p.name AND o.a <= p.a AND o.b >= p.b)
),
marked AS (
    SELECT *, CASE WHEN lag(b) OVER w = a AND NOT lag(runs) OVER w THEN 0 ELSE 1 END AS opens
    FROM judged WINDOW w AS (PARTITION BY name, day ORDER BY a)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY name, day ORDER BY a) AS stop FROM marked),
stops AS (SELECT name, day, max(ms) AS longest FROM (
    SELECT name, day, stop, sum(b - a) AS ms FROM numbered WHERE NOT runs GROUP BY ALL) GROUP BY ALL)
SELECT n.name, DATE '1970-01-01' + CAST(n.day AS INTEGER) AS day, CAST(sum(b - a) AS BIGINT) AS observed_ms,
       CAST(coalesce(sum(b - a) FILTER (runs), 0) AS BIGINT) AS busy_ms,
       coalesce(sum(b - a) FILTER (runs), 0) / sum(b - a) AS utilization, CAST(coalesce(any_value(longest), 0) AS BIGINT) AS longest_stop_ms
FROM numbered n LEFT JOIN stops s ON s.name IS NOT DISTINCT FROM n.name AND s.day = n.day
GROUP BY n.name, n.day
