-- Oldest-first pairs where each edge gives events by the signal map that held when its file was
-- modified. A signal keeps its level from run to run as long as the maps name it.
WITH samples AS (
    SELECT file_path, file_mtime, row_no, signal,
           any_value(time_text) AS time_text,
           coalesce(any_value(level), 0) AS level
    FROM signal_samples
    GROUP BY file_path, file_mtime, row_no, signal
),
maps AS (
    SELECT TIMESTAMPTZ '0001-01-01 00:00:00+00' AS since, name, x, y FROM signal_map
    UNION ALL SELECT CAST(valid_from AS TIMESTAMPTZ), name, x, y FROM signal_map_revisions
),
files AS (
    SELECT file_path, file_mtime, max(since) AS since
    FROM (SELECT DISTINCT file_path, file_mtime FROM signal_samples) JOIN (SELECT DISTINCT since FROM maps) ON since <= file_mtime
    GROUP BY ALL
),
runs AS (SELECT since, row_number() OVER (ORDER BY since) AS run FROM (SELECT DISTINCT since FROM files)),
sides AS (
    SELECT run, name, 'X' AS io, x AS signal FROM maps JOIN runs USING (since) WHERE x IS NOT NULL
    UNION ALL
    SELECT run, name, 'Y' AS io, y AS signal FROM maps JOIN runs USING (since) WHERE y IS NOT NULL
),
named AS (SELECT DISTINCT run, signal FROM sides),
ordered AS (
    SELECT s.*, run, lag(level) OVER w AS prev, lag(run) OVER w AS prev_run
    FROM samples s JOIN files USING (file_path, file_mtime) JOIN runs USING (since)
    WINDOW w AS (PARTITION BY signal ORDER BY file_mtime, file_path, row_no)
),
entered AS (
    SELECT o.*, CASE WHEN prev_run = run THEN prev
                     WHEN (SELECT count(*) FROM named n WHERE n.signal = o.signal AND n.run >= o.prev_run AND n.run < o.run) = run - prev_run
                     THEN prev ELSE 0 END AS before
    FROM ordered o WHERE level = 1
),
edges AS (
    SELECT signal, file_path, file_mtime, row_no, run,
           CASE WHEN regexp_full_match(replace(time_text, '/', '-'),
                                       '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d+)?)?')
                THEN try_cast(replace(time_text, '/', '-') AS TIMESTAMP) END AS ts
    FROM entered
    WHERE before = 0
),
events AS (
    SELECT s.name, s.io, e.ts, e.file_mtime, e.file_path, e.signal, e.row_no
    FROM edges e JOIN sides s ON e.signal = s.signal AND e.run = s.run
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
ys AS (SELECT name, nx - s + lo AS k, ts AS y_time FROM floored WHERE io = 'Y' AND s >= lo)
SELECT xs.name, x_time, y_time,
       (epoch_us(y_time) - epoch_us(x_time)) // 1000 AS duration_ms
FROM xs JOIN ys ON xs.name = ys.name AND xs.k = ys.k
