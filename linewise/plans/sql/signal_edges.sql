-- Rising edges of every logged signal, computed with one window per signal
-- over the whole series (a plain restatement used to check the file-split
-- plan). Copies of (file_path, row_no, signal) count once; null level is 0.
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
)
SELECT signal, file_path, row_no,
       CASE WHEN regexp_full_match(replace(time_text, '/', '-'),
                                   '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d+)?)?')
            THEN try_cast(replace(time_text, '/', '-') AS TIMESTAMP) END AS ts
FROM ordered
WHERE level = 1 AND coalesce(prev, 0) = 0
