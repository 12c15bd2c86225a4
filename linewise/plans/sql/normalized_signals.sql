-- One row per (file_path, row_no, signal) with parsed time and null level as 0.
SELECT any_value(device_id) AS device_id, file_path, any_value(file_mtime) AS file_mtime, row_no, signal,
       CASE WHEN regexp_full_match(replace(any_value(time_text), '/', '-'),
                                   '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d+)?)?')
            THEN try_cast(replace(any_value(time_text), '/', '-') AS TIMESTAMP) END AS ts,
       CAST(coalesce(any_value(level), 0) AS TINYINT) AS level
FROM signal_samples
GROUP BY file_path, row_no, signal
