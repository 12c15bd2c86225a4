-- Per file: distinct lines and lines whose time text cannot be read.
WITH lines AS (
    SELECT file_path, row_no,
           max(CASE WHEN regexp_full_match(replace(time_text, '/', '-'),
                                           '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d+)?)?')
                     AND try_cast(replace(time_text, '/', '-') AS TIMESTAMP) IS NOT NULL
                    THEN 0 ELSE 1 END) AS bad
    FROM signal_samples GROUP BY file_path, row_no
)
SELECT file_path, count(*) AS n_lines, sum(bad) AS n_unparsed FROM lines GROUP BY file_path
