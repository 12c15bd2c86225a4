-- Files whose path date is on or after 2026-01-18 (two days before 2026-01-20 12:00).
SELECT file_path FROM log_files
WHERE try_strptime(regexp_extract(file_path, '(\d{8})', 1), '%Y%m%d') >= TIMESTAMP '2026-01-18 12:00:00'
