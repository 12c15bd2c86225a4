-- File times in Tokyo wall time with their offset, and zone-less cycle starts with a trailing space.
SELECT 'log_files' AS source, file_path AS ref,
       strftime(timezone('Asia/Tokyo', file_mtime), '%Y-%m-%d %H:%M:%S.%g') || ' +0900' AS text
FROM log_files
UNION ALL
SELECT 'legacy_cycles', name, strftime(x_time, '%Y-%m-%d %H:%M:%S.%g') || ' '
FROM legacy_cycles
