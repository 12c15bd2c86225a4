-- Files whose size is the same in both listings.
SELECT file_path FROM log_files WHERE size_bytes_recheck IS NOT NULL AND size_bytes = size_bytes_recheck
