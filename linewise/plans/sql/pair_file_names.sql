-- File name of each cycle name and whether another name shares it.
WITH names AS (
    SELECT DISTINCT name,
           translate(coalesce(nullif(regexp_replace(name, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g'), ''),
                              'noname'),
                     '\/:*?"<>|', '_________') || '.csv' AS file_name
    FROM signal_map WHERE name IS NOT NULL
)
SELECT name, file_name, count(*) OVER (PARTITION BY file_name) > 1 AS collides FROM names
