-- Makers renamed and labelled by page.
WITH ranked AS (
    SELECT maker_code AS MakerCode, maker_name AS MakerName,
           row_number() OVER (ORDER BY maker_code ASC NULLS LAST) AS r
    FROM makers
),
paged AS (SELECT *, (r - 1) // 2000 + 1 AS page_no FROM ranked)
SELECT * EXCLUDE (r, page_no),
       CASE WHEN page_no <= 26 THEN chr(CAST(64 + page_no AS INTEGER))
            ELSE repeat(chr(CAST(64 + (page_no - 1) // 26 AS INTEGER)), 2) END AS pages
FROM paged
