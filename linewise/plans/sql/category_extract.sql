-- Category codes split into large, medium and small parts, labelled by page.
WITH ranked AS (
    SELECT category_no AS CategoryID, left(category_no, 2) AS LargeID, large_name AS LargeName, substring(category_no, 3, 2) AS MediumID, medium_name AS MediumName, right(category_no, 2) AS SmallID, small_name AS SmallName,
           row_number() OVER (ORDER BY category_no ASC NULLS LAST) AS r
    FROM item_categories
),
paged AS (SELECT *, (r - 1) // 2000 + 1 AS page_no FROM ranked)
SELECT * EXCLUDE (r, page_no),
       CASE WHEN page_no <= 26 THEN chr(CAST(64 + page_no AS INTEGER))
            ELSE repeat(chr(CAST(64 + (page_no - 1) // 26 AS INTEGER)), 2) END AS pages
FROM paged
