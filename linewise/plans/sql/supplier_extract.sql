-- Supplier sites renamed and labelled by page.
WITH ranked AS (
    SELECT supplier_site_code AS SupplierCode, supplier_no AS SupplierNo, supplier_name AS SupplierName, short_name AS ShortName, site_name AS SiteName,
           row_number() OVER (ORDER BY supplier_site_code ASC NULLS LAST) AS r
    FROM supplier_sites
),
paged AS (SELECT *, (r - 1) // 2000 + 1 AS page_no FROM ranked)
SELECT * EXCLUDE (r, page_no),
       CASE WHEN page_no <= 26 THEN chr(CAST(64 + page_no AS INTEGER))
            ELSE repeat(chr(CAST(64 + (page_no - 1) // 26 AS INTEGER)), 2) END AS pages
FROM paged
