-- Agreed goods renamed and labelled per block of 2,000 item codes.
WITH ranked AS (
    SELECT item_code AS AgreedCode, category_no AS Category, supplier_site_code AS SupplierCode, supplier_name AS SupplierName, maker_code AS MakerCode, unit_code AS UnitCode, maker_model AS TypeName, product_name AS ProductName, unit_price AS UnitPrice,
           row_number() OVER (ORDER BY item_code ASC NULLS LAST) AS r
    FROM agreed_goods
),
paged AS (SELECT *, (r - 1) // 2000 + 1 AS page_no FROM ranked)
SELECT * EXCLUDE (r, page_no),
       CASE WHEN page_no <= 26 THEN chr(CAST(64 + page_no AS INTEGER))
            ELSE repeat(chr(CAST(64 + (page_no - 1) // 26 AS INTEGER)), 2) END AS pages
FROM paged
