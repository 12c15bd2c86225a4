-- Spend per month and category; the levels are separate totals over the same lines.
WITH lines AS (
    SELECT CAST(date_trunc('month', p.ordered_at) AS DATE) AS month, c.category_no AS code, p.unit_price, p.quantity * p.unit_price AS amount
    FROM purchase_results p LEFT JOIN agreed_goods g USING (item_code) LEFT JOIN item_categories c ON c.category_no = g.category_no
    WHERE p.status <> '取消'
),
levels AS (
    SELECT 'small' AS level, code AS category, * FROM lines WHERE code IS NOT NULL
    UNION ALL SELECT 'medium', left(code, 4), * FROM lines WHERE code IS NOT NULL
    UNION ALL SELECT 'large', left(code, 2), * FROM lines WHERE code IS NOT NULL
    UNION ALL SELECT 'unknown', NULL, * FROM lines WHERE code IS NULL
    UNION ALL SELECT 'total', NULL, * FROM lines
)
SELECT month, level, category, count(*) AS n_lines, count(*) FILTER (unit_price IS NULL) AS n_unpriced, coalesce(sum(amount), 0) AS amount
FROM levels GROUP BY month, level, category
