-- Paid and agreed amounts of the purchase lines that have both prices, per supplier site.
SELECT g.supplier_site_code, any_value(s.supplier_name) AS supplier_name, count(*) AS n_lines,
       count(*) FILTER (p.unit_price > g.unit_price) AS n_above, sum(p.quantity * p.unit_price) AS amount,
       sum(p.quantity * g.unit_price) AS agreed_amount, sum(p.quantity * p.unit_price) - sum(p.quantity * g.unit_price) AS difference
FROM purchase_results p JOIN agreed_goods g USING (item_code) LEFT JOIN supplier_sites s USING (supplier_site_code)
WHERE p.status <> '取消' AND p.unit_price IS NOT NULL AND g.unit_price IS NOT NULL
GROUP BY g.supplier_site_code
