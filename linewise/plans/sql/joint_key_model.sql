-- Smoothed P(target | setting pair) on the joint key, both targets, plus marginals.
WITH clean AS (
    SELECT k02_b_s2_p1_weld_tempset_zone1_val AS x1, k02_b_s2_p2_weld_zone1_val AS x2,
           k03_c_s3_p4_inspect_gap_upper_val AS gap, k03_c_s3_p5_inspect_step_upper_val AS step
    FROM measurements
    WHERE k02_b_s2_p1_weld_tempset_zone1_val IS NOT NULL AND NOT isnan(k02_b_s2_p1_weld_tempset_zone1_val)
      AND k02_b_s2_p2_weld_zone1_val IS NOT NULL AND NOT isnan(k02_b_s2_p2_weld_zone1_val)
      AND k03_c_s3_p4_inspect_gap_upper_val IS NOT NULL AND NOT isnan(k03_c_s3_p4_inspect_gap_upper_val)
      AND k03_c_s3_p5_inspect_step_upper_val IS NOT NULL AND NOT isnan(k03_c_s3_p5_inspect_step_upper_val)
),
long AS (
    SELECT 'k03_c_s3_p4_inspect_gap_upper_val' AS target, x1, x2, gap AS y FROM clean
    UNION ALL SELECT 'k03_c_s3_p5_inspect_step_upper_val', x1, x2, step FROM clean
),
levels AS (
    SELECT target, y, count(*) AS n_y, sum(count(*)) OVER (PARTITION BY target) AS n_all,
           count(*) OVER (PARTITION BY target) AS k
    FROM long GROUP BY target, y
),
counts AS (SELECT target, x1, x2, y, count(*) AS n FROM long GROUP BY ALL),
seen AS (SELECT target, x1, x2, sum(n) AS n_x FROM counts GROUP BY ALL)
SELECT s.target, false AS marginal, s.x1, s.x2, l.y,
       (coalesce(c.n, 0) + 1.0) / (s.n_x + l.k) AS p
FROM seen s JOIN levels l ON l.target = s.target
LEFT JOIN counts c ON c.target = s.target AND c.x1 = s.x1 AND c.x2 = s.x2 AND c.y = l.y
UNION ALL
SELECT target, true, NULL, NULL, y, (n_y + 1.0) / (n_all + k) FROM levels
