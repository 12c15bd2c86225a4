-- Most probable level of both targets at every distinct setting; ties to the smallest level.
WITH dist AS (
-- Smoothed P(target | setting) for both targets at every distinct setting of the table,
-- trained on settings <= 4.50; unseen and null settings get the marginal.
WITH train AS (
    SELECT k02_b_s2_p1_weld_tempset_zone1_val AS x,
           k03_c_s3_p4_inspect_gap_upper_val AS gap, k03_c_s3_p5_inspect_step_upper_val AS step
    FROM measurements
    WHERE k02_b_s2_p1_weld_tempset_zone1_val <= 4.50
      AND k02_b_s2_p1_weld_tempset_zone1_val IS NOT NULL AND NOT isnan(k02_b_s2_p1_weld_tempset_zone1_val)
      AND k03_c_s3_p4_inspect_gap_upper_val IS NOT NULL AND NOT isnan(k03_c_s3_p4_inspect_gap_upper_val)
      AND k03_c_s3_p5_inspect_step_upper_val IS NOT NULL AND NOT isnan(k03_c_s3_p5_inspect_step_upper_val)
),
long AS (
    SELECT 'k03_c_s3_p4_inspect_gap_upper_val' AS target, x, gap AS y FROM train
    UNION ALL SELECT 'k03_c_s3_p5_inspect_step_upper_val', x, step FROM train
),
levels AS (
    SELECT target, y, count(*) AS n_y, sum(count(*)) OVER (PARTITION BY target) AS n_all,
           count(*) OVER (PARTITION BY target) AS k
    FROM long GROUP BY target, y
),
counts AS (SELECT target, x, y, count(*) AS n FROM long GROUP BY ALL),
seen AS (SELECT target, x, sum(n) AS n_x FROM counts GROUP BY ALL),
points AS (
    SELECT DISTINCT CASE WHEN isnan(k02_b_s2_p1_weld_tempset_zone1_val) THEN NULL
                         ELSE k02_b_s2_p1_weld_tempset_zone1_val END AS x
    FROM measurements
),
grid AS (SELECT DISTINCT l.target, p.x, l.y, l.n_y, l.n_all, l.k FROM points p, levels l)
SELECT g.target, g.x, g.y,
       CASE WHEN s.n_x IS NOT NULL THEN (coalesce(c.n, 0) + 1.0) / (s.n_x + g.k)
            ELSE (g.n_y + 1.0) / (g.n_all + g.k) END AS p
FROM grid g
LEFT JOIN seen s ON s.target = g.target AND s.x = g.x
LEFT JOIN counts c ON c.target = g.target AND c.x = g.x AND c.y = g.y
),
ranked AS (
    SELECT target, x, y, row_number() OVER (PARTITION BY target, x ORDER BY p DESC, y ASC) AS rk
    FROM dist
)
SELECT target, x, y AS y_pred FROM ranked WHERE rk = 1
