-- Smoothed marginal of the gap result: (n + 1) / (N + K).
WITH rows AS (
    SELECT k03_c_s3_p4_inspect_gap_upper_val AS y
    FROM measurements
    WHERE k02_b_s2_p1_weld_tempset_zone1_val IS NOT NULL AND NOT isnan(k02_b_s2_p1_weld_tempset_zone1_val)
      AND k03_c_s3_p4_inspect_gap_upper_val IS NOT NULL AND NOT isnan(k03_c_s3_p4_inspect_gap_upper_val)
),
c AS (SELECT y, count(*) AS n FROM rows GROUP BY y)
SELECT y, n, (n + 1.0) / (sum(n) OVER () + count(*) OVER ()) AS p FROM c
