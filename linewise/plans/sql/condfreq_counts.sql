-- Joint counts of setting and gap result, with totals per setting (NaN as missing).
WITH rows AS (
    SELECT k02_b_s2_p1_weld_tempset_zone1_val AS x, k03_c_s3_p4_inspect_gap_upper_val AS y
    FROM measurements
    WHERE k02_b_s2_p1_weld_tempset_zone1_val IS NOT NULL AND NOT isnan(k02_b_s2_p1_weld_tempset_zone1_val)
      AND k03_c_s3_p4_inspect_gap_upper_val IS NOT NULL AND NOT isnan(k03_c_s3_p4_inspect_gap_upper_val)
),
c AS (SELECT x, y, count(*) AS n FROM rows GROUP BY x, y)
SELECT x, y, n, sum(n) OVER (PARTITION BY x) AS n_x FROM c
