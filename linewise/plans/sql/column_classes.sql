-- Value class of each measurement column from its first 100,000 rows, first rule wins.
WITH cols AS (
    SELECT column_name AS col FROM information_schema.columns WHERE table_name = 'measurements'
),
head AS (
    SELECT * FROM measurements ORDER BY work_id LIMIT 100000
),
long AS (
    SELECT work_id AS ord, col, text FROM (
        UNPIVOT (SELECT work_id AS work_id_order, CAST(COLUMNS(* EXCLUDE (work_id_order)) AS VARCHAR)
                 FROM (SELECT work_id AS work_id_order, * FROM head))
        ON COLUMNS(* EXCLUDE (work_id_order)) INTO NAME col VALUE text
    ) u(work_id, col, text)
),
parsed AS (
    SELECT ord, col, text,
           CASE WHEN regexp_full_match(regexp_replace(text, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
                                       '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                THEN CAST(regexp_replace(text, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DOUBLE) END AS num
    FROM long
),
profile AS (
    SELECT c.col AS "column",
           coalesce(bool_or(p.text <> '' AND p.num IS NULL), false) AS has_text,
           count(DISTINCT p.num) AS n_numeric,
           coalesce(bool_or(abs(p.num - round(p.num)) > 1e-8), false) AS has_fraction
    FROM cols c LEFT JOIN parsed p ON p.col = c.col
    GROUP BY c.col
),
numeric_cols AS (
    SELECT c.col FROM cols c LEFT JOIN parsed p ON p.col = c.col
    GROUP BY c.col HAVING coalesce(bool_and(p.text = '' OR p.num IS NOT NULL), true)
),
diffs AS (
    SELECT col, num - lag(num) OVER (PARTITION BY col ORDER BY ord) AS d
    FROM parsed WHERE num IS NOT NULL
),
mono AS (
    SELECT n.col AS "column",
           CASE WHEN coalesce(bool_and(d >= 0 OR d IS NULL), true) THEN 'non-decreasing'
                WHEN coalesce(bool_and(d <= 0 OR d IS NULL), true) THEN 'non-increasing'
                ELSE 'not-monotone' END AS monotone
    FROM numeric_cols n LEFT JOIN diffs USING (col)
    GROUP BY n.col
)
SELECT p."column",
       CASE WHEN p.has_text THEN 'categorical'
            WHEN contains(p."column", 'okng') THEN 'binary'
            WHEN p.n_numeric = 1 THEN 'constant'
            WHEN p.n_numeric < 100 THEN 'low_cardinality'
            WHEN p.n_numeric > 2000 AND coalesce(m.monotone, 'not-monotone') = 'not-monotone' THEN 'high_numeric'
            WHEN p.n_numeric > 2000 THEN 'high_id'
            WHEN p.has_fraction THEN 'real'
            ELSE 'integer' END AS class
FROM profile p LEFT JOIN mono m USING ("column")
