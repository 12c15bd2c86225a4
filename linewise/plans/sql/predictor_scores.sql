-- How well x predicts y for every supported column pair. Each row is predicted from all
-- others: for each value that a row may hold, every candidate is counted without that row.
WITH pairs AS (
-- Every ordered pair of different catalogued columns, their classes, and support.
WITH catalog AS (
-- Catalog of usable measurement columns: header fields, class, process number.
WITH classes AS (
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
),
names AS (
    SELECT CAST(ordinal_position AS INTEGER) AS ordinal, column_name AS fullname
    FROM information_schema.columns WHERE table_name = 'measurements'
),
split AS (SELECT ordinal, fullname, string_split(fullname, '_') AS p0 FROM names),
trimmed AS (SELECT *, CASE WHEN p0[-1] = '' THEN p0[1:len(p0) - 1] ELSE p0 END AS p1 FROM split),
fixed AS (
    SELECT *, CASE WHEN len(p1) = 7 THEN list_concat(p1[1:5], ['measured'], p1[6:7]) ELSE p1 END AS p
    FROM trimmed
),
headers AS (
    SELECT ordinal, fullname, p[1] AS v1, p[2] AS v2, p[3] AS v3, p[4] AS v4,
           p[5] AS machine, p[6] AS item, p[7] AS category, p[8] AS v8
    FROM fixed
)
SELECT ps.number, h.machine, h.item, h.category, h.fullname, c.class AS type
FROM classes c JOIN headers h ON h.fullname = c."column"
LEFT JOIN process_steps ps ON ps.machine = h.machine
WHERE c.class NOT IN ('categorical', 'constant')
),
cols AS (SELECT DISTINCT fullname, type FROM catalog)
SELECT a.fullname AS x_column, b.fullname AS y_column, a.type AS x_class, b.type AS y_class,
       a.type = 'low_cardinality' AND b.type = 'low_cardinality' AS supported
FROM cols a JOIN cols b ON a.fullname <> b.fullname
),
rows AS (SELECT DISTINCT ON (work_id) work_id AS rid, * FROM measurements),
long AS (
    SELECT rid, col, text FROM (
        UNPIVOT (SELECT rid, CAST(COLUMNS(* EXCLUDE (rid)) AS VARCHAR) FROM rows)
        ON COLUMNS(* EXCLUDE (rid)) INTO NAME col VALUE text)
),
nums AS (
    SELECT rid, col,
           CASE WHEN regexp_full_match(regexp_replace(text, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
                                       '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                THEN CAST(regexp_replace(text, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DOUBLE) END AS num
    FROM long
),
cells AS (
    SELECT p.x_column, p.y_column, a.num AS x, b.num AS y
    FROM (SELECT x_column, y_column FROM pairs WHERE supported) p
    JOIN nums a ON a.col = p.x_column
    JOIN nums b ON b.col = p.y_column AND b.rid = a.rid
    WHERE a.num IS NOT NULL AND b.num IS NOT NULL
),
counts AS (SELECT x_column, y_column, x, y, count(*) AS n FROM cells GROUP BY ALL),
levels AS (SELECT x_column, y_column, y, sum(n) AS n FROM counts GROUP BY ALL),
by_x AS (
    SELECT c.x_column, c.y_column, c.x, c.y, c.n, o.y AS guess
    FROM counts c JOIN counts o ON c.x_column = o.x_column AND c.y_column = o.y_column AND c.x = o.x
    WHERE o.n - CAST(o.y = c.y AS INTEGER) > 0
    QUALIFY row_number() OVER (PARTITION BY c.x_column, c.y_column, c.x, c.y
                               ORDER BY o.n - CAST(o.y = c.y AS INTEGER) DESC, o.y) = 1
),
overall AS (
    SELECT c.x_column, c.y_column, c.y, o.y AS guess
    FROM levels c JOIN levels o ON c.x_column = o.x_column AND c.y_column = o.y_column
    WHERE o.n - CAST(o.y = c.y AS INTEGER) > 0
    QUALIFY row_number() OVER (PARTITION BY c.x_column, c.y_column, c.y
                               ORDER BY o.n - CAST(o.y = c.y AS INTEGER) DESC, o.y) = 1
)
SELECT c.x_column, c.y_column, CAST(sum(c.n) AS BIGINT) AS n,
       CAST(coalesce(sum(c.n) FILTER (coalesce(b.guess, o.guess) = c.y), 0) AS BIGINT) AS hits,
       CAST(coalesce(sum(c.n) FILTER (o.guess = c.y), 0) AS BIGINT) AS base_hits,
       (coalesce(sum(c.n) FILTER (coalesce(b.guess, o.guess) = c.y), 0) - coalesce(sum(c.n) FILTER (o.guess = c.y), 0)) / sum(c.n) AS gain
FROM counts c
LEFT JOIN by_x b ON b.x_column = c.x_column AND b.y_column = c.y_column AND b.x = c.x AND b.y = c.y
LEFT JOIN overall o ON o.x_column = c.x_column AND o.y_column = c.y_column AND o.y = c.y
GROUP BY c.x_column, c.y_column
