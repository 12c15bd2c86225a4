-- Eight header fields of each measurement column name.
WITH names AS (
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
SELECT * FROM headers
