-- Mapped and logged signals side by side, with names, files and lines using each.
WITH sides AS (
    SELECT name, x AS signal FROM signal_map WHERE x IS NOT NULL
    UNION ALL SELECT name, y FROM signal_map WHERE y IS NOT NULL
),
mapped AS (SELECT signal, count(DISTINCT name) AS n_names FROM sides GROUP BY signal),
logged AS (
    SELECT signal, count(DISTINCT file_path) AS n_files,
           count(DISTINCT (file_path, row_no)) AS n_rows
    FROM signal_samples GROUP BY signal
)
SELECT coalesce(m.signal, l.signal) AS signal, m.signal IS NOT NULL AS in_map,
       coalesce(m.n_names, 0) AS n_names, coalesce(l.n_files, 0) AS n_files,
       coalesce(l.n_rows, 0) AS n_rows
FROM mapped m FULL OUTER JOIN logged l ON m.signal = l.signal
