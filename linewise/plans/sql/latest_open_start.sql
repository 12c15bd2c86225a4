-- Newest readable carried start per name.
SELECT name, max(t) AS x_time FROM (
    SELECT name,
           CASE WHEN regexp_full_match(replace(time_text, '/', '-'),
                                       '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d+)?)?')
                THEN try_cast(replace(time_text, '/', '-') AS TIMESTAMP) END AS t
    FROM carried_starts)
WHERE t IS NOT NULL
GROUP BY name
