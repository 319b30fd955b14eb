WITH typed AS (
    SELECT 'bldgreview' AS source, assignto AS typed_id FROM bldgreview
    UNION ALL SELECT 'bldgcond', aprvby FROM bldgcond
    UNION ALL SELECT 'tlattach', addby FROM tlattach
), unknown AS (
    SELECT source, typed_id, upper(rtrim(typed_id, ' ')) AS id_key, count(*) AS rows FROM typed
    WHERE typed_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM staff s WHERE upper(rtrim(s.empid, ' ')) = upper(rtrim(typed.typed_id, ' ')))
    GROUP BY ALL
), near AS (
    SELECT DISTINCT id_key, empid, fullname FROM (SELECT DISTINCT id_key FROM unknown WHERE id_key <> '') u, staff
    WHERE rtrim(empid, ' ') <> '' AND damerau_levenshtein(id_key, upper(rtrim(empid, ' '))) = 1
)
SELECT source, typed_id, rows, count(empid) OVER (PARTITION BY source, typed_id) AS suggestions, empid, fullname
FROM unknown LEFT JOIN near USING (id_key)
