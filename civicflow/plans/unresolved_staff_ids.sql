WITH typed AS (
    SELECT 'bldgreview' AS source, assignto AS typed_id FROM bldgreview
    UNION ALL SELECT 'bldgcond', aprvby FROM bldgcond
    UNION ALL SELECT 'tlattach', addby FROM tlattach
)
SELECT source, typed_id, count(*) AS rows FROM typed
WHERE typed_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staff s WHERE upper(rtrim(s.empid)) = upper(rtrim(typed.typed_id)))
GROUP BY 1, 2
