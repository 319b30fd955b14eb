-- Per case: days from opening to first inspection, raw and clamped.
WITH f AS (
    SELECT apcasekey, min(compdttm) AS first_inspection_date
    FROM caseinsp WHERE compdttm < TIMESTAMP '{as_of}' GROUP BY apcasekey
)
SELECT c.apcasekey, f.first_inspection_date,
       CAST(date_diff('day', CAST(c.adddttm AS DATE), CAST(f.first_inspection_date AS DATE)) AS INTEGER) AS lag_days,
       CAST(CASE WHEN date_diff('day', CAST(c.adddttm AS DATE), CAST(f.first_inspection_date AS DATE)) < 0 THEN 0
                 ELSE date_diff('day', CAST(c.adddttm AS DATE), CAST(f.first_inspection_date AS DATE)) END AS INTEGER) AS lag_days_clamped,
       f.first_inspection_date IS NOT NULL AS inspected
FROM caseinfo c LEFT JOIN f ON f.apcasekey = c.apcasekey
