-- Earliest completed inspection per case before the run time.
SELECT apcasekey, min(compdttm) AS first_inspection_date
FROM caseinsp WHERE compdttm < TIMESTAMP '{as_of}'
GROUP BY apcasekey
