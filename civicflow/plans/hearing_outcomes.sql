-- Board hearing results per fiscal year and case type.
SELECT CAST(year(c.adddttm) + CASE WHEN month(c.adddttm) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_yr,
       min(c.apdesc) AS case_type,
       CASE WHEN h.result IS NULL OR rtrim(h.result) = '' THEN '(none)' ELSE upper(rtrim(h.result)) END AS result,
       count(*) AS hearings, count(DISTINCT h.casekey) AS cases
FROM casehearing h JOIN caseinfo c ON c.apcasekey = h.casekey
WHERE upper(rtrim(h.name)) = 'CODE ENFORCEMENT BOARD HEARING'
GROUP BY 1, upper(rtrim(c.apdesc)), 3
