WITH cases AS (
  SELECT apcasekey, apdesc, year(adddttm) + CASE WHEN month(adddttm) >= 10 THEN 1 ELSE 0 END AS fiscal_yr,
         coalesce(CASE WHEN f.casekey IS NULL THEN 'OTHER' ELSE split_part(codesection, '.', 1) END, 'OTHER') AS grp
  FROM caseinfo LEFT JOIN casefailed f ON f.casekey = apcasekey
  WHERE upper(rtrim(apdesc, ' ')) <> 'BUSINESS TAX RECEIPT'
), labelled AS (
  SELECT apcasekey, fiscal_yr, min(apdesc) OVER (PARTITION BY upper(rtrim(apdesc, ' '))) AS case_type,
         min(grp) OVER (PARTITION BY upper(rtrim(grp, ' '))) AS code_viol_grp
  FROM cases WHERE fiscal_yr > 2019
)
SELECT CAST(fiscal_yr AS INTEGER) AS fiscal_yr, case_type, code_viol_grp, count(DISTINCT apcasekey) AS num_cases
FROM labelled GROUP BY CUBE (fiscal_yr, case_type, code_viol_grp) HAVING count(*) > 0
