WITH cases AS (
    SELECT apcasekey FROM caseinfo
    WHERE apdesc IS NOT NULL AND upper(rtrim(apdesc)) <> 'BUSINESS TAX RECEIPT' AND adddttm >= TIMESTAMP '2019-10-01'
),
grp AS (
    SELECT DISTINCT c.apcasekey,
           CASE WHEN f.casekey IS NULL OR f.codesection IS NULL THEN 'OTHER'
                WHEN strpos(f.codesection, '.') > 0 THEN substr(f.codesection, 1, strpos(f.codesection, '.') - 1)
                ELSE f.codesection END AS code_viol_grp
    FROM cases c LEFT JOIN casefailed f ON f.casekey = c.apcasekey
),
hear AS (
    SELECT DISTINCT casekey FROM casehearing
    WHERE upper(rtrim(name)) = 'CODE ENFORCEMENT BOARD HEARING' AND upper(rtrim(result)) <> 'ICBH'
)
SELECT code_viol_grp, count(*) AS num_cases, count(h.casekey) AS hearing_cases,
       CAST(count(h.casekey) AS DOUBLE) / count(*) AS hearing_rate
FROM grp LEFT JOIN hear h ON h.casekey = grp.apcasekey
GROUP BY code_viol_grp
