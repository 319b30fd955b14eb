-- Distinct fiscal-2024 cases on family or residential land per failed code and comment.
SELECT f.failedcode, min(f.comments_search) AS comments_search, count(DISTINCT c.apno) AS num_cases
FROM caseinfo c
JOIN casefailed f ON f.casekey = c.apcasekey
WHERE c.apdesc IS NOT NULL AND upper(rtrim(c.apdesc)) <> 'BUSINESS TAX RECEIPT'
  AND c.adddttm >= TIMESTAMP '2023-10-01' AND c.adddttm < TIMESTAMP '2024-10-01'
  AND (lower(c.dordesc) LIKE '%family%' OR lower(c.dordesc) LIKE '%residential%')
  AND f.failedcode IS NOT NULL
GROUP BY f.failedcode, upper(rtrim(f.comments_search))
ORDER BY num_cases DESC, f.failedcode
