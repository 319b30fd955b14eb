-- Distinct fiscal-2024 cases per case type and failed code.
SELECT min(c.apdesc) AS case_type, f.failedcode, count(DISTINCT c.apno) AS num_cases
FROM caseinfo c
LEFT JOIN (SELECT DISTINCT casekey, failedcode FROM casefailed) f ON f.casekey = c.apcasekey
WHERE c.apdesc IS NOT NULL AND upper(rtrim(c.apdesc)) <> 'BUSINESS TAX RECEIPT'
  AND c.adddttm >= TIMESTAMP '2023-10-01' AND c.adddttm < TIMESTAMP '2024-10-01'
GROUP BY upper(rtrim(c.apdesc)), f.failedcode
ORDER BY num_cases DESC, case_type, f.failedcode
