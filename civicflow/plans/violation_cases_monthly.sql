-- Distinct cases by month, case type and violation group from fiscal 2020 on.
WITH cases AS (
    SELECT apcasekey, apno, apdesc, CAST(adddttm AS DATE) AS d
    FROM caseinfo
    WHERE apdesc IS NOT NULL AND upper(rtrim(apdesc)) <> 'BUSINESS TAX RECEIPT'
      AND year(CAST(adddttm AS DATE)) + (CASE WHEN month(CAST(adddttm AS DATE)) >= 10 THEN 1 ELSE 0 END) > 2019
)
SELECT CAST(year(c.d) AS INTEGER) AS cal_yr, CAST(month(c.d) AS INTEGER) AS month, monthname(c.d) AS month_name,
       min(c.apdesc) AS case_type,
       CASE WHEN strpos(f.codesection, '.') > 0 THEN substr(f.codesection, 1, strpos(f.codesection, '.') - 1)
            ELSE coalesce(f.codesection, 'OTHER') END AS code_viol_grp,
       count(DISTINCT c.apno) AS num_cases
FROM cases c
LEFT JOIN (SELECT DISTINCT casekey, failedcode, codesection FROM casefailed) f ON f.casekey = c.apcasekey
GROUP BY 1, 2, 3, upper(rtrim(c.apdesc)), 5
ORDER BY 1, 2, 3, 4, 5
