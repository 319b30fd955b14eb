WITH a AS (
    SELECT addrkey, count(DISTINCT apcasekey) AS num_cases,
           count(DISTINCT year(CAST(adddttm AS DATE)) + CASE WHEN month(adddttm) >= 10 THEN 1 ELSE 0 END) AS num_fiscal_years,
           min(adddttm) AS first_opened, max(adddttm) AS last_opened
    FROM caseinfo GROUP BY addrkey
)
SELECT CAST(row_number() OVER (ORDER BY num_cases DESC, addrkey) AS INTEGER) AS rank,
       addrkey, num_cases, num_fiscal_years, first_opened, last_opened
FROM a ORDER BY num_cases DESC, addrkey LIMIT 100
