WITH found AS (
  SELECT DISTINCT c.apcasekey, f.failedcode, c.addrkey, c.adddttm
  FROM caseinfo c JOIN casefailed f ON f.casekey = c.apcasekey WHERE f.failedcode IS NOT NULL
)
SELECT c.apcasekey, c.failedcode, c.addrkey, count(*) AS prior_cases,
       arg_max(p.apcasekey, (p.adddttm, p.apcasekey)) AS last_prior_apcasekey,
       CAST(date_diff('day', max(p.adddttm)::DATE, any_value(c.adddttm)::DATE) AS INTEGER) AS days_since
FROM found c JOIN found p ON p.addrkey = c.addrkey AND p.failedcode = c.failedcode
 AND p.adddttm < c.adddttm AND p.adddttm >= c.adddttm - INTERVAL 5 YEAR
GROUP BY ALL
