WITH pairs AS (
    SELECT c.apcasekey, p.apno, p.apdttm
    FROM caseinfo c JOIN bldgappl p ON p.addrkey = c.addrkey
    WHERE p.apdttm >= c.adddttm - INTERVAL 365 DAY AND p.apdttm <= c.adddttm
),
agg AS (
    SELECT apcasekey, count(*) AS n, arg_max(apno, (apdttm, apno)) AS last_apno FROM pairs GROUP BY apcasekey
)
SELECT c.apcasekey, c.addrkey, coalesce(agg.n, 0) AS permits_before, agg.last_apno AS last_permit_apno
FROM caseinfo c LEFT JOIN agg ON agg.apcasekey = c.apcasekey
