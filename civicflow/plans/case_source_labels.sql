-- One resolved source label per case.
WITH hints AS (
    SELECT apcasekey,
           CASE WHEN lower(substr(comments, 1, 7)) = 'type of' THEN lower(substr(comments, 9, 16)) END AS h
    FROM caselog WHERE upper(rtrim(logtype)) = 'ACTIONREQ'
),
best AS (
    SELECT apcasekey,
           min(CASE WHEN h LIKE '%staff%' THEN 1 WHEN h LIKE '%citizen%' THEN 2
                    WHEN h LIKE '%refer%' THEN 3 WHEN h LIKE '%anon%' THEN 4 END) AS r
    FROM hints GROUP BY apcasekey
)
SELECT c.apcasekey,
       CASE WHEN c.src IS NOT NULL AND rtrim(c.src) <> '' THEN c.src
            WHEN b.r = 1 THEN 'Staff' WHEN b.r = 2 THEN 'Citizen'
            WHEN b.r = 3 THEN 'Referral' WHEN b.r = 4 THEN 'Anonymous' ELSE '' END AS label,
       CASE WHEN c.src IS NOT NULL AND rtrim(c.src) <> '' THEN 'recorded'
            WHEN b.r IS NOT NULL THEN 'inferred' ELSE 'unknown' END AS source_kind
FROM caseinfo c LEFT JOIN best b ON b.apcasekey = c.apcasekey
