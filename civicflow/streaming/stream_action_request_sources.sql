SELECT CASE WHEN lower(substr(comments, 1, 7)) <> 'type of' OR comments IS NULL THEN ''
            WHEN lower(substr(comments, 9, 16)) LIKE '%staff%' THEN 'Staff'
            WHEN lower(substr(comments, 9, 16)) LIKE '%citizen%' THEN 'Citizen'
            WHEN lower(substr(comments, 9, 16)) LIKE '%refer%' THEN 'Referral'
            WHEN lower(substr(comments, 9, 16)) LIKE '%anon%' THEN 'Anonymous'
            ELSE '' END AS label,
       count(*) AS rows
FROM caselog WHERE upper(rtrim(logtype)) = 'ACTIONREQ'
GROUP BY 1
