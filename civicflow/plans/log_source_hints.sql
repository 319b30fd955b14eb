-- Source hints of action-request log rows of cases dated 2020 to mid-2024.
SELECT c.apno,
       CASE WHEN lower(substr(l.comments, 1, 7)) = 'type of' THEN substr(l.comments, 9, 16) ELSE 'UNK' END AS src_fix
FROM caselog l JOIN caseinfo c ON c.apcasekey = l.apcasekey
WHERE upper(rtrim(l.logtype)) = 'ACTIONREQ'
  AND c.casedttm >= TIMESTAMP '2020-01-01' AND c.casedttm < TIMESTAMP '2024-06-30'
