-- Cases with a board hearing whose result is known and not ICBH.
SELECT casekey, count(*) AS hearing_rows FROM casehearing
WHERE upper(rtrim(name)) = 'CODE ENFORCEMENT BOARD HEARING' AND upper(rtrim(result)) <> 'ICBH'
GROUP BY casekey
