SELECT c.apcasekey, c.apno, c.apdesc AS case_type, c.adddttm,
       CAST(date_diff('day', CAST(c.adddttm AS DATE), CAST(TIMESTAMP '{as_of}' AS DATE)) AS INTEGER) AS age_days
FROM caseinfo c
WHERE c.adddttm <= TIMESTAMP '{as_of}'
  AND c.apdesc IS NOT NULL AND upper(rtrim(c.apdesc)) <> 'BUSINESS TAX RECEIPT'
  AND NOT EXISTS (SELECT 1 FROM caseinsp i WHERE i.apcasekey = c.apcasekey AND i.compdttm < TIMESTAMP '{as_of}')
