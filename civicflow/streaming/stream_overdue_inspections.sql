SELECT c.apcasekey, apdesc AS case_type, adddttm, adddttm + INTERVAL 30 DAY AS deadline
FROM caseinfo c
WHERE upper(rtrim(apdesc, ' ')) <> 'BUSINESS TAX RECEIPT' AND adddttm + INTERVAL 30 DAY <= TIMESTAMP '{as_of}'
  AND NOT EXISTS (SELECT 1 FROM caseinsp i WHERE i.apcasekey = c.apcasekey AND i.compdttm <= c.adddttm + INTERVAL 30 DAY)
