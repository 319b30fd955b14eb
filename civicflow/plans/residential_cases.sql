-- Cases whose land use mentions family or residential.
SELECT apcasekey, apno, dordesc FROM caseinfo
WHERE lower(dordesc) LIKE '%family%' OR lower(dordesc) LIKE '%residential%'
