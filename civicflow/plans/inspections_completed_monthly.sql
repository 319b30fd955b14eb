SELECT CAST(year(i.compdttm) AS INTEGER) AS cal_yr, CAST(month(i.compdttm) AS INTEGER) AS month,
       c.apdesc AS case_type, count(*) AS inspections, count(DISTINCT i.apcasekey) AS cases
FROM caseinsp i JOIN caseinfo c ON c.apcasekey = i.apcasekey
WHERE i.compdttm < TIMESTAMP '{as_of}'
GROUP BY 1, 2, 3
