-- Final state of the monthly intake stream: the same count over the whole table.
SELECT CAST(year(adddttm) AS INTEGER) AS cal_yr, CAST(month(adddttm) AS INTEGER) AS month,
       apdesc AS case_type, count(*) AS num_cases
FROM caseinfo GROUP BY 1, 2, 3
