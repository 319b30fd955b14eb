-- Cases with calendar attributes, fiscal 2020 on.
SELECT apcasekey, d, CAST(year(d) AS INTEGER) AS cal_yr, CAST(month(d) AS INTEGER) AS month,
       monthname(d) AS month_name, dayname(d) AS day_name,
       CAST(year(d) + CASE WHEN month(d) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_yr,
       CAST(CASE WHEN month(d) >= 10 THEN month(d) - 9 ELSE month(d) + 3 END AS INTEGER) AS fiscal_month
FROM (SELECT apcasekey, CAST(adddttm AS DATE) AS d FROM caseinfo)
WHERE year(d) + CASE WHEN month(d) >= 10 THEN 1 ELSE 0 END >= 2020
