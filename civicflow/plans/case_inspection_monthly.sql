-- Monthly volume by case type for geocoded, typed cases from fiscal 2020 on.
WITH cases AS (
    SELECT apcasekey, apdesc, CAST(adddttm AS DATE) AS d
    FROM caseinfo
    WHERE centlat IS NOT NULL AND centlon IS NOT NULL
      AND apdesc IS NOT NULL AND upper(rtrim(apdesc)) <> 'BUSINESS TAX RECEIPT'
      AND year(CAST(adddttm AS DATE)) + (CASE WHEN month(CAST(adddttm AS DATE)) >= 10 THEN 1 ELSE 0 END) > 2019
),
insp AS (
    SELECT apcasekey, min(compdttm) AS f FROM caseinsp
    WHERE compdttm < TIMESTAMP '{as_of}' GROUP BY apcasekey
),
hear AS (
    SELECT DISTINCT casekey FROM casehearing
    WHERE upper(rtrim(name)) = 'CODE ENFORCEMENT BOARD HEARING' AND upper(rtrim(result)) <> 'ICBH'
)
SELECT CAST(year(c.d) AS INTEGER) AS cal_yr,
       CAST(month(c.d) AS INTEGER) AS month,
       monthname(c.d) AS month_name,
       min(c.apdesc) AS case_type,
       count(c.apcasekey) AS num_cases,
       count(i.f) AS num_inspected,
       CAST(sum(CASE WHEN date_diff('day', c.d, CAST(i.f AS DATE)) < 0 THEN 0
                     ELSE date_diff('day', c.d, CAST(i.f AS DATE)) END) AS DOUBLE)
           / count(c.apcasekey) AS days_to_insp,
       count(h.casekey) AS case_hearing_count
FROM cases c
LEFT JOIN insp i ON i.apcasekey = c.apcasekey
LEFT JOIN hear h ON h.casekey = c.apcasekey
GROUP BY year(c.d), month(c.d), monthname(c.d), upper(rtrim(c.apdesc))
ORDER BY cal_yr, month
