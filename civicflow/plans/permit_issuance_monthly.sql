WITH cal AS (
    SELECT CAST(d AS DATE) AS d FROM range(DATE '1990-01-01', DATE '2040-01-01', INTERVAL 1 DAY) t(d)
    WHERE isodow(d) <= 5
),
p AS (
    SELECT substr(apno, 1, 3) AS appl_type, CAST(year(issdttm) AS INTEGER) AS cal_yr,
           CAST(month(issdttm) AS INTEGER) AS month,
           CASE WHEN CAST(issdttm AS DATE) >= CAST(apdttm AS DATE) THEN
               (SELECT count(*) FROM cal WHERE cal.d BETWEEN CAST(apdttm AS DATE) AND CAST(issdttm AS DATE)) END AS bd
    FROM bldgappl WHERE issdttm IS NOT NULL
)
SELECT appl_type, cal_yr, month, count(*) AS permits_issued, avg(bd) AS avg_working_days,
       count(*) - count(bd) AS with_negative_span
FROM p GROUP BY 1, 2, 3
