SELECT tl.licenseno, regexp_extract(tl.licenseno, '^[^0-9]*', 0) AS license_type,
       CAST(tl.adddttm AS DATE) AS date, CAST(hour(tl.adddttm) AS INTEGER) AS hour, z.fullname,
       CAST(year(tl.adddttm) AS INTEGER) AS cal_yr, dayname(tl.adddttm) AS day_name,
       CAST(month(tl.adddttm) AS INTEGER) AS month, monthname(tl.adddttm) AS month_name,
       CAST(TIMESTAMP '{as_of}' AS DATE) AS run_date
FROM tlattach tl
LEFT JOIN staff z ON upper(rtrim(tl.addby)) = upper(rtrim(z.empid))
WHERE tl.attchmtid IS NOT NULL AND year(tl.adddttm) >= year(TIMESTAMP '{as_of}') - 1
ORDER BY tl.adddttm DESC, tl.licenseno
