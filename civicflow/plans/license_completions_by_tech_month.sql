SELECT z.fullname, CAST(year(tl.adddttm) AS INTEGER) AS cal_yr, CAST(month(tl.adddttm) AS INTEGER) AS month,
       regexp_extract(tl.licenseno, '^[^0-9]*', 0) AS license_type,
       count(*) AS completions, count(DISTINCT tl.licenseno) AS licences
FROM tlattach tl
LEFT JOIN staff z ON upper(rtrim(tl.addby)) = upper(rtrim(z.empid))
WHERE tl.attchmtid IS NOT NULL AND year(tl.adddttm) >= year(TIMESTAMP '{as_of}') - 1
GROUP BY 1, 2, 3, 4
