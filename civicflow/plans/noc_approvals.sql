SELECT DISTINCT c.apno, substr(c.apno, 1, 3) AS appl_type, c.apdttm, b.condtype, z.fullname AS aprvby,
       b.aprvdttm, CAST(hour(b.aprvdttm) AS INTEGER) AS hour, b.aprved,
       CAST(year(b.aprvdttm) AS INTEGER) AS cal_yr, dayname(b.aprvdttm) AS day_name,
       CAST(month(b.aprvdttm) AS INTEGER) AS month, monthname(b.aprvdttm) AS month_name,
       CAST(TIMESTAMP '{as_of}' AS DATE) AS run_date
FROM bldgcond b
JOIN bldgappl c ON b.apbldgkey = c.apbldgkey
LEFT JOIN staff z ON upper(rtrim(b.aprvby)) = upper(rtrim(z.empid))
WHERE upper(rtrim(b.condtype)) = 'RECVDNOC'
  AND year(b.aprvdttm) >= year(TIMESTAMP '{as_of}') - 1
