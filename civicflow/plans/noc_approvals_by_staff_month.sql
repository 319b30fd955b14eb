WITH n AS (
    SELECT DISTINCT c.apno, c.apdttm, b.condtype, z.fullname AS aprvby, b.aprvdttm, b.aprved
    FROM bldgcond b
    JOIN bldgappl c ON b.apbldgkey = c.apbldgkey
    LEFT JOIN staff z ON upper(rtrim(b.aprvby)) = upper(rtrim(z.empid))
    WHERE upper(rtrim(b.condtype)) = 'RECVDNOC' AND year(b.aprvdttm) >= year(TIMESTAMP '{as_of}') - 1
)
SELECT aprvby, CAST(year(aprvdttm) AS INTEGER) AS cal_yr, CAST(month(aprvdttm) AS INTEGER) AS month,
       count(*) AS conditions, count(*) FILTER (WHERE upper(rtrim(aprved)) = 'Y') AS approved,
       count(DISTINCT apno) AS permits
FROM n GROUP BY 1, 2, 3
