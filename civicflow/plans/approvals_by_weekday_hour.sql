WITH n AS (
    SELECT DISTINCT c.apno, c.apdttm, b.condtype, z.fullname AS aprvby, b.aprvdttm, b.aprved
    FROM bldgcond b
    JOIN bldgappl c ON b.apbldgkey = c.apbldgkey
    LEFT JOIN staff z ON upper(rtrim(b.aprvby)) = upper(rtrim(z.empid))
    WHERE upper(rtrim(b.condtype)) = 'RECVDNOC' AND year(b.aprvdttm) >= year(TIMESTAMP '{as_of}') - 1
)
SELECT dayname(aprvdttm) AS day_name, CAST(hour(aprvdttm) AS INTEGER) AS hour, count(*) AS approvals,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM n) AS share
FROM n GROUP BY 1, 2
