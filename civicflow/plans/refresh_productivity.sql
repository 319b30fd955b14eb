-- Rows written to each productivity snapshot for one run time.
SELECT 'noc_aprvls' AS table_name,
       (SELECT count(*) FROM (
            SELECT DISTINCT c.apno, c.apdttm, b.condtype, z.fullname, b.aprvdttm, b.aprved
            FROM bldgcond b
            JOIN bldgappl c ON b.apbldgkey = c.apbldgkey
            LEFT JOIN staff z ON upper(rtrim(b.aprvby)) = upper(rtrim(z.empid))
            WHERE upper(rtrim(b.condtype)) = 'RECVDNOC' AND year(b.aprvdttm) >= year(TIMESTAMP '{as_of}') - 1)) AS row_count,
       CAST(TIMESTAMP '{as_of}' AS DATE) AS run_date
UNION ALL
SELECT 'tl_completions',
       (SELECT count(*) FROM tlattach tl
        LEFT JOIN staff z ON upper(rtrim(tl.addby)) = upper(rtrim(z.empid))
        WHERE tl.attchmtid IS NOT NULL AND year(tl.adddttm) >= year(TIMESTAMP '{as_of}') - 1),
       CAST(TIMESTAMP '{as_of}' AS DATE)
