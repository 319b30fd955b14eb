SELECT apbldgkey,
       arg_max(code, (statusdttm, code)) FILTER (WHERE statusdttm IS NOT NULL) AS code,
       max(statusdttm) AS statusdttm,
       count(*) AS entries
FROM bldgstatuslog GROUP BY apbldgkey HAVING max(statusdttm) IS NOT NULL
