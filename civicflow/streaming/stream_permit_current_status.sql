SELECT apbldgkey, arg_max(code, (statusdttm, code)) AS code, max(statusdttm) AS statusdttm
FROM bldgstatuslog WHERE statusdttm IS NOT NULL GROUP BY apbldgkey
