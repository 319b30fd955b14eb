WITH e AS (SELECT DISTINCT apbldgkey, code, statusdttm FROM bldgstatuslog WHERE statusdttm IS NOT NULL)
SELECT e.apbldgkey, e.code, e.statusdttm,
       (SELECT min(x.statusdttm) FROM e x WHERE x.apbldgkey = e.apbldgkey AND x.statusdttm > e.statusdttm) AS next_statusdttm,
       epoch_us((SELECT min(x.statusdttm) FROM e x WHERE x.apbldgkey = e.apbldgkey AND x.statusdttm > e.statusdttm) - e.statusdttm)
           / 86400000000.0 AS dwell_days
FROM e
