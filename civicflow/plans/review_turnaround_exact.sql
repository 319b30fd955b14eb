-- True weekday counts by brute force over a calendar of dates.
WITH log AS (
    SELECT apbldgkey, upper(rtrim(code)) AS code, statusdttm FROM bldgstatuslog WHERE statusdttm IS NOT NULL
),
iv AS (
    SELECT a.apbldgkey,
           min(CASE WHEN l.code = 'UNDER REVIEW' THEN l.statusdttm END) AS s,
           coalesce(max(CASE WHEN l.code = 'CONTRACTOR LICENSE' AND l.statusdttm < a.issdttm THEN l.statusdttm END),
                    min(CASE WHEN l.code = 'CONTRACTOR LICENSE' AND l.statusdttm >= a.issdttm THEN l.statusdttm END)) AS e
    FROM bldgappl a JOIN log l ON l.apbldgkey = a.apbldgkey
    WHERE a.issdttm IS NOT NULL GROUP BY a.apbldgkey
),
cal AS (
    SELECT CAST(d AS DATE) AS d FROM range(DATE '1990-01-01', DATE '2040-01-01', INTERVAL 1 DAY) t(d)
    WHERE isodow(d) <= 5
)
SELECT a.apno, substr(a.apno, 1, 3) AS appl_type,
       CAST(CASE WHEN iv.s IS NULL OR iv.e IS NULL OR CAST(iv.e AS DATE) < CAST(iv.s AS DATE) THEN NULL
            ELSE (SELECT count(*) FROM cal WHERE cal.d BETWEEN CAST(iv.s AS DATE) AND CAST(iv.e AS DATE)) END AS INTEGER)
           AS wrk_days_under_rev,
       CAST(CASE WHEN CAST(a.issdttm AS DATE) < CAST(a.apdttm AS DATE) THEN NULL
            ELSE (SELECT count(*) FROM cal WHERE cal.d BETWEEN CAST(a.apdttm AS DATE) AND CAST(a.issdttm AS DATE)) END AS INTEGER)
           AS wrk_days_to_iss
FROM bldgappl a LEFT JOIN iv ON iv.apbldgkey = a.apbldgkey AND iv.s IS NOT NULL AND iv.e IS NOT NULL
WHERE a.issdttm IS NOT NULL
