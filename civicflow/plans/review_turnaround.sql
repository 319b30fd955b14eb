-- Legacy working-day formula for issued express permits on any recorded parcel.
WITH log AS (
    SELECT apbldgkey, upper(rtrim(code)) AS code, statusdttm FROM bldgstatuslog WHERE statusdttm IS NOT NULL
),
iv AS (
    SELECT a.apbldgkey,
           CAST(min(CASE WHEN l.code = 'UNDER REVIEW' THEN l.statusdttm END) AS DATE) AS s,
           CAST(coalesce(max(CASE WHEN l.code = 'CONTRACTOR LICENSE' AND l.statusdttm < a.issdttm THEN l.statusdttm END),
                         min(CASE WHEN l.code = 'CONTRACTOR LICENSE' AND l.statusdttm >= a.issdttm THEN l.statusdttm END)) AS DATE) AS e
    FROM bldgappl a JOIN log l ON l.apbldgkey = a.apbldgkey
    WHERE a.issdttm IS NOT NULL GROUP BY a.apbldgkey
),
base AS (
    SELECT a.apno, a.apname, a.appl_milestone, CAST(a.apdttm AS DATE) AS ad, CAST(a.issdttm AS DATE) AS idt,
           CASE WHEN iv.s IS NOT NULL AND iv.e IS NOT NULL THEN iv.s END AS s,
           CASE WHEN iv.s IS NOT NULL AND iv.e IS NOT NULL THEN iv.e END AS e
    FROM bldgappl a LEFT JOIN iv ON iv.apbldgkey = a.apbldgkey
    WHERE a.issdttm IS NOT NULL AND a.prclid IS NOT NULL AND upper(rtrim(substr(a.apname, 1, 4))) = 'PEXP'
      AND upper(rtrim(a.plansubmittal)) <> 'NO PLANS REQUIRED'
)
SELECT apno, apname, appl_milestone, ad AS appl_date, idt AS issdttmfmt,
       CAST(date_diff('day', s, e) + 1
            - 2 * (floor((julian(e) - 2440588 + 4) / 7) - floor((julian(s) - 2440588 + 4) / 7))
            - (CASE WHEN dayofweek(s) = 6 THEN 1 ELSE 0 END)
            - (CASE WHEN dayofweek(e) = 6 THEN 1 ELSE 0 END)
            - (CASE WHEN dayofweek(e) = 0 THEN 1 ELSE 0 END) AS INTEGER) AS wrk_days_under_rev,
       CAST(date_diff('day', ad, idt) + 1
            - 2 * (floor((julian(idt) - 2440588 + 4) / 7) - floor((julian(ad) - 2440588 + 4) / 7))
            - (CASE WHEN dayofweek(ad) = 6 THEN 1 ELSE 0 END)
            - (CASE WHEN dayofweek(idt) = 6 THEN 1 ELSE 0 END)
            - (CASE WHEN dayofweek(idt) = 0 THEN 1 ELSE 0 END) AS INTEGER) AS wrk_days_to_iss
FROM base
ORDER BY issdttmfmt DESC
