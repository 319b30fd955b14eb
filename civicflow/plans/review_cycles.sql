-- Review entries before issuance per issued permit.
WITH e AS (
    SELECT DISTINCT apbldgkey, statusdttm FROM bldgstatuslog
    WHERE statusdttm IS NOT NULL AND upper(rtrim(code)) = 'UNDER REVIEW'
),
per AS (
    SELECT a.apno, a.issdttm, count(e.statusdttm) AS review_cycles, min(e.statusdttm) AS first_review
    FROM bldgappl a LEFT JOIN e ON e.apbldgkey = a.apbldgkey AND e.statusdttm < a.issdttm
    WHERE a.issdttm IS NOT NULL
    GROUP BY a.apbldgkey, a.apno, a.issdttm
),
cal AS (
    SELECT CAST(d AS DATE) AS d FROM range(DATE '1990-01-01', DATE '2040-01-01', INTERVAL 1 DAY) t(d)
    WHERE isodow(d) <= 5
)
SELECT apno, substr(apno, 1, 3) AS appl_type, review_cycles, first_review,
       CAST(CASE WHEN first_review IS NULL OR CAST(issdttm AS DATE) < CAST(first_review AS DATE) THEN NULL
            ELSE (SELECT count(*) FROM cal WHERE cal.d BETWEEN CAST(first_review AS DATE) AND CAST(issdttm AS DATE)) END
            AS INTEGER) AS wrk_days_review_to_iss
FROM per
