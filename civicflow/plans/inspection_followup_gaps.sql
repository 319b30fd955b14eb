-- Gaps between consecutive distinct completed inspections of a case, per case type.
WITH e AS (
    SELECT DISTINCT apcasekey, compdttm FROM caseinsp WHERE compdttm < TIMESTAMP '{as_of}'
),
g AS (
    SELECT apcasekey, compdttm, lead(compdttm) OVER (PARTITION BY apcasekey ORDER BY compdttm) AS nxt FROM e
),
gaps AS (
    SELECT c.apdesc, epoch_us(g.nxt - g.compdttm) / 86400000000.0 AS gap
    FROM g JOIN caseinfo c ON c.apcasekey = g.apcasekey
    WHERE g.nxt IS NOT NULL
)
SELECT min(apdesc) AS case_type, count(*) AS gaps, avg(gap) AS mean_gap_days, max(gap) AS max_gap_days,
       count(*) FILTER (WHERE gap <= 30) AS within_30_days
FROM gaps GROUP BY upper(rtrim(apdesc))
