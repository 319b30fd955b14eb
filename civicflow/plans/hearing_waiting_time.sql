WITH first_hearing AS (
  SELECT casekey, min(hearingdttm) AS heard FROM caseoutcome GROUP BY casekey
), waits AS (
  SELECT upper(rtrim(apdesc, ' ')) AS type_key, apdesc, coalesce(heard < TIMESTAMP '{as_of}', false) AS is_heard,
         greatest(0, date_diff('day', adddttm::DATE,
           CASE WHEN heard < TIMESTAMP '{as_of}' THEN heard::DATE ELSE TIMESTAMP '{as_of}'::DATE END)) AS days
  FROM caseinfo LEFT JOIN first_hearing ON casekey = apcasekey WHERE adddttm < TIMESTAMP '{as_of}'
), moments AS (
  SELECT type_key, days, count(*) AS hearings FROM waits WHERE is_heard GROUP BY ALL
), risk AS (
  SELECT m.type_key, m.days, m.hearings, min(w.apdesc) AS case_type, count(*) FILTER (w.days >= m.days) AS at_risk
  FROM moments m JOIN waits w ON w.type_key IS NOT DISTINCT FROM m.type_key GROUP BY ALL
)
SELECT case_type, CAST(days AS INTEGER) AS days, at_risk, hearings,
       product(1 - hearings / at_risk) OVER (PARTITION BY type_key ORDER BY days) AS share_waiting
FROM risk
