WITH held AS (
  SELECT upper(rtrim(assignto, ' ')) AS reviewer, assigndttm, compdttm
  FROM reviewtask WHERE compdttm IS NULL OR compdttm > assigndttm
), moments AS (
  SELECT reviewer, assigndttm AS at_time, 1 AS change FROM held
  UNION ALL
  SELECT reviewer, compdttm, -1 FROM held WHERE compdttm IS NOT NULL
), changes AS (
  SELECT reviewer, at_time, sum(change) AS change FROM moments GROUP BY ALL HAVING sum(change) <> 0
)
SELECT reviewer, at_time AS from_time, lead(at_time) OVER w AS to_time,
       CAST(sum(change) OVER w AS BIGINT) AS open_reviews
FROM changes WINDOW w AS (PARTITION BY reviewer ORDER BY at_time)
