WITH RECURSIVE located AS (
  SELECT apcasekey, centlat AS lat, centlon AS lon, adddttm FROM caseinfo
  WHERE centlat BETWEEN -90 AND 90 AND centlon BETWEEN -180 AND 180
), links AS (
  SELECT a.apcasekey AS u, b.apcasekey AS v
  FROM located a JOIN located b ON b.adddttm BETWEEN a.adddttm - INTERVAL 7 DAY AND a.adddttm + INTERVAL 7 DAY
   AND abs(a.lat - b.lat) < 0.001
  WHERE 2 * 6371000 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) <= 100
), reach AS (
  SELECT u, v FROM links
  UNION
  SELECT r.u, l.v FROM reach r JOIN links l ON l.u = r.v
), waves AS (SELECT u AS apcasekey, min(v) AS outbreak_id FROM reach GROUP BY u)
SELECT apcasekey, outbreak_id, count(*) OVER w AS outbreak_cases,
       min(adddttm) OVER w AS first_opened, max(adddttm) OVER w AS last_opened
FROM waves JOIN located USING (apcasekey)
WINDOW w AS (PARTITION BY outbreak_id)
QUALIFY count(*) OVER w >= 3
