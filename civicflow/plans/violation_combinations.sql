WITH RECURSIVE codes AS (SELECT DISTINCT casekey, failedcode FROM casefailed WHERE failedcode IS NOT NULL),
total AS (SELECT count(DISTINCT casekey) AS n FROM codes),
sets AS (
  SELECT casekey, failedcode AS last_code, [failedcode] AS items FROM codes
  UNION ALL
  SELECT s.casekey, c.failedcode, list_append(s.items, c.failedcode)
  FROM sets s JOIN codes c ON c.casekey = s.casekey AND c.failedcode > s.last_code
), share AS (SELECT failedcode, count(*) / (SELECT n FROM total) AS part FROM codes GROUP BY failedcode),
frequent AS (
  SELECT items, count(*) AS num_cases FROM sets WHERE len(items) > 1 GROUP BY items
  HAVING count(*) >= 5 AND 200 * count(*) >= (SELECT n FROM total)
)
SELECT array_to_string(items, ' + ') AS codes, CAST(len(items) AS INTEGER) AS num_codes, num_cases,
       num_cases / (SELECT n FROM total) / (SELECT product(part) FROM share WHERE list_contains(items, failedcode)) AS lift
FROM frequent
