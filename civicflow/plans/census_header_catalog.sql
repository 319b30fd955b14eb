-- Header names carried by successful responses whose first element is an array of strings.
WITH p AS (SELECT DISTINCT payload_id, status_code, body FROM census_payloads),
h AS (
    SELECT payload_id, CAST(json_extract(body, '$[0]') AS VARCHAR[]) AS header
    FROM p
    WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
      AND json_structure(json_extract(body, '$[0]')) IN ('["VARCHAR"]', '["NULL"]')
),
names AS (
    SELECT payload_id, unnest(header) AS column_name, unnest(range(0, len(header))) AS pos FROM h
)
SELECT column_name, count(DISTINCT payload_id) AS payloads, CAST(min(pos) AS INTEGER) AS first_position
FROM names WHERE column_name IS NOT NULL GROUP BY column_name
