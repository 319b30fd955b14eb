-- Landed responses that cannot be loaded, with the first failing check.
WITH p AS (SELECT DISTINCT payload_id, status_code, body FROM census_payloads),
parsed AS (
    SELECT payload_id, status_code, body,
           CASE WHEN json_valid(body) AND json_structure(body) IN ('[["VARCHAR"]]', '[["NULL"]]')
                THEN CAST(json_transform(body, '[["VARCHAR"]]') AS VARCHAR[][]) END AS tbl
    FROM p
),
strict AS (
    SELECT payload_id, status_code, body,
           CASE WHEN len(tbl) >= 1 AND len(list_filter(tbl, lambda x: x IS NULL)) = 0 THEN tbl END AS t
    FROM parsed
),
checked AS (
    SELECT payload_id, status_code, body,
           CASE WHEN status_code IS NULL OR status_code <> 200 THEN 'status'
                WHEN t IS NULL THEN 'not_json'
                WHEN NOT list_has_all(t[1], ['NAME', 'GEO_ID', 'B01001_001E', 'B01001_002E', 'B01001_026E',
                                             'state', 'county', 'tract', 'block group']) THEN 'missing_column'
                WHEN len(t) > 1 AND (list_min(list_transform(t[2:], lambda r: len(r))) <> len(t[1])
                                     OR list_max(list_transform(t[2:], lambda r: len(r))) <> len(t[1])) THEN 'ragged_row'
           END AS reason
    FROM strict
)
SELECT payload_id, status_code, reason, body FROM checked WHERE reason IS NOT NULL
