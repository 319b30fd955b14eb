-- Block groups of state 12, county 095 from every accepted response.
WITH p AS (SELECT DISTINCT payload_id, status_code, body FROM census_payloads),
parsed AS (
    SELECT payload_id, status_code,
           CASE WHEN json_valid(body) AND json_structure(body) IN ('[["VARCHAR"]]', '[["NULL"]]')
                THEN CAST(json_transform(body, '[["VARCHAR"]]') AS VARCHAR[][]) END AS tbl
    FROM p
),
accepted AS (
    SELECT payload_id, tbl AS t FROM parsed
    WHERE status_code = 200 AND len(tbl) >= 1 AND len(list_filter(tbl, lambda x: x IS NULL)) = 0
      AND list_has_all(tbl[1], ['NAME', 'GEO_ID', 'B01001_001E', 'B01001_002E', 'B01001_026E',
                                'state', 'county', 'tract', 'block group'])
      AND (len(tbl) = 1 OR (list_min(list_transform(tbl[2:], lambda r: len(r))) = len(tbl[1])
                            AND list_max(list_transform(tbl[2:], lambda r: len(r))) = len(tbl[1])))
),
flat AS (
    SELECT payload_id, t[1] AS header, unnest(t[2:]) AS r, unnest(range(1, len(t))) AS row_pos FROM accepted
),
named AS (
    SELECT payload_id, CAST(row_pos AS INTEGER) AS row_pos,
           r[list_position(header, 'NAME')] AS "NAME", r[list_position(header, 'GEO_ID')] AS "GEO_ID",
           r[list_position(header, 'B01001_001E')] AS "B01001_001E", r[list_position(header, 'B01001_002E')] AS "B01001_002E",
           r[list_position(header, 'B01001_026E')] AS "B01001_026E", r[list_position(header, 'state')] AS state,
           r[list_position(header, 'county')] AS county, r[list_position(header, 'tract')] AS tract,
           r[list_position(header, 'block group')] AS block_group
    FROM flat
)
SELECT "NAME", "GEO_ID", "B01001_001E", "B01001_002E", "B01001_026E", state, county, tract, block_group FROM named
WHERE state = '12' AND county = '095'
